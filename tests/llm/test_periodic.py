"""Periodic runs against a direct search of all periods."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from regiopanel.llm import periodic


def _brute(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[q:], strict=False)] + [False]
        start = 0
        for end, equal in enumerate(same):
            if not equal:
                if end + q - start >= max(least, 2 * q) and end > start:
                    found.setdefault((start, end + q - start), q)
                start = end + 1
    runs = sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


@st.composite
def _text(draw):
    words = draw(st.lists(st.sampled_from(["a", "b", "é"]), max_size=40))
    return "".join(w + draw(st.sampled_from([" ", "  ", "\n\t"])) for w in words * draw(st.integers(1, 3)))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | _text(), min_size=1, max_size=5), st.integers(2, 14))
def test_runs_equal_a_direct_search(texts, least):
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts))), "text": pa.array(texts, pa.string())})
    for text, row in zip(texts, periodic._describe(batch, least).to_pylist(), strict=True):
        runs, rest = _brute((text or "").split(), least)
        assert ([tuple(r.values()) for r in row["runs"]], row["text"], row["n_words"]) == (runs, rest, len((text or "").split()))


def test_common_words_of_any_two_places():
    words = np.append(np.random.default_rng(4).integers(0, 2, 300), 9)
    i, j = np.triu_indices(300, 1)
    expected = [next(k for k in range(301) if words[a + k] != words[b + k]) for a, b in zip(i, j, strict=True)]
    assert periodic.common_words(periodic.compress(words), i, j).tolist() == expected


def test_summary_of_texts(spark):
    # Made-up texts: a long repetition, a tie of two runs, and rows without any word.
    texts = ["x " * 100_000, "a b " * 6 + "- " + "c d e " * 4, None, "", " \n", "no runs here"]
    docs = spark.createDataFrame([(7, t, 1) for t in texts], "doc_id long, text string, runs long")
    rows = {r["collapsed_sha256"]: r for r in periodic.summarize_runs(periodic.find_runs(docs)).collect()}
    assert len(rows) == 4 and periodic.find_runs(docs.limit(0)).count() == 0

    def row(text):
        return rows[hashlib.sha256(text.encode()).hexdigest()]
    assert row("x")[1:6] == (1, 0, 100_000, 1, 100_000_000)
    both = row("a b - c d e")
    assert both[1:6] == (2, 0, 12, 2, 6000) and both["runs_sha256"] == hashlib.sha256(b"0,12,2\n13,12,3\n").hexdigest()
    assert row("")[1:6] == row("no runs here")[1:6] == (0, None, None, None, None)
    assert row("")["runs_sha256"] == hashlib.sha256(b"").hexdigest()
