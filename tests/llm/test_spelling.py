"""Spelling variants against a brute-force version."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from regiopanel.llm import spelling


def _is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _brute(counts, times=5):
    rows = {}
    for word, n in counts.items():
        near = sorted(((-m, v) for v, m in counts.items() if _is_near(word, v)))
        form = near[0] if near and -near[0][0] >= times * n else (None, None)
        rows[word] = [form[1], word, n, len(near), -form[0] if form[1] else None]
    for word, row in rows.items():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {w: tuple(r) for w, r in rows.items()}


def _found(df):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect()}


@settings(max_examples=60, deadline=None)
@given(st.sets(st.text("abé", min_size=3, max_size=4), max_size=90))
def test_pairs_one_error_apart(words):
    short, long = sorted(w for w in words if len(w) == 3), sorted(w for w in words if len(w) == 4)
    first, second = spelling.near_pairs(short, long, 3)
    both = short + long
    assert sorted(zip(first.tolist(), second.tolist(), strict=True)) == [
        (i, j) for i, a in enumerate(short) for j, b in enumerate(both) if _is_near(a, b)]


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Überall ÜBERALL überall, x-ray", None, "", "abcdefabcdef1ABCDEFABCDEF", "straße" * 2, "abcdef", "ghijkl", "œuvres×÷ \U0001d4b3letters"]
    docs = spark.createDataFrame([(i % 2, t, "x") for i, t in enumerate(texts * 3)], "doc_id long, text string, word string")
    upper = {c: chr(c + 32) for c in range(65, 91)}
    counts = Counter(w for t in texts * 3 for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(upper)) if len(w) >= 6)
    assert {r["word"]: r["n"] for r in spelling.word_counts(docs, least_count=1).collect()} == counts
    assert {r["word"] for r in spelling.word_counts(docs).collect()} == {w for w, n in counts.items() if n >= 5}


def test_variants_follow_the_most_frequent_near_word(spark, monkeypatch):
    # Made-up words: a chain of forms, ties, and a half that many words share, split into blocks.
    counts = {"colour": 1000, "color": 150, "colur": 20, "colr": 2, "colouur": 30, "center": 40, "centre": 40, "centr": 8,
              "a" * 300: 5, "a" * 301: 60} | {f"prefix{a}{b}": 1 + 7 * (a == b) for a in "abcdefgh" for b in "abcdefgh"}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = _brute(counts)
    assert expected["colr"][:2] == ("color", "colour") and expected["centr"][0] == "center"
    assert _found(spelling.group_variants(vocabulary)) == expected
    monkeypatch.setattr(spelling, "_MEET", 8)
    assert _found(spelling.group_variants(vocabulary)) == expected
    assert spelling.group_variants(vocabulary.limit(0)).count() == 0
