"""Deduplication operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from regiopanel.llm import grouping, line_dedup, minhash, passages, vectors
from regiopanel.llm.grouping import connected_components, likely_in

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def _documents():
    """Made-up texts: copies, chains of edits, repeated lines, and odd rows."""
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "  \n ", "one", "one", "Two words", "two WORDS", "a\nb\nc", "a\nb\nc\nd", "x\na\nb\nc", "b\nc\nd", "q\nq\nq\nq\nq"]
    for _ in range(6):
        own = list(rng.choice(words, 90))
        for _ in range(6):
            texts.append("\n".join(" ".join(own[i:i + 9]) for i in range(0, 90, 9)))
            own[int(rng.integers(90))] = "edited"
    texts += [" ".join(["again"] * 80), texts[20], " ".join(words), "  ".join(words[50:120]) + "\t\x0bend"]
    return [(i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_documents(), DOCUMENT).repartition(3).cache()


def test_lines_equal_the_sql_statement(spark, documents):
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in line_dedup.dedup_lines(documents).collect()}
    con = duckdb.connect()
    con.register("documents", documents.toArrow())
    expected = {r[0]: (r[1], r[4]) for r in con.sql(line_dedup.DEDUP_LINES_SQL).fetchall()}
    assert found == expected
    assert found[7][0] == "a\nb\nc" and found[8][0] == "d" and found[9][0] == "x" and found[11][0] == "q"


def test_first_occurrence_of_every_line_stays(documents):
    lines = lambda rows: {x for r in rows if r["text"] for x in r["text"].split("\n")}
    assert lines(documents.collect()) - {""} == lines(line_dedup.dedup_lines(documents).collect()) - {""}


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_equal_all_pairs(documents, words):
    sets = {}
    for r in documents.collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower())
        sets[r["doc_id"]] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = _components(sets, links)
    rows = minhash.near_duplicates(documents, words=words).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected and len(rows) == len(sets)
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_blocks_of_a_large_group_lose_no_link(documents, monkeypatch):
    whole = sorted(minhash.near_duplicates(documents).collect())
    monkeypatch.setattr(minhash, "CELL_WEIGHT", 700)
    assert sorted(minhash.near_duplicates(documents).collect()) == whole


@pytest.mark.parametrize("held", [1_000_000, 8])
def test_components_of_chains_stars_and_loops(spark, monkeypatch, held):
    monkeypatch.setattr(grouping, "_CONTRACTED", held)
    rng = np.random.default_rng(9)
    chain = rng.permutation(60) - 20
    links = [*zip(chain, chain[1:], strict=False), *((100, i) for i in range(101, 140)), (200, 201), (201, 200), (300, 300)]
    links = [(int(a), int(b)) for a, b in links]
    found = connected_components(spark.createDataFrame(links * 2, "a long, b long").repartition(7)).collect()
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert len(found) == len(linked) and dict(found) == _components(linked, [x for x in links if x[0] != x[1]])
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_bitmap_keeps_every_wanted_row_and_few_others(spark):
    rows = spark.range(-30_000, 30_000).toDF("item")
    kept = {r["item"] for r in likely_in(rows, rows.where("item % 30 = 0")).collect()}
    assert kept >= set(range(-30_000, 30_000, 30)) and len(kept) < 2_200
    assert likely_in(rows, rows.limit(0)).isEmpty()


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 3000).astype(np.uint64)
    sets = [pool[:2000], pool[500:2500], pool[:5], pool[:1]]
    ranks = minhash.signatures(np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets]))
    assert abs((ranks[0] == ranks[1]).mean() - 0.6) < 0.12
    assert (ranks < 2**64 - 1).all()


def test_repeated_passages_equal_all_windows(documents):
    window = 12
    words = {r["doc_id"]: (r["text"] or "").encode().split() for r in documents.collect()}
    places = {}
    for i, w in words.items():
        for k in range(len(w) - window + 1):
            places.setdefault(tuple(w[k:k + window]), []).append((i, k))
    gone = {(i, k + j) for p in places.values() if len(p) > 1 for i, k in p for j in range(window)}
    for r in passages.remove_repeats(documents, window).collect():
        own = words[r["doc_id"]]
        kept = [w for k, w in enumerate(own) if (r["doc_id"], k) not in gone]
        assert (r["n_words"], r["n_removed"], r["text"]) == (len(own), len(own) - len(kept), b" ".join(kept).decode())


def test_groups_cut_by_batches_are_whole(spark, documents):
    expected = sorted(passages.remove_repeats(documents, 12).collect())
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        assert sorted(passages.remove_repeats(documents, 12).collect()) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_a_line_of_most_texts_gathers_no_large_group(spark, monkeypatch):
    monkeypatch.setattr(passages, "SAMPLED", 1)
    rng = np.random.default_rng(6)
    line = [f"common{i}" for i in range(20)]
    own = [[f"w{x}" for x in rng.integers(0, 10**9, 80)] for _ in range(400)]
    own[7][:30] = own[3][:30]  # with the line, a repeated passage of 50 words
    texts = [" ".join([*w[:30], *line, *w[30:]]) for w in own]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    keyed = docs.selectExpr("doc_id", "xxhash64(text) AS text_key", "text")
    sizes = passages.suffix_groups(keyed, 35).groupBy("prefix").agg(F.count("nodes").alias("n"))
    assert max(r["n"] for r in sizes.collect()) < 10
    removed = {r["doc_id"]: r["n_removed"] for r in passages.remove_repeats(docs, 35).collect()}
    assert removed == {i: 50 if i in (3, 7) else 0 for i in range(400)}


def test_passages_without_a_rare_run_are_found_too(documents, monkeypatch):
    expected = sorted(passages.remove_repeats(documents, 12).collect())
    monkeypatch.setattr(passages, "SAMPLED", 1)
    for frequent in (1, 3):
        monkeypatch.setattr(passages, "FREQUENT", frequent)
        assert sorted(passages.remove_repeats(documents, 12).collect()) == expected


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 24))
    made = [c + rng.standard_normal(24) * s for c in centres for s in (0, 0, 0.05, 0.2, 0.25, 0.3)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in enumerate([*made, *odd])]
    usable = {i: np.array(v) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    links = [(a, b) for a in unit for b in unit if a < b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.95]
    groups = _components([i for i, _ in rows], links)
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {
        i: (sum(i in pair for pair in links), groups[i]) for i, _ in rows}


def test_links_and_groups_of_vectors_are_not_broadcast(spark):
    rows = spark.createDataFrame([(i, [1.0, float(i % 3)]) for i in range(9)], "vec_id long, embedding array<float>")
    buckets = rows.selectExpr("vec_id AS item", "vec_id % 2 AS bucket")
    members = rows.selectExpr("vec_id AS item", "vec_id % 2 AS component", "1 AS weight")
    for found in (vectors.near_vectors(rows), grouping.shared_bucket_links(buckets), grouping.cells(members, "weight", 2)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_pairs_at_the_threshold_share_a_bucket():
    rng = np.random.default_rng(8)
    a, b = rng.standard_normal((2, 5000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    plan = vectors.bucket_plan(10_000, 0.95)
    first, second = (vectors._bucket_keys(x, *plan) for x in (a, 0.95 * a + (1 - 0.95**2) ** 0.5 * b))
    assert (first == second).any(axis=1).sum() >= 4995


def test_estimates_stay_within_their_bounds():
    x = np.random.default_rng(2).standard_normal((200, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near, error = vectors.estimates(x)
    assert (np.abs(near - x @ x.T) <= vectors.DEVIATIONS * error + 1e-5).all()


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None), (None, "a b c d e f", "en", "s", 11), (1, "a b c d e f", "en", "s", 11)]])
def test_empty_tables_null_ids_and_clashing_columns(spark, rows):
    docs = spark.createDataFrame(rows, DOCUMENT)
    for name in ("component", "component_id", "place", "_id", "text_key", "row"):
        docs = docs.withColumn(name, docs["lang"])
    for found in (line_dedup.dedup_lines(docs), minhash.near_duplicates(docs), passages.remove_repeats(docs, 3)):
        assert found.count() == len(rows)
