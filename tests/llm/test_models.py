"""Language and quality models, and the tiling that finds benchmark items."""

from __future__ import annotations

import numpy as np
import pytest

from regiopanel.llm import decontamination, language, quality
from regiopanel.llm.gru import ByteGru

# Made-up languages and labels.
STEMS = {"aa": ["kra", "tok", "zim"], "bb": ["ély", "oume", "ïa"]}


def _text(rng, stems, n):
    return " ".join("".join(rng.choice(stems, 2)) for _ in range(n))


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = ByteGru.new(3, 2)
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    text, lengths, classes = rng.integers(97, 101, (5, 4)), np.array([5, 5, 3, 1]), np.array([0, 1, 1, 0])
    _, found = model.gradients(text, lengths, classes)
    for name, weights in model.weights.items():
        at = (1, 98) if name[0] == "x" else (1, 0)
        weights[at] += 1e-5
        up = model.gradients(text, lengths, classes)[0]
        weights[at] -= 2e-5
        down = model.gradients(text, lengths, classes)[0]
        weights[at] += 1e-5
        assert found[name][at] == pytest.approx((up - down) / 2e-5, rel=1e-3, abs=1e-7)


def test_held_out_texts_get_their_language(spark):
    rng = np.random.default_rng(1)
    rows = [(i, _text(rng, STEMS[lang], int(rng.integers(3, 400))), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.identify(docs, language.train(docs.where("doc_id < 100 OR doc_id >= 900"))).collect()}
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in rows[100:]]) > 0.97
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (900, 901, 902))
    assert all(0 <= r["score"] <= 1 for r in found.values())
    untrained = language.identify(docs, language.train(docs.limit(0)))
    assert {r["lang_pred"] for r in untrained.collect()} == {"und"}


def test_held_out_texts_get_their_quality(spark):
    rng = np.random.default_rng(2)
    texts = [_text(rng, STEMS["aa"], 150) if i % 2 else " | ".join(_text(rng, STEMS["aa"], 1) for _ in range(150)) for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, i % 2) for i in range(300)), (900, 1), (5000, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r["score"] for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert np.mean([(found[i] >= 0.5) == bool(i % 2) for i in range(300, 400)]) > 0.95
    assert found[900] == found[901] and all(0 <= s <= 1 for s in found.values())
    assert quality.score(docs, quality.train(docs, labels.limit(0))).count() == 402


def test_junk_late_in_long_texts_is_learned(spark):
    rng = np.random.default_rng(4)
    words = [a + b for a in STEMS["aa"] for b in STEMS["aa"]]
    made = lambda mark, n: mark.join(rng.choice(words, n))
    texts = [made(" ", 700) + " " + (made(" ", 1300) if i % 2 else made(" | ", 900)) for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    found = {r["doc_id"]: r["score"] for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert np.mean([(found[i] >= 0.5) == bool(i % 2) for i in range(200, 300)]) > 0.9


def test_tiles_take_the_longest_match_first_and_never_overlap():
    text = np.array([1, 2, 3, 4, 5, 6, 99, 4, 5, 6, 7, 8, 9, 10, 11], dtype=np.uint64)
    item = np.arange(1, 12, dtype=np.uint64)
    found = decontamination.tiles(item, text, 3)
    assert found == [(3, 7, 8), (0, 0, 3)]
    assert decontamination.tiles(item[:2], text, 3) == []


def test_leaks_are_found_when_reordered_and_clean_texts_are_left(spark):
    rng = np.random.default_rng(3)
    item = [f"b{i}" for i in range(40)]
    noise = lambda n: [f"n{x}" for x in rng.integers(0, 10_000, n)]
    texts = {1: noise(50) + item + noise(50), 2: item[20:] + noise(30) + item[:20], 3: noise(300), 4: noise(20) + item[:20],
             5: [w.upper() for w in item], 6: []}
    docs = spark.createDataFrame([*((i, " ".join(t)) for i, t in texts.items()), (7, None), (None, " ".join(item))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, "too short"), (12, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["coverage"], r["n_tiles"]) for r in decontamination.leaks(docs, benchmark).collect()}
    assert found == {(1, 10): (1.0, 1), (2, 10): (1.0, 2), (5, 10): (1.0, 1)}
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0
