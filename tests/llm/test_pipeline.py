"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import zlib

import corpus_pipeline
from regiopanel.llm.queries import word_tokenizer
from regiopanel.llm.tokens import WordTokenizer

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def test_unlabelled_documents_with_letters_stay(spark):
    texts = ["plain words", "\u00e9", "12 !", "", None]
    docs = spark.createDataFrame([(i, t, None, "made", len(t or "")) for i, t in enumerate(texts)], DOCUMENT)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1]


def test_predictions_fill_in_languages_and_reject_texts_of_none(spark):
    # Made-up words of two alphabets stand for two languages; the columns clash with the predictions' names.
    words = {"aa": "abba caba daca bad", "bb": "xyz zyx wyz zzy wx"}
    texts = [(10 * i + k, " ".join([t] * 30), lang, "clash", 0.1) for k in range(10) for i, (lang, t) in enumerate(words.items(), 1)]
    texts += [(1, " ".join([words["bb"]] * 9), None, None, None), (2, "12 34", "aa", None, None), (3, None, None, None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, lang_pred string, score double")
    kept = corpus_pipeline.known_language(spark, docs, "")
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert kept.dtypes == docs.dtypes and set(rows) == {t[0] for t in texts} - {2, 3}
    assert rows[1]["lang"] == "bb" and all(rows[t[0]] == t for t in texts[:20])


def test_stages_take_out_repeats_and_leaks(spark, tmp_path):
    # Made-up documents: two that share three lines, a near copy, and one that holds a benchmark item.
    item = " ".join(f"question{i}" for i in range(30))
    body = [" ".join(f"{name}{i}" for i in range(60)) for name in ("one", "two", "three", "four")]
    shared = "\nsame line\nand another\nthe last\n"
    rows = [(1, body[0] + shared, "en"), (2, body[1] + shared, "en"), (3, body[2], "en"), (4, body[2] + " more", "en"),
            (5, body[3] + " " + item, "en"), (6, None, "en")]
    docs = spark.createDataFrame([(i, t, lang, "made", len(t or "")) for i, t, lang in rows], DOCUMENT)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    lines = corpus_pipeline.unrepeated_lines(spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in lines.where("text LIKE '%another%'").collect()} == {1}
    assert {r["doc_id"] for r in corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path)).collect()} == {1, 2, 3, 5, 6}
    assert {r["doc_id"] for r in corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect()} == {1, 2, 3, 4, 6}


def test_packed_sequences_hold_their_tokens(spark):
    docs = spark.createDataFrame([(1, "Some words, and more!"), (2, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in corpus_pipeline.packed(spark, docs, "").collect()}
    encoded = WordTokenizer(word_tokenizer()).encode_texts(["Some words, and more!", None])
    assert [bytes(found[i]["ids"]) for i in (1, 2)] == [ids + bytes(4) for ids in encoded]
    assert all(zlib.crc32(r["ids"]) == r["ids_crc32"] for r in found.values())
