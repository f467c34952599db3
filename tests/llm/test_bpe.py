"""Byte-pair coding by forced cuts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regiopanel.llm import bpe, queries

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["Some words, and more!", None, "", " \n", "it's <|endoftext|> <|EndOfText|>, don't'stop ''s 'r", "a\x1cb　c d", "ΑΣ Σ. İx É é",
         "x" * 9000, "12 34... \n\t!!", "中文字符 𝒳 ½²", "a\n" * 3000]


@pytest.fixture(scope="module")
def coder():
    return bpe.WordEndBpe(WORDS)


def _expected(coder, text):
    ids = coder.tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, coder.tokenizer.decode(ids, skip_special_tokens=False)


def _check(coder, texts):
    ids, counts = coder.encode(texts)
    decoded = coder.decode(ids, counts).to_pylist()
    parts = np.split(ids, np.cumsum(counts)[:-1]) if texts else []
    assert [(p.tolist(), d) for p, d in zip(parts, decoded, strict=True)] == [_expected(coder, t) for t in texts]


def test_ids_and_text_equal_the_library(coder, monkeypatch):
    _check(coder, TEXTS)
    _check(coder, [])
    monkeypatch.setattr(bpe, "PART_CHARS", 16)
    _check(coder, TEXTS)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from("abdelmrstv'.!<|> \n1"), st.characters(codec="utf-8")), max_size=30), max_size=4))
def test_any_text_equals_the_library(coder, texts):
    _check(coder, texts)


def test_no_token_crosses_a_cut(coder):
    pairs = [("q", "x"), ("t", "h")]
    ids = [[t for t in coder.tokenizer.get_vocab() if a + b in t] for a, b in pairs]
    assert [bool(coder.together[ord(a), ord(b)] or coder.together[ord(a), 256 + ord(b)]) for a, b in pairs] == [bool(t) for t in ids]


def test_other_tokenizer_files_are_refused():
    with pytest.raises(ValueError, match="word-end BPE"):
        bpe.WordEndBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_digests_of_whole_texts(spark, coder, tmp_path):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in queries.encoded_and_decoded_texts(spark, str(tmp_path)).collect()}
    for i, text in enumerate(TEXTS):
        ids, decoded = _expected(coder, text)
        assert rows[i][1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                               hashlib.sha256(decoded.encode()).hexdigest())
    assert bpe.decode_ids(bpe.encode_texts(docs.limit(0), WORDS), WORDS).count() == 0
