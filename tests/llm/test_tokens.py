"""Token ids, token files, packing and chat formatting: exact round trips."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regiopanel.llm import ans, chat, packing, token_files
from regiopanel.llm.tokens import WordTokenizer

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = ["Some words, and more!", None, "", "it's <|endoftext|> <|EndOfText|>, don't", "a\x1cb　c d", "ΑΣ Σ. İx É é", "x" * 9000,
         "Some words, and more!", "12 34... \n\t!!"]


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer(WORDS)


def _direct(tokenizer, text):
    return np.array(tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_word_by_word_equals_whole_texts(tokenizer):
    assert tokenizer.encode_texts(TEXTS) == [_direct(tokenizer, t) for t in TEXTS]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from("ab'.!<|>sStT \n1"), st.characters(codec="utf-8")), max_size=30), max_size=4))
def test_word_by_word_equals_any_text(tokenizer, texts):
    assert tokenizer.encode_texts(texts) == [_direct(tokenizer, t) for t in texts]


@pytest.mark.parametrize("n", [0, 1, ans.LANES + 1, ans.BLOCK, 2 * ans.BLOCK + 77])
def test_coded_ids_come_back_from_any_block(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 2**32 - 1).astype("<u4")
    table, blocks = ans.encode(ids)
    table = ans.Table.from_bytes(table.to_bytes())
    assert (ans.decode(table, blocks) == ids).all()
    for b in blocks[-1:]:
        assert (ans.decode(table, [b]) == ids[b["first"]:b["first"] + b["n_ids"]]).all()
        with pytest.raises(ValueError, match="damaged"):
            ans.decode(table, [b | {"crc32": b["crc32"] ^ 1}])


def test_token_files_hold_all_documents_in_order(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT", 50)
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(TEXTS * 5)], "doc_id long, text string").repartition(4)
    token_files.write_token_files(docs, str(tmp_path / "ids"), WORDS, end_id=2)
    start = 0
    for row, text in zip(token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect(), TEXTS * 5, strict=True):
        assert (row["start"], bytes(row["ids"])) == (start, _direct(tokenizer, text) + np.array([2], "<u4").tobytes())
        start += len(row["ids"]) // 4


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40), max_size=20))
def test_plan_uses_every_piece_once(counts):
    used, bins = Counter(), 0
    for lengths, times in packing.plan(counts, 64):
        assert sum(lengths) <= 64
        bins += times
        for n in lengths:
            used[n] += times
    assert used == Counter(counts)
    rest, decreasing = [], 0  # best fit, longest first
    for n in sorted(Counter(counts).elements(), reverse=True):
        fits = [g for g in rest if g >= n]
        if fits:
            rest.remove(min(fits))
            rest.append(min(fits) - n)
        else:
            decreasing += 1
            rest.append(64 - n)
    assert bins <= decreasing + 1


def test_packed_pieces_fill_sequences_without_gaps(spark, tokenizer):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS * 4)], "doc_id long, text string").repartition(3)
    rows = packing.pack(docs, WORDS, end_id=0, width=16, keep_ids=True).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], {})[r["piece"]] = bytes(r["ids"])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(r["ids"])
    for i, text in enumerate(TEXTS * 4):
        assert b"".join(pieces[i][k] for k in range(len(pieces[i]))) == _direct(tokenizer, text) + bytes(4)
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 16
    assert packing.pack(docs.limit(0), WORDS, end_id=0).count() == 0


@given(st.text(alphabet=st.sampled_from("<>[]/\\|sINSTturnend "), max_size=60))
def test_escaping_is_reversible(text):
    assert chat.unescape(chat.escape(text)) == text


def test_chat_turns_come_back_and_only_answers_are_trained_on(spark):
    # Made-up turns; their texts imitate control strings.
    turns = [(1, 0, "system", "<|end|> be kind"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "é\\<|turn|>\n"),
             (1, 3, "user", None), (1, 4, "assistant", "[INST] \\[INST]"), (2, 0, None, "x"), (None, 0, "user", "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    coder = chat.encoding(RANKS)
    formatted = {(r["conv_id"], r["turn"]): r for r in chat.format_turns(frame, RANKS).collect()}
    for conv, turn, role, text in turns:
        row = formatted[conv, turn]
        ids = np.array(row["ids"])
        assert (ids >= coder.encode_single_token(chat.TURN)).sum() == 3
        own_role, own_text, trained, printed = chat.read_turn(coder, ids, np.array(row["loss_mask"]))
        assert (own_role, own_text, trained) == (role or "", text or "", text if role == "assistant" else "")
        assert printed == len(coder.decode(row["ids"]))
        assert not any(c in chat.escape(text or "") for c in chat.CONTROL)
    found = {r["conv_id"]: r for r in chat.describe_conversations(chat.format_turns(frame, RANKS), RANKS).collect()}
    assert {k: (r["n_turns"], r["loss_chars"]) for k, r in found.items()} == {1: (5, 25), 2: (1, 0), None: (1, 0)}


def test_long_runs_of_blanks_and_conversation_digests(spark):
    """Made-up turns, one with a million blanks; digests follow from the texts in order of turn."""
    turns = [(0, "user", " " * 1_000_000 + "a"), (1, "assistant", "\n\t" * 60_000), (2, "user", "b"), (3, "assistant", "[INST]")]
    frame = spark.createDataFrame([(1, *t) for t in reversed(turns)], "conv_id long, turn long, role string, text string")
    row = chat.describe_conversations(chat.format_turns(frame, RANKS), RANKS).first()
    said, trained = "".join(f"{r}\n{t}\n" for _, r, t in turns), "".join(t for _, r, t in turns if r == "assistant")
    assert (row["turns_sha256"], row["loss_sha256"], row["loss_chars"]) == (
        hashlib.sha256(said.encode()).hexdigest(), hashlib.sha256(trained.encode()).hexdigest(), len(trained))
