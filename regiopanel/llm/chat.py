"""Chat conversations as token ids with a loss mask.

Each turn is formatted on its own: reserved ids mark the turn's start, the end of its role and the
end of its text, and the encoded role and text are spliced between them. Reserved ids lie above the
tokenizer's vocabulary, so no text can produce them. In the printed form they are control strings;
where a text holds a control string, of this template or another common one, a backslash goes in
after its first character, and comes out again when it is read back.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.llm.words import slices

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings escaped in texts: this template's and those of other common ones.
CONTROL = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
           "<|startoftext|>", "<|endoftext|>")
_TAILS = "|".join(re.escape(c[1:]) for c in sorted(CONTROL, key=len, reverse=True))
_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_TAILS})")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")
# How the vocabulary splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANKS_AT_ONCE = 50_000  # the library overflows its stack on runs of several 100,000
_BLANKS = re.compile(rf"\s{{1,{BLANKS_AT_ONCE}}}")
TURN_DDL = "conv_id long, turn long, ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def encoding(ranks_path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a ranks file, with the template's three reserved ids after it."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    first = max(ranks.values()) + 1
    return tiktoken.Encoding("chat", pat_str=_SPLIT, mergeable_ranks=ranks,
                             special_tokens={c: first + i for i, c in enumerate((TURN, TEXT, END))})


def encode(coder: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text. A run of more than ``BLANKS_AT_ONCE`` blanks is encoded in parts of that size."""
    cuts = [0, len(text)]
    if len(text) > BLANKS_AT_ONCE:
        cuts[1:1] = [run.end() for run in _BLANKS.finditer(text) if run.end() - run.start() == BLANKS_AT_ONCE]
    return [i for start, end in pairwise(cuts) for i in coder.encode_ordinary(text[start:end])]


def assemble(segments: list[tuple[list[int], bool]]) -> tuple[np.ndarray, np.ndarray]:
    """Join encoded segments; the mask is true over those marked as trained on.

    Marks go up by one where such a segment starts and down where it ends; their running sum is the
    mask.
    """
    sizes = np.array([len(ids) for ids, _ in segments])
    ends = np.cumsum(sizes)
    trained = np.array([t for _, t in segments])
    steps = np.zeros(ends[-1] + 1, dtype=np.int32)
    np.add.at(steps, (ends - sizes)[trained], 1)
    np.add.at(steps, ends[trained], -1)
    return np.concatenate([np.array(ids, dtype=np.int32) for ids, _ in segments]), np.cumsum(steps[:-1]) > 0


def format_turns(turns: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids and loss mask of every turn; a conversation is its rows' ids in order of ``turn``.

    Input ``conv_id``, ``turn``, ``role``, ``text``. The mask covers the text of ``assistant`` turns
    and nothing else. Null roles and texts are empty.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks_path)
        turn, text_mark, end = ([coder.encode_single_token(c)] for c in (TURN, TEXT, END))
        for batch in batches:
            for part in slices(batch, "text"):
                done = [assemble([(turn, False), (encode(coder, escape(role or "")), False), (text_mark, False),
                                  (encode(coder, escape(text or "")), role == "assistant"), (end, False)])
                        for role, text in zip(part["role"].to_pylist(), part["text"].to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part["conv_id"], part["turn"], pa.array([d[0] for d in done], pa.list_(pa.int32())),
                     pa.array([d[1] for d in done], pa.list_(pa.bool_()))], names=["conv_id", "turn", "ids", "loss_mask"])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return rows.mapInArrow(build, TURN_DDL)


def read_turn(coder: tiktoken.Encoding, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
    """Role, text, text under the loss mask, and length in print of one formatted turn."""
    edge = int(np.flatnonzero(ids == coder.encode_single_token(TEXT))[0])
    role, text = (coder.decode(part.tolist()) for part in (ids[1:edge], ids[edge + 1:-1]))
    printed = len(TURN) + len(role) + len(TEXT) + len(text) + len(END)
    return unescape(role), unescape(text), unescape(coder.decode(ids[mask].tolist())), printed


def describe_conversations(formatted: DataFrame, ranks_path: str) -> DataFrame:
    """What formatted conversations say, read back from their ids; one row per ``conv_id``.

    ``n_turns``; ``turns_sha256`` of role and text, a line feed after each; ``loss_chars`` and
    ``loss_sha256`` of all text under the loss mask; ``formatted_chars`` in print. Turns are read
    one after the other in order of ``turn``, equal ones by their ids, so a conversation of any
    length needs little memory. A null ``conv_id`` is a conversation too.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, now, done = encoding(ranks_path), None, []

        def close() -> None:
            if now:
                done.append((now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5]))

        for batch in batches:
            for conv_id, ids, mask in zip(*(batch[c] for c in ("conv_id", "ids", "loss_mask")), strict=True):
                conv_id = conv_id.as_py()
                if now is None or now[0] != conv_id:
                    close()
                    now = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, trained, printed = read_turn(
                    coder, ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False))
                now[2].update(f"{role}\n{text}\n".encode())
                now[4].update(trained.encode())
                now[1], now[3], now[5] = now[1] + 1, now[3] + len(trained), now[5] + printed
            if len(done) >= 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d, strict=True)) for d in done], schema=schema)
                done = []
        close()
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d, strict=True)) for d in done], schema=schema)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")
