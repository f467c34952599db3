"""Byte-pair encoding of whole texts and back, with cuts that no token can cross.

Two neighbouring bytes that stand side by side in no token of the vocabulary can never end up in one
token. Every such pair marks a certain cut, and the ends of words are cuts of the same kind, because
no token goes on after a byte that ends a word. The fragments between cuts are encoded independently
and their ids concatenated. Equal fragments of a slice of text are encoded once, all new ones side by
side in NumPy. A bounded number is remembered from one slice to the next.

Handles tokenizer files that lower-case texts, split them by ``SPLIT``, drop white space and mark the
last byte of a word. Without a decoder in the file, decoded text is the tokens joined by spaces.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regiopanel.llm.words import ragged, slices

# How the handled tokenizers split normalized text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
KNOWN = 400_000  # fragments whose ids are remembered, some 30 MB; with more, all are forgotten
PART_CHARS = 1 << 20  # a longer text is encoded in parts that end before white space
_SPACE, _LETTER, _NUMBER, _OTHER, _SPECIAL, _UNKNOWN = range(6)
FIRST_SPECIAL = 0xF8  # bytes from here on never occur in UTF-8 and stand for special tokens
_BLANK = re.compile("[ \t\n\r]")
_NEVER = np.iinfo(np.int32).max


def _edges(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values begin and where they end."""
    change = values[1:] != values[:-1]
    return np.append(True, change)[:len(values)], np.append(change, True)[:len(values)]


def _byte_names() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself where it can be printed."""
    printed = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in printed else next(others)) for b in range(256)]


@lru_cache(maxsize=1)
def word_end_bpe(path: str) -> WordEndBpe:
    """The process's coder of this file."""
    return WordEndBpe(path)


class WordEndBpe:
    """Encodes texts to token ids and decodes ids. A symbol is a byte, plus 256 if it ends a word."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        file = json.loads(self.tokenizer.to_str())
        model, added = file["model"], self.tokenizer.get_added_tokens_decoder()
        end, steps = model["end_of_word_suffix"], file["pre_tokenizer"].get("pretokenizers", [{}])
        if (model["type"] != "BPE" or not end or steps[0].get("pattern") != {"Regex": SPLIT} or file["decoder"]
                or any(t.normalized or t.lstrip or t.rstrip or t.single_word for t in added.values())
                or len(added) > 256 - FIRST_SPECIAL):
            raise ValueError(f"{path} isn't a word-end BPE that splits words as expected")
        vocabulary, names, self.word_end = model["vocab"], _byte_names(), end
        self.first_ids = np.array([vocabulary[n] for n in names] + [vocabulary[n + end] for n in names], dtype=np.int32)
        self.specials = {t.content: bytes([FIRST_SPECIAL + i]) for i, t in enumerate(added.values())}
        self.first_ids[256 + FIRST_SPECIAL:][:len(added)] = list(added)
        self.special = re.compile("|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) or "(?!)")
        strings = vocabulary | {t.content: i for i, t in added.items()}
        self.tokens = pa.array(sorted(strings, key=strings.get), pa.large_string())

        symbol = {n: b for b, n in enumerate(names)}
        self.together = np.zeros((512, 512), dtype=bool)  # pairs of symbols that some token holds side by side
        for token in vocabulary:
            own = [symbol[c] for c in token.removesuffix(end)]
            if own and token.endswith(end):
                own[-1] += 256
            self.together[own[:-1], own[1:]] = True
        merges = np.array([[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in model["merges"]], dtype=np.int64)
        keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(keys)
        self.pairs, self.ranks, self.merged = keys[order], order.astype(np.int32), merges[:, 2].astype(np.int32)
        self.first_ranks = self._rank(self.first_ids[:, None], self.first_ids)

        self.kinds = np.full(0x110000, _UNKNOWN, dtype=np.uint8)
        self._learn_kinds(np.arange(128))
        self._forget()

    def _learn_kinds(self, points: np.ndarray) -> None:
        """Ask the tokenizer's own splitter for the kind of new characters, so that both agree on all."""
        for point in points.tolist():
            parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(f"a{chr(point) * 2}1")
            joined = parts[0][1][1] > 1
            self.kinds[point] = {4: _NUMBER, 3: _OTHER}.get(len(parts), _LETTER if joined else _SPACE)

    def _normal(self, text: str) -> bytes:
        """Normalized text as UTF-8; lower case is all it takes below 256, where no character combines."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.tokenizer.normalizer.normalize_str(text).encode()
        return text.lower().encode()

    def _prepared(self, text: str) -> bytes:
        """Normalized text in which one byte stands for each special token."""
        if not self.special.search(text):
            return self._normal(text)
        ends = [0, *(x for m in self.special.finditer(text) for x in m.span()), len(text)]
        return b"".join(self.specials[text[a:b]] if i % 2 else self._normal(text[a:b])
                        for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)))

    def _symbols(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all words, and their places in ``data``."""
        kind = self.kinds[np.where(data < 128, data, 0)]
        kind[data >= FIRST_SPECIAL] = _SPECIAL
        for least, most, size in ((0xC0, 0xE0, 2), (0xE0, 0xF0, 3), (0xF0, FIRST_SPECIAL, 4)):
            at = np.flatnonzero((data >= least) & (data < most))
            point = data[at].astype(np.int64) & (0xFF >> (size + 1))
            for k in range(1, size):
                point = point << 6 | data[at + k] & 0x3F
            self._learn_kinds(np.unique(point[self.kinds[point] == _UNKNOWN]))
            for k in range(size):
                kind[at + k] = self.kinds[point]
        leads = (data & 0xC0) != 0x80
        first = leads & ((kind == _NUMBER) | (kind == _SPECIAL))
        first[0] = True
        first[1:] |= kind[1:] != kind[:-1]
        # A mark that starts a word and is followed by one of these endings takes it along.
        at = np.flatnonzero(first[:-3] & (data[:-3] == ord("'")))
        one, two = data[at + 1], data[at + 1].astype(np.int32) << 8 | data[at + 2]
        single = np.isin(one, list(b"stmd"))
        double = ~single & np.isin(two, [int.from_bytes(x, "big") for x in (b"re", b"ve", b"ll")])
        first[at[single | double] + 1] = False
        first[at[single] + 2] = True
        first[at[double] + 3] = True
        inside = np.flatnonzero(kind != _SPACE)
        last = np.append(first[1:], True)[inside]
        return data[inside] + np.uint16(256) * last, inside

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How early each pair of neighbouring ids is merged."""
        key = left.astype(np.int64) << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[found] == key, self.ranks[found], _NEVER)

    def _fragments(self, symbols: np.ndarray) -> np.ndarray:
        """Where a fragment begins: at every pair that no token holds."""
        return np.flatnonzero(np.append(True, ~self.together[symbols[:-1], symbols[1:]]))

    def _merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many fragments at once, and how many each has.

        Every round merges each fragment's best-ranked pair wherever it occurs there. A merge only makes
        pairs of later rank, so that is the order in which pairs would be merged one by one.
        """
        ids, owner = self.first_ids[symbols], np.repeat(np.arange(len(sizes)), sizes)
        done_ids, done_owner = [], []

        ranks = np.append(self.first_ranks[symbols[:-1], symbols[1:]], _NEVER)
        ranks[np.cumsum(sizes) - 1] = _NEVER
        while len(ids):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(ids))))
            over = best == _NEVER
            if over.any():
                done_ids.append(ids[over])
                done_owner.append(owner[over])
                ids, owner, ranks, best = ids[~over], owner[~over], ranks[~over], best[~over]
            at = np.flatnonzero(ranks == best)
            run = np.flatnonzero(np.append(True, np.diff(at) != 1))  # in aaaa, the pairs overlap: take every other one
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            ids[at] = self.merged[ranks[at]]
            kept = np.ones(len(ids), dtype=bool)
            kept[at + 1] = False
            at = at - np.arange(len(at))
            ids, owner, ranks = ids[kept], owner[kept], ranks[kept]
            ranks[at] = _NEVER
            changed = np.concatenate([at, at[at > 0] - 1])
            changed = changed[changed < len(ids) - 1]
            changed = changed[owner[changed] == owner[changed + 1]]
            ranks[changed] = self._rank(ids[changed], ids[changed + 1])
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and the number of each one's; null is empty."""
        parts, owner = [], []
        for i, text in enumerate(texts):
            start = 0
            while text and start < len(text):
                cut = _BLANK.search(text, start + PART_CHARS) if len(text) - start > PART_CHARS else None
                end = cut.start() if cut else len(text)
                parts.append(self._prepared(text[start:end]))
                owner.append(i)
                start = end
        found, counts, counted = [], np.zeros(len(texts), np.int64), 0
        while counted < len(parts):
            size, stop = 0, counted
            while stop < len(parts) and (stop == counted or size + len(parts[stop]) <= 4 * PART_CHARS):
                size += len(parts[stop])
                stop += 1
            ids, numbers = self._encode_parts(parts[counted:stop])
            found.append(ids)
            np.add.at(counts, owner[counted:stop], numbers)
            counted = stop
        return np.concatenate(found) if found else np.zeros(0, "<u4"), counts

    def _encode_parts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"\n".join([*parts, b"\n\n"]), np.uint8)
        ends = np.cumsum([len(p) + 1 for p in parts])
        symbols, places = self._symbols(data)
        if not len(symbols):
            return np.zeros(0, "<u4"), np.zeros(len(parts), np.int64)
        starts = self._fragments(symbols)
        offsets = 2 * np.append(starts, len(symbols))
        fragments = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(symbols)])
        fragments = fragments.dictionary_encode()
        index = self._learn(fragments.dictionary)[fragments.indices.to_numpy()]
        own = self.known_sizes[index]
        totals = np.append(0, np.cumsum(own))
        upto = totals[np.searchsorted(places[starts], ends)]
        starts = np.cumsum(self.known_sizes) - self.known_sizes
        return self.known_ids[ragged(starts[index], own)].astype("<u4"), np.diff(upto, prepend=0)

    def _learn(self, distinct: pa.Array) -> np.ndarray:
        """Encode the fragments that aren't known yet, and tell each one's place among the known ones."""
        if len(self.known) > KNOWN:
            self._forget()
        places = pc.index_in(distinct, value_set=self.known).fill_null(-1).to_numpy().copy()
        missing = places < 0
        if missing.any():
            places[missing] = len(self.known) + np.arange(missing.sum())
            new = distinct.filter(pa.array(missing))
            lengths = pc.binary_length(new).to_numpy() // 2
            ids, sizes = self._merge(np.frombuffer(new.buffers()[2], np.uint16)[:lengths.sum()], lengths)
            self.known = pa.concat_arrays([self.known, new])
            self.known_ids = np.concatenate([self.known_ids, ids])
            self.known_sizes = np.concatenate([self.known_sizes, sizes])
        return places

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_binary())
        self.known_ids, self.known_sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The text of each run of ids: their tokens, joined by spaces."""
        offsets = pa.array(np.append(0, np.cumsum(counts)))
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, self.tokens.take(pa.array(ids))),
                              pa.scalar(" ", pa.large_string()))


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every whole ``text``.

    Equal to what the tokenizer file gives without added special tokens; special tokens written out
    in a text get their own ids. A null or empty text has no ids. Each row is encoded for itself,
    repeated ids and texts included; other columns are ignored. An empty table gives no rows. Memory
    is bounded by the longest run without white space.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_end_bpe(tokenizer_path)
        for batch in batches:
            for part in slices(batch, "text", 4 * PART_CHARS):
                ids, counts = coder.encode(part["text"].to_pylist())
                offsets = pa.py_buffer(4 * np.append(0, np.cumsum(counts)))
                binary = pa.Array.from_buffers(pa.large_binary(), len(part), [None, offsets, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([part["doc_id"], binary.cast(pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the decoded ``text``; null ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_end_bpe(tokenizer_path)
        for batch in batches:
            sizes = pc.binary_length(batch["ids"].fill_null(b"")).to_numpy()
            pieces = np.cumsum(sizes, dtype=np.int64) // (4 * PART_CHARS)  # a bounded number of ids at once
            for start, end in zip(*(np.flatnonzero(x) for x in _edges(pieces)), strict=True):
                part = batch.slice(start, end + 1 - start)
                ids = np.frombuffer(b"".join(part["ids"].fill_null(b"").to_pylist()), "<u4")
                text = coder.decode(ids, sizes[start:end + 1] // 4)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], text.cast(pa.string())],
                                                 names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
