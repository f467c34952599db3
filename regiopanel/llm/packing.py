"""Packing documents into training sequences of a fixed width with as little padding as possible.

Which lengths share a sequence is planned on the histogram of piece lengths alone. It has at most
``width`` entries however many documents there are. Each length is looked up by what exactly fills
the gap: one piece, a pair, or three. A combination is used as often as its lengths are available.
Where nothing fills a gap exactly, the longest piece that fits goes in and the search goes on with
the rest. The plan gives every length runs of ranks; numbering the pieces of each length then places
every piece without moving the texts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiopanel.llm.storage import stored
from regiopanel.llm.tokens import word_tokenizer
from regiopanel.llm.words import slices

PIECE_DDL = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, part int, place long"


class _Lengths:
    """Available pieces by length, with bit sets that answer which lengths add up to a gap."""

    def __init__(self, counts: dict[int, int], width: int):
        self.width, self.counts = width, Counter()
        self.there = self.mirrored = 0  # bit n: length n is available; length width - n is
        for length, n in counts.items():
            self.add(length, n)

    def add(self, length: int, n: int) -> None:
        before = self.counts[length]
        self.counts[length] = before + n
        if (before > 0) != (before + n > 0):
            self.there ^= 1 << length
            self.mirrored ^= 1 << (self.width - length)

    def longest(self, most: int) -> int:
        return (self.there & ((1 << (most + 1)) - 1)).bit_length() - 1

    def pair(self, total: int) -> tuple[int, ...] | None:
        """Two available pieces of ``total`` together, as unequal as possible."""
        both = self.there & (self.mirrored >> (self.width - total)) & ((1 << total) - 1)
        while both:
            longer = both.bit_length() - 1
            if 2 * longer != total or self.counts[longer] > 1:
                return (longer, total - longer)
            both ^= 1 << longer
        return None

    def exact(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available pieces that fill ``gap`` exactly."""
        if self.there >> gap & 1:
            return (gap,)
        if found := self.pair(gap):
            return found
        length = self.longest(gap - 2)
        while length > 0 and 3 * length >= gap:
            self.add(length, -1)
            found = self.pair(gap - length)
            self.add(length, 1)
            if found:
                return (length, *found)
            length = self.longest(length - 1)
        return None


def plan(counts: dict[int, int], width: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths that share a sequence, and how many sequences each gets.

    Few pieces can leave exact fills with awkward lengths at the end, so a plan that always takes
    the longest fitting piece is made too, and the one with fewer sequences is returned.
    """
    return min((_fill(counts, width, exact) for exact in (True, False)), key=lambda found: sum(n for _, n in found))


def _fill(counts: dict[int, int], width: int, exact: bool) -> list[tuple[tuple[int, ...], int]]:
    left, found = _Lengths(counts, width), []
    while (length := left.longest(width)) > 0:
        chosen, gap = [length], width - length
        left.add(length, -1)
        while gap and (nxt := left.longest(gap)) > 0:
            fill = exact and left.exact(gap) or (nxt,)
            for x in fill:
                left.add(x, -1)
            chosen += fill
            gap -= sum(fill)
        times = 1 + min(left.counts[x] // n for x, n in Counter(chosen).items())
        for x in chosen:
            left.add(x, 1 - times)
        found.append((tuple(chosen), times))
    return found


def cut_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, width: int, keep_ids: bool = False) -> DataFrame:
    """Token ids of each text and ``end_id``, cut where they exceed ``width``.

    ``part`` and ``place`` number the pieces of one length within the task that made them.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part_id, seen = word_tokenizer(tokenizer_path), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode_texts(part["text"].to_pylist()), strict=True):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * width)):
                        own = ids[start:start + 4 * width]
                        length = len(own) // 4
                        rows.append((doc_id, piece, start // 4, length, zlib.crc32(own), own if keep_ids else None,
                                     part_id, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), _PIECE.types, strict=True)],
                    schema=_PIECE)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_DDL)


_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("ids", pa.binary()), ("part", pa.int32()), ("place", pa.int64())])


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, width: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``width`` ids.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``, and with ``keep_ids`` the ids themselves. A null or empty text is its end id alone.
    Repeated rows and null document ids are packed like any other. An empty table gives no rows.
    """
    pieces = stored(cut_pieces(docs, tokenizer_path, end_id, width, keep_ids), "packing")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    # Slot tables: ranks first, first + 1, ... of a length go to sequences base, base + 1, ...
    slots, base, used = [], 0, Counter()
    for lengths, times in plan(counts, width):
        offset = 0
        for length in lengths:
            slots.append((length, used[length], base, offset))
            used[length] += times
            offset += length
        base += times
    slots.sort()
    table = np.array(slots, dtype=np.int64).reshape(-1, 4)
    by_length = np.searchsorted(table[:, 0], np.arange(width + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.empty((len(length), 2), dtype=np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for n in np.unique(lengths):
            own, rows = table[by_length[n]:by_length[n + 1]], lengths == n
            slot = own[np.searchsorted(own[:, 1], ranks[rows], side="right") - 1]
            out[rows] = np.stack([slot[:, 2] + ranks[rows] - slot[:, 1], slot[:, 3]], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(firsts, ["length", "part"]).withColumn("at", place("length", F.col("place") + F.col("before")))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"]
    return ranked.select(*columns, *(["ids"] if keep_ids else []))
