"""Periodic runs in texts: stretches in which the same sequence of words comes again and again.

The words of a slice of texts are compressed level by level. One kind of level joins each block of
equal symbols, the other joins pairs whose first symbol lies on one side of a split of the symbols
and whose second lies on the other. Equal passages are therefore compressed alike except near their
ends, and how far two places agree can be read off by climbing the levels and coming down again, in a
few steps per level (``common_words``). Places are compared on a grid: a run of period q holds two
words q apart whose first stands at a multiple of the grid's step, so a text of n words needs about
n log n pairs of places. Pairs of different words go at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.llm.words import ragged, scramble, slices, words_of

LEAST_WORDS = 12  # shorter runs don't count
_PLACES = 1 << 20  # compared at once
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND_DDL = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


class Level(NamedTuple):
    """The symbols of one level, and how they are joined to those of the next."""

    symbols: np.ndarray
    parent: np.ndarray  # of each symbol, its place in the next level
    first: np.ndarray  # of each symbol of the next level, where its own begin; then the end
    blocks: bool

    def mirrored(self) -> Level:
        """The same level for texts read backwards."""
        return Level(self.symbols[::-1], (len(self.first) - 2 - self.parent)[::-1],
                     (len(self.symbols) - self.first)[::-1], self.blocks)


def compress(symbols: np.ndarray) -> list[Level]:
    """Levels above a sequence of symbols, up to a single symbol; equal symbols have equal contents."""
    levels, known, turn = [], int(symbols.max(initial=0)) + 1, 0
    while len(symbols) > 1:
        starts = np.append(True, symbols[1:] != symbols[:-1])
        if blocks := not starts.all():
            at = np.flatnonzero(starts)
            sizes = np.diff(at, append=len(symbols))
            joined, at = np.flatnonzero(sizes > 1), at[sizes > 1]
            keys = symbols[at] * (int(sizes.max()) + 1) + sizes[joined]
        else:
            turn += 1
            side = (scramble(symbols.astype(np.uint64) + np.uint64(turn << 40)) & np.uint64(1)).astype(np.int8)
            change = np.diff(side)
            at = np.flatnonzero(change == (1 if (change > 0).sum() >= (change < 0).sum() else -1))
            if not len(at):
                continue
            starts[at + 1] = False
            joined = at - np.arange(len(at))
            keys = symbols[at] * known + symbols[at + 1]
        distinct, names = np.unique(keys, return_inverse=True)
        first = np.flatnonzero(starts)
        above = symbols[first]
        above[joined] = known + names
        levels.append(Level(symbols, np.cumsum(starts) - 1, np.append(first, len(symbols)), blocks))
        symbols, known = above, known + len(distinct)
    return levels


def common_words(levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many words from ``i`` on equal those from ``j`` on, for many pairs of different places.

    Needs a symbol at the sequence's end that occurs nowhere else. On the way up, symbols are compared
    until both places stand where a symbol of the next level begins. On the way down, the first of the
    differing symbols' contents are compared; at most one part is equal on each level.
    """
    x, y, open_ = i.copy(), j.copy(), np.arange(len(i))
    stopped = []
    for level in levels:
        a, b = x[open_], y[open_]
        above_a, above_b = level.parent[a], level.parent[b]
        same = level.symbols[a] == level.symbols[b]
        within = same & ((level.first[above_a] != a) | (level.first[above_b] != b))
        left_a, left_b = level.first[above_a + 1] - a, level.first[above_b + 1] - b
        step = np.where(within, np.minimum(left_a, left_b), 0)
        up = same & (~within | (left_a == left_b))
        x[open_], y[open_] = np.where(up, above_a + within, a + step), np.where(up, above_b + within, b + step)
        stopped.append(open_[~up])
        open_ = open_[up]
        if not len(open_):
            break
    low = stopped.pop()
    for level, here in zip(levels[len(stopped) - 1::-1] if stopped else [], stopped[::-1], strict=True):
        above_a, above_b = x[low], y[low]
        a, b = level.first[above_a], level.first[above_b]
        same = level.symbols[a] == level.symbols[b]
        step = np.minimum(level.first[above_a + 1] - a, level.first[above_b + 1] - b) if level.blocks else 1
        x[low], y[low] = a + same * step, b + same * step
        low = np.concatenate([low, here])
    return x - i


def _grid(first: np.ndarray, sizes: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places, distances and grid steps at which runs of at least ``least`` words are looked for."""
    period = ragged(np.ones(len(sizes), np.int64), sizes // 2)
    owner = np.repeat(np.arange(len(sizes)), sizes // 2)
    step = np.maximum(period, least - period)
    count = np.maximum(sizes[owner] - 1 - period, -1) // step + 1
    upto, start = np.cumsum(count), 0
    while start < len(count):
        end = max(start + 1, int(np.searchsorted(upto, (upto[start - 1] if start else 0) + _PLACES, side="right")))
        own = slice(start, end)
        number = ragged(np.zeros(end - start, np.int64), count[own])
        q, s = np.repeat(period[own], count[own]), np.repeat(step[own], count[own])
        yield np.repeat(first[owner[own]], count[own]) + number * s, q, s
        start = end


def runs_of(words: np.ndarray, first: np.ndarray, sizes: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs as rows of start, length and smallest period, by start and then period.

    ``words`` holds each text's words from ``first`` on, and before, between and after the texts a
    symbol that occurs nowhere else. A run has at least ``least`` words and two periods, and no
    neighbouring word continues it.
    """
    levels = compress(words)
    mirrored = [level.mirrored() for level in levels]
    found = [np.zeros((0, 3), np.int64)]
    for place, period, step in _grid(first, sizes, least):
        equal = words[place] == words[place + period]
        place, period, step = place[equal], period[equal], step[equal]
        before = common_words(mirrored, len(words) - place, len(words) - place - period)
        new = before < step  # otherwise an earlier place of the grid finds the run
        place, period, before = place[new], period[new], before[new]
        length = before + period + common_words(levels, place, place + period)
        long = length >= np.maximum(least, 2 * period)
        found.append(np.stack([place - before, length, period], axis=1)[long])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of a run's period covers the same stretch.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Texts of ``counts`` words each, joined by one space."""
    sizes = ends - starts + 1
    upto = np.cumsum(counts)
    sizes[upto[counts > 0] - 1] -= 1  # no space after a text's last word
    bytes_upto = np.append(0, np.cumsum(sizes))
    places = ragged(starts, sizes)
    out = data[np.minimum(places, len(data) - 1)] if len(data) else data
    out[bytes_upto[1:][ends - starts < sizes] - 1] = ord(" ")
    offsets = np.append(0, bytes_upto[upto])
    return pa.Array.from_buffers(pa.large_string(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(out)])


def _describe(batch: pa.RecordBatch, least: int) -> pa.RecordBatch:
    words = words_of(batch["text"])
    sizes = words.counts()
    lengths = words.ends - words.starts
    letters = words.data[ragged(words.starts, lengths)]
    values = pa.Array.from_buffers(pa.large_binary(), len(lengths), [
        None, pa.py_buffer(np.append(0, np.cumsum(lengths))), pa.py_buffer(letters)])
    names = values.dictionary_encode().indices.to_numpy().astype(np.int64)
    # One symbol of its own stands before each text and one at the end.
    first = words.offsets[:-1] + np.arange(len(sizes)) + 1
    sequence = len(names) + np.arange(len(names) + len(sizes) + 1)
    places = ragged(first, sizes)
    sequence[places] = names
    runs = runs_of(sequence, first, sizes, least)

    dropped = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(dropped)[places] == 0
    kept_upto = np.append(0, np.cumsum(kept))
    text = _joined(words.data, words.starts[kept], words.ends[kept], np.diff(kept_upto[words.offsets]))

    owner = np.searchsorted(first, runs[:, 0], side="right") - 1
    rows = pa.StructArray.from_arrays([runs[:, 0] - first[owner], runs[:, 1], runs[:, 2]], fields=list(_RUN))
    offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=len(sizes)))).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], pa.array(sizes), pa.ListArray.from_arrays(pa.array(offsets), rows), text.cast(pa.string())],
        names=["doc_id", "n_words", "runs", "text"])


def find_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``text`` without repetitions, for every whole text.

    A run is ``start`` (a word's number), ``length`` and smallest ``period`` in words; runs stand by start,
    then period. ``text`` holds the words outside repetitions, joined by one space: of a run, the
    first period stays unless another run drops it. A null or empty text has no runs and an empty
    text. Each row is described for itself, repeated ids included; other columns are ignored.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _describe(part, least)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, FOUND_DDL)


def summarize_runs(found: DataFrame) -> DataFrame:
    """One row per text of ``find_runs``: its number of runs, its longest one, and digests to compare texts by.

    Of equally long runs the first counts, then the one of smallest period. ``exponent_milli`` is how
    often the period fits into the run, in thousandths. Without a run, its four columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"), "_longest.length",
        (-F.col("_longest.period")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
