"""Finding benchmark passages in documents by greedy string tiling.

Runs of ``SEED`` words that a document shares with a benchmark item bring the two together. The
longest matches that don't overlap are then marked one after the other, found by their running
hashes. An item whose words are mostly covered has leaked, also when its parts were reordered.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.llm.storage import stored
from regiopanel.llm.words import slices, span_hashes, words_of

SEED = 5
FILTER_BITS = 23  # the filter of benchmark seeds takes 1 MB whatever the benchmark's size
_PART_BITS = 15  # bits in one of the pieces that Spark's bitmap functions build


def _seeds(texts: DataFrame, name: str, only: np.ndarray | None = None) -> DataFrame:
    """``id``, hashes of the ``words`` and distinct ``seeds`` of each text; with a filter, of the
    texts that have seeds in it."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = words_of(part["text"], lower_ascii=True)
                seeds, owner, _ = found.ngrams(SEED)
                if only is not None:
                    hit = only[seeds >> np.uint64(64 - FILTER_BITS)] & only[seeds & np.uint64((1 << FILTER_BITS) - 1)]
                    seeds, owner = seeds[hit], owner[hit]
                edges = np.searchsorted(owner, np.arange(len(part) + 1))
                own = np.flatnonzero(np.diff(edges))
                yield pa.RecordBatch.from_arrays([
                    part["id"].take(pa.array(own)),
                    pa.array([found.hashes[found.offsets[i]:found.offsets[i + 1]].tobytes() for i in own], pa.binary()),
                    pa.array([np.unique(seeds[edges[i]:edges[i + 1]]).view(np.int64) for i in own], pa.list_(pa.int64())),
                ], names=["id", "words", "seeds"])

    return texts.select(F.col(name).cast("long").alias("id"), "text").where("id IS NOT NULL").mapInArrow(
        build, "id long, words binary, seeds array<long>")


def _filter(items: DataFrame) -> np.ndarray:
    """A bit array with two bits set for each seed of the benchmark."""
    seed = F.explode("seeds").alias("s")
    low = (1 << FILTER_BITS) - 1
    places = items.select(seed).select(F.explode(F.array(
        F.shiftrightunsigned("s", 64 - FILTER_BITS), F.col("s").bitwiseAND(low))).alias("p"))
    parts = places.groupBy(F.shiftright("p", _PART_BITS).alias("part")).agg(
        F.bitmap_construct_agg(F.col("p").bitwiseAND((1 << _PART_BITS) - 1)).alias("bits")).collect()
    found = np.zeros((1 << (FILTER_BITS - _PART_BITS), 1 << (_PART_BITS - 3)), dtype=np.uint8)
    for row in parts:
        found[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return np.unpackbits(found.ravel(), bitorder="little").astype(bool)


def tiles(item: np.ndarray, text: np.ndarray, least: int = SEED) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word sequences: (place in item, place in text, length), longest first.

    Every tile has at least ``least`` words and no word lies in two tiles. Of equally long matches
    the one earlier in the item, then in the text, is taken.
    """
    if min(len(item), len(text)) < least:
        return []
    runs = [span_hashes(x, s := np.arange(len(x) - least + 1), s + least) for x in (item, text)]
    order = np.argsort(runs[1], kind="stable")
    low, high = (np.searchsorted(runs[1][order], runs[0], side=s) for s in ("left", "right"))
    count = high - low
    a = np.repeat(np.arange(len(runs[0])), count)
    b = order[np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)]
    # Neighbouring matches on one diagonal form a longer one.
    order = np.lexsort((a, b - a))
    a, b = a[order], b[order]
    first = np.ones(len(a), dtype=bool)
    first[1:] = (np.diff(b - a) != 0) | (np.diff(a) != 1)
    starts = np.flatnonzero(first)
    lengths = np.diff(starts, append=len(a)) + least - 1
    waiting = list(zip((-lengths).tolist(), a[starts].tolist(), b[starts].tolist(), strict=True))
    heapq.heapify(waiting)
    marked, found = (np.zeros(len(item), dtype=bool), np.zeros(len(text), dtype=bool)), []
    while waiting:
        length, i, j = heapq.heappop(waiting)
        length = -length
        free = ~(marked[0][i:i + length] | marked[1][j:j + length])
        if free.all():
            marked[0][i:i + length] = marked[1][j:j + length] = True
            found.append((i, j, length))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]])))
        for start, end in edges.reshape(-1, 2).tolist():  # what is left of it competes again
            if end - start >= least:
                heapq.heappush(waiting, (start - end, i + start, j + start))
    return found


def leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item of whose words at least ``coverage`` are in tiles.

    Input ``doc_id``, ``text`` and ``item_id``, ``text``; case of A-Z is ignored. Returns
    ``doc_id``, ``item_id``, ``coverage`` and ``n_tiles``. Null texts, rows without an id and items
    of fewer than ``SEED`` words take no part. Of rows with equal ids the best covered pair counts.
    """
    items = stored(_seeds(benchmark, "item_id"), "benchmark")
    hits = stored(_seeds(docs, "doc_id", _filter(items)), "benchmark-hits")
    seeds = items.select(F.col("id").alias("item_id"), F.explode("seeds").alias("seed"))
    pairs = hits.select(F.col("id").alias("doc_id"), F.explode("seeds").alias("seed")).join(seeds, "seed").select(
        "doc_id", "item_id").distinct()
    pairs = pairs.join(hits.select(F.col("id").alias("doc_id"), F.col("words").alias("text")), "doc_id").join(
        items.select(F.col("id").alias("item_id"), F.col("words").alias("item")), "item_id")

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, item in zip(batch["text"], batch["item"], strict=True):
                item = np.frombuffer(item.as_buffer(), np.uint64)
                found = tiles(item, np.frombuffer(text.as_buffer(), np.uint64))
                rows.append((sum(t[2] for t in found) / len(item), len(found)))
            share, count = np.array(rows, dtype=float).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["item_id"], pa.array(share), pa.array(count.astype(np.int32))],
                                             names=["doc_id", "item_id", "coverage", "n_tiles"])

    tiled = pairs.select("doc_id", "item_id", "text", "item").mapInArrow(
        tile, "doc_id long, item_id long, coverage double, n_tiles int")
    best = tiled.where(F.col("coverage") >= coverage).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("coverage", "n_tiles")).alias("best"))
    return best.select("doc_id", "item_id", "best.coverage", "best.n_tiles")
