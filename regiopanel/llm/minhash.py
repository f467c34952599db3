"""Near-duplicate documents by SuperMinHash signatures, with every link confirmed on whole sets.

A document is the set of its runs of ``words`` consecutive words. In SuperMinHash each element
visits the signature's places in its own random order, with rank j + noise at step j, and every
place keeps its least rank. Ranks at the places depend on one another, which makes estimates less
noisy than with separate hash functions; a document stops as soon as all places are filled, since
later steps can only bring larger ranks. Signatures are cut into bands. Documents that share a band
are compared on their whole sets, and links form groups.

With 50 bands of 7, a pair of similarity 0.8 shares no band with probability 8e-6, and one of
similarity 0.03, usual for unrelated texts of one language, shares one with probability 1e-9.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.llm.grouping import cell_roots, cells, connected_components, likely_in, shared_bucket_links
from regiopanel.llm.storage import stored
from regiopanel.llm.words import scramble, slices, span_hashes, words_of

BANDS, ROWS = 50, 7
PLACES = 353  # prime, so that any step width visits all places; the bands use the first 350
CELL_WEIGHT = 250_000  # shingles of a block
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and their offsets.

    Fewer words than a shingle takes make one shingle together; no words make none.
    """
    found = words_of(texts, lower_ascii=True)
    hashes, owners, _ = found.ngrams(words)
    short = np.flatnonzero((found.counts() < words) & (found.counts() > 0))
    whole = span_hashes(found.hashes, found.offsets[short], found.offsets[short + 1])
    hashes, owners = np.concatenate([hashes, whole]), np.concatenate([owners, short])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


def signatures(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures, one row of ``PLACES`` ranks per set; an empty set's stay empty."""
    sizes = np.diff(offsets)
    ranks = np.full(len(sizes) * PLACES, _EMPTY)
    unfilled = np.where(sizes > 0, PLACES, 0)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    seed = scramble(elements + np.uint64(0x632BE59BD9B4E019))
    place = ((seed >> np.uint64(32)) * np.uint64(PLACES) >> np.uint64(32)).astype(np.int64)
    width = 1 + ((seed & np.uint64(0xFFFFFFFF)) * np.uint64(PLACES - 1) >> np.uint64(32)).astype(np.int64)
    for step in range(PLACES):
        noise = scramble(seed + np.uint64(step)) >> np.uint64(11)
        at = owner * PLACES + place
        filled = np.unique(at[ranks[at] == _EMPTY])
        np.minimum.at(ranks, at, noise | np.uint64(step << 53))
        unfilled -= np.bincount(filled // PLACES, minlength=len(sizes))
        going = unfilled[owner] > 0
        if not going.all():
            owner, seed, place, width = owner[going], seed[going], place[going], width[going]
        if not len(owner):
            break
        place = place + width
        place[place >= PLACES] -= PLACES
    return ranks.reshape(-1, PLACES)


def band_keys(ranks: np.ndarray) -> np.ndarray:
    """One 64-bit key per set and band."""
    bands = ranks[:, :BANDS * ROWS].reshape(-1, ROWS)
    starts = np.arange(len(bands)) * ROWS
    keys = span_hashes(bands.ravel(), starts, starts + ROWS).reshape(-1, BANDS)
    return scramble(keys + np.arange(BANDS, dtype=np.uint64))


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """Per document: number of shingles, a 128-bit key of the set, and its band keys."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                elements, offsets = shingle_sets(part["text"], words)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)]) for x in (
                    scramble(elements + np.uint64(1)), scramble(elements + np.uint64(2)))]
                keys = [pa.array((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64)) for s in sums]
                bands = band_keys(signatures(elements, offsets)).view(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * BANDS, bands.ravel())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(offsets)), *keys, lists],
                                                 names=["doc_id", "n_shingles", "k1", "k2", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, k1 long, k2 long, bands array<long>")


def _with_sets(docs: DataFrame, words: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                elements, offsets = shingle_sets(part["text"], words)
                data = pa.py_buffer(elements.tobytes())
                sets = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(
                    (offsets * 8).astype(np.int32).tobytes()), data])
                yield pa.RecordBatch.from_arrays([part["item"], part["component"], sets, pa.array(np.diff(offsets) + 250)],
                                                 names=["item", "component", "shingles", "weight"])

    return docs.select("item", "component", "text").mapInArrow(
        build, "item long, component long, shingles binary, weight long")


def _confirm(percent: int):
    """Compare all sets of a cell; report each linked item with the least item it reaches."""
    def confirm(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        items, blocks = table["item"].to_numpy(), table["block"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        _, elements = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        linked = np.zeros((len(items), len(items)), dtype=bool)
        marked = np.zeros(elements.max() + 1, dtype=np.int32)
        for i, (start, end) in enumerate(zip(ends - sizes, ends, strict=True)):
            if start == end:
                continue
            marked[elements[start:end]] = 1
            # Sets before this one have been compared with it.
            common = np.add.reduceat(marked[elements[start:]], (ends - sizes)[i:] - start)
            marked[elements[start:end]] = 0
            linked[i, i:] = 100 * common >= percent * (sizes[i] + sizes[i:] - common)
        linked |= linked.T
        if table["row"][0] != table["column"][0]:
            linked &= blocks[:, None] != blocks  # pairs inside a block meet in that block's own cell
        np.fill_diagonal(linked, False)
        roots = cell_roots(items, linked)
        found = roots != items
        return pa.table({"a": items[found], "b": roots[found]})
    return confirm


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have ``100 * intersection >= percent * union``.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the least id reachable over
    links, its own included) and ``kept`` (whether that is its own). Documents without words or
    with a null text are linked with nothing. Rows of equal id share their group. A row with a null
    id belongs to the group of its exact copies, if it has any with an id; else its group is null
    and it is kept. An empty table gives no rows.
    """
    known = stored(_describe(docs, words), "minhash")
    # Equal sets are one class, so a text with many copies is compared once.
    key = ["n_shingles", "k1", "k2"]
    classes = known.where("n_shingles > 0").groupBy(*key).agg(
        F.min("doc_id").alias("item"), F.first("bands").alias("bands")).where("item IS NOT NULL")
    classes = stored(classes, "minhash-classes")
    buckets = classes.select("item", F.explode("bands").alias("bucket"))
    near = stored(connected_components(shared_bucket_links(buckets)), "minhash-near")
    texts = likely_in(docs.select(F.col("doc_id").cast("long").alias("item"), "text"), near).join(near, "item")
    compared = cells(_with_sets(texts, words), "weight", CELL_WEIGHT).groupBy("component", "row", "column").applyInArrow(
        _confirm(percent), "a long, b long")
    groups = connected_components(compared)
    of_class = classes.drop("bands").join(groups, "item", "left").select(
        *key, F.coalesce("component", "item").alias("component_id"))
    own = known.select("doc_id", *key).join(of_class, key, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return own.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
