"""Shared steps of the similarity joins: neighbourhoods, cells to compare, connected components.

Items that share a bucket may be similar. All items joined by chains of shared buckets form a
neighbourhood, which holds every similar pair and reaches each item's content once, not once per
bucket. A large neighbourhood is split into blocks, and every pair of blocks is a cell that one task
compares in full. A cell reports one link per item, so a group of n copies gives n rows, not n * n.

Links, buckets and neighbourhoods grow with the rows, so their joins are asked to merge sorted sides.
Left to itself, Spark would go by the size of compressed files and broadcast millions of rows, which
the driver has to hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.llm.storage import stored

_FILTER_BITS = 25
_CONTRACTED = 1_000_000  # links a task holds at once


def shared_bucket_links(buckets: DataFrame) -> DataFrame:
    """``a``, ``b``: each item of a bucket with the bucket's least item; input ``bucket``, ``item``."""
    least = buckets.groupBy("bucket").agg(F.min("item").alias("b"), F.max("item").alias("_last")).where("b < _last")
    return buckets.join(least.hint("merge"), "bucket").where("item > b").select(F.col("item").alias("a"), "b")


def contract(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components with fewest links: every item but the least of each, and that least item."""
    items, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = ends[:len(u)], ends[len(u):]
    least = np.arange(len(items))
    while len(a):
        lower = np.minimum(least[a], least[b])
        np.minimum.at(least, least[a], lower)
        np.minimum.at(least, least[b], lower)
        while (least[least] != least).any():
            least = least[least]
        open_ = least[a] != least[b]
        a, b = a[open_], b[open_]
    hung = least != np.arange(len(items))
    return items[hung], items[least[hung]]


def _contracted(links: DataFrame) -> DataFrame:
    """``links`` contracted within each task, which also takes out most repeats before a shuffle."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        u = v = np.zeros(0, dtype=np.int64)
        for batch in batches:
            u, v = np.concatenate([u, batch["u"].to_numpy()]), np.concatenate([v, batch["v"].to_numpy()])
            if len(u) >= _CONTRACTED:
                u, v = contract(u, v)
                if len(u) >= _CONTRACTED // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])
                    u = v = np.zeros(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in contract(u, v)], names=["u", "v"])
    return links.select("u", "v").mapInArrow(build, "u long, v long")


def connected_components(links: DataFrame) -> DataFrame:
    """``item`` and ``component`` (its least item) for every item in the links ``a``, ``b``.

    Each round hangs larger neighbours, then smaller ones, below the least neighbour, until every
    component is a star around its least item. Links that meet in a task are contracted there, which
    spares rounds. The rounds grow with the logarithm of a component's size, and every round is
    stored, so a lost executor never costs more than one. No links give no rows.
    """
    ends = [F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")]
    links = stored(_contracted(links.select(*ends).where("u > v")).distinct(), "components")
    while True:
        roles = links.select(F.col("u").alias("n"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionAll(
            links.select("v", F.lit(0), F.lit(1)))
        roles = roles.groupBy("n").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
        if roles.where("below > 1 OR below = 1 AND above = 1").isEmpty():
            break
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = _contracted(both.where("v > u").join(least.hint("merge"), "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least.hint("merge"), "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(small.unionAll(least.select("u", F.col("m").alias("v"))).distinct(), "components")
    return links.select(F.col("u").alias("item"), F.col("v").alias("component")).unionAll(
        links.select("v", "v").distinct())


def likely_in(rows: DataFrame, items: DataFrame) -> DataFrame:
    """All rows whose ``item`` is among ``items``, and few others.

    Each item sets one bit, chosen by its hash, in a bitmap of 4 MB whatever the input's size. The
    bitmap is broadcast, so wide rows are dropped where they are read and not shuffled for a join.
    With far more than 2**25 items it drops few rows; the join after it stays right.
    """
    place = F.shiftrightunsigned(F.xxhash64("item"), 64 - _FILTER_BITS)
    piece, bit = F.shiftright(place, 15), place.bitwiseAND(0x7FFF)  # a piece of the bitmap has 2**15 bits
    pieces = items.select(piece.alias("_piece"), bit.alias("_bit")).groupBy("_piece").agg(
        F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    there = F.floor(byte / F.pow(F.lit(2), bit.bitwiseAND(7))).cast("int").bitwiseAND(1) == 1
    return rows.join(F.broadcast(pieces), piece == F.col("_piece")).where(there).select(*rows.columns)


def cells(members: DataFrame, weight: str, most: int) -> DataFrame:
    """Spread each neighbourhood's members over cells whose weights add up to about ``2 * most``.

    Input ``item``, ``component`` and the content to compare. Adds ``block`` and the cell's ``row``
    and ``column``: a cell compares the block ``row`` with the block ``column``. Every pair of
    members meets in exactly one cell.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.sum(weight) / most).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    placed = members.join(sizes.hint("merge"), "component").withColumn("block", block)
    spread = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return spread.withColumns({"row": F.least("block", "_other"), "column": F.greatest("block", "_other")}).drop(
        "_other", "blocks")


def cell_roots(items: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The least item that each item reaches through the symmetric matrix ``linked``."""
    roots = np.full(len(items), -1, dtype=np.int64)
    for seed in np.argsort(items, kind="stable"):
        if roots[seed] >= 0:
            continue
        new = np.zeros(len(items), dtype=bool)
        new[seed] = True
        while new.any():
            roots[new] = seed
            new = linked[new].any(axis=0) & (roots < 0)
    return items[roots]
