"""Near-duplicate vectors by binary codes of randomly rotated vectors.

A code holds the signs of a rotated unit vector and a correction factor: the inner product of the
vector with its own code. Dividing a query's inner product with the code by that factor estimates
the cosine without bias, with an error of known size. Runs of code bits serve as buckets that bring
close vectors together. Where a pair's estimate plus its error bound reaches the threshold, the
cosine is computed exactly, in double precision; only that value makes a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.llm.grouping import cell_roots, cells, connected_components, shared_bucket_links
from regiopanel.llm.storage import stored
from regiopanel.llm.words import scramble

CODE_ROTATIONS = 4  # of those that make up the code compared within a cell
DEVIATIONS = 5.0  # an estimate is this many standard errors off once in two million pairs
CELL_VECTORS = 1000
MISSED = 0.0001  # share of pairs at the very threshold that meet in no bucket; less above it


def rotation(size: int, number: int) -> np.ndarray:
    """The ``number``-th random rotation of vectors of ``size`` components."""
    q, r = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def bucket_plan(rows: int, cosine: float) -> tuple[int, int]:
    """Bits of a bucket key and number of keys per vector.

    Keys grow with the logarithm of the rows, so that unrelated vectors rarely meet; the number of
    keys makes up for close vectors that differ in a bit.
    """
    bits = min(60, math.ceil(math.log2(max(2, rows))) + 8)
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 / MISSED) / same)


def _usable(vectors: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places and unit vectors (double) of the vectors that can be compared."""
    places, found = [], []
    for i, v in enumerate(vectors):
        x = v.values
        if x is None or not len(x) or x.null_count:
            continue
        x = x.to_numpy(zero_copy_only=False).astype(np.float64)
        largest = np.abs(x).max()
        if np.isfinite(largest) and largest > 0:
            x = x / largest  # so that no square overflows or vanishes
            places.append(i)
            found.append(x / np.sqrt(x @ x))
    return np.array(places, dtype=np.int64), found


def _bucket_keys(units: np.ndarray, bits: int, keys: int) -> np.ndarray:
    size = units.shape[1]
    signs = np.concatenate([units @ rotation(size, n).T > 0 for n in range(-(-bits * keys // size))], axis=1)
    numbers = signs[:, :bits * keys].reshape(len(units), keys, bits) @ (np.uint64(1) << np.arange(bits, dtype=np.uint64))
    return scramble(scramble(numbers + np.uint64(size)) + np.arange(keys, dtype=np.uint64))


def _buckets(classes: DataFrame, bits: int, keys: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                places, units = _usable(part["embedding"])
                items = part["item"].to_numpy()[places]
                sizes = np.array([len(u) for u in units])
                for size in np.unique(sizes):
                    own = np.flatnonzero(sizes == size)
                    found = _bucket_keys(np.stack([units[i] for i in own]), bits, keys)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(items[own], keys)), pa.array(found.ravel().view(np.int64))],
                        names=["item", "bucket"])
    return classes.select("item", "embedding").mapInArrow(build, "item long, bucket long")


def estimates(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of all pairs (row: query, column: code) and each code's standard error."""
    size = units.shape[1]
    total, variance = np.zeros((len(units), len(units)), dtype=np.float32), np.zeros(len(units))
    for n in range(CODE_ROTATIONS):
        rotated = units @ rotation(size, n).T
        code = np.where(rotated > 0, 1.0, -1.0) / math.sqrt(size)
        factor = (rotated * code).sum(axis=1)
        total += rotated.astype(np.float32) @ (code / factor[:, None]).astype(np.float32).T
        variance += (1 - factor**2) / factor**2 / max(1, size - 1)
    return total / CODE_ROTATIONS, np.sqrt(variance) / CODE_ROTATIONS


def _confirm(cosine: float):
    def confirm(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        items, copies, blocks = (table[c].to_numpy() for c in ("item", "copies", "block"))
        _, units = _usable(table["embedding"].combine_chunks())
        sizes = np.array([len(u) for u in units])
        linked = np.zeros((len(items), len(items)), dtype=bool)
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            x = np.stack([units[i] for i in own])
            near, error = estimates(x)
            first, second = np.nonzero(np.triu(near + DEVIATIONS * error >= cosine, 1))
            for start in range(0, len(first), 100_000):
                a, b = first[start:start + 100_000], second[start:start + 100_000]
                true = np.einsum("ij,ij->i", x[a], x[b]) >= cosine
                linked[own[a[true]], own[b[true]]] = True
        linked |= linked.T
        if table["row"][0] != table["column"][0]:
            linked &= blocks[:, None] != blocks  # pairs inside a block meet in that block's own cell
        found = linked.any(axis=1)
        return pa.table({"a": items[found], "b": cell_roots(items, linked)[found], "links": (linked @ copies)[found]})
    return confirm


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (least id reachable over links, its own included) and ``kept`` (whether that is its own).
    Vectors that are null, empty, zero, or hold null or non-finite components are linked with
    nothing, and so are vectors of different length. Equal vectors are linked and count as often as
    they occur. Rows of equal id share their group. An empty table gives no rows.
    """
    own = vectors.select(F.col("vec_id").cast("long"), "embedding")
    good = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
                      & F.exists("embedding", lambda x: x != 0), F.lit(False))
    key = {"k1": F.when(good, F.xxhash64("embedding")), "k2": F.when(good, F.xxhash64(F.lit(1), F.reverse("embedding")))}
    known = own.withColumns(key)
    # Equal vectors are one class, so a vector with many copies is compared once.
    classes = stored(known.where("k1 IS NOT NULL AND vec_id IS NOT NULL").groupBy("k1", "k2").agg(
        F.min("vec_id").alias("item"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "vectors")
    bits, keys = bucket_plan(classes.count(), cosine)
    near = connected_components(shared_bucket_links(_buckets(classes, bits, keys)))
    members = classes.select("item", "copies", "embedding", F.lit(1).alias("weight")).join(near.hint("merge"), "item")
    compared = stored(cells(members, "weight", CELL_VECTORS).groupBy("component", "row", "column").applyInArrow(
        _confirm(cosine), "a long, b long, links long"), "vector-links")
    groups = connected_components(compared.select("a", "b")).select("item", "component")
    links = compared.groupBy(F.col("a").alias("item")).agg(F.sum("links").alias("links"))
    of_class = classes.drop("embedding").join(groups.hint("merge"), "item", "left").join(
        links.hint("merge"), "item", "left").select(
        "k1", "k2", F.coalesce("component", "item").alias("_component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"))
    return known.join(of_class.hint("merge"), ["k1", "k2"], "left").select(
        "vec_id", F.coalesce("_links", F.lit(0)).alias("n_links"), F.coalesce("_component", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull()))
