"""Compressed token-id files of a corpus.

Documents are sorted by id over the whole corpus. Each file holds segments of consecutive
documents: one shared frequency table and independently coded blocks (``ans``). A block can be
decoded without the ones before it, and its checksum is tested when it is read. The container is
Parquet, so Spark reads and writes it on any storage and a failed task leaves no half file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiopanel.llm import ans
from regiopanel.llm.tokens import word_tokenizer
from regiopanel.llm.words import slices

SEGMENT = 1 << 21  # a segment ends with the document that reaches this many ids
SEGMENT_DDL = ("shard int, first long, n_ids long, doc_ids array<long>, doc_sizes array<long>, weights binary, "
               "blocks array<struct<first: long, n_ids: int, crc32: long, payload: binary>>")
_BLOCKS = pa.list_(pa.struct([("first", pa.int64()), ("n_ids", pa.int32()), ("crc32", pa.int64()),
                              ("payload", pa.binary())]))
_SEGMENT = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
                      ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64())),
                      ("weights", pa.binary()), ("blocks", _BLOCKS)])
_DOCUMENT = pa.schema([("shard", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``doc_id``, ``text`` and write the ids, each document's followed by ``end_id``.

    A null text is empty. Documents stand in ascending ``doc_id`` order, a null id first; documents
    of equal id stand in any order. An empty table gives files without segments.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard, first = word_tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        names, parts, size = [], [], 0

        def segment() -> pa.RecordBatch:
            table, blocks = ans.encode(np.frombuffer(b"".join(parts), "<u4"))
            row = {"shard": shard, "first": first, "n_ids": size, "doc_ids": names,
                   "doc_sizes": [len(p) // 4 for p in parts], "weights": table.to_bytes(), "blocks": blocks}
            return pa.RecordBatch.from_pylist([row], schema=_SEGMENT)

        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                for name, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode_texts(part["text"].to_pylist()), strict=True):
                    names.append(name)
                    parts.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT:
                        yield segment()
                        names, parts, first, size = [], [], first + size, 0
        if parts:
            yield segment()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SEGMENT_DDL).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit)."""
    segments = spark.read.schema(SEGMENT_DDL).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                data = ans.decode(ans.Table.from_bytes(row["weights"]), row["blocks"]).tobytes()
                ends = np.cumsum(row["doc_sizes"])
                starts = ends - row["doc_sizes"]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["first"]),
                    pa.array([data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary()),
                ], schema=_DOCUMENT)

    # One row per writing task; the running total turns places in a shard into places in the corpus.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("size")).select(
        "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    rows = segments.mapInArrow(decode, "shard int, doc_id long, start long, ids binary")
    return rows.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")
