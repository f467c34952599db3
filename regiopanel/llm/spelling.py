"""Groups of spelling variants: frequent words that differ by one letter from much more frequent ones.

Words that differ by one inserted, deleted or replaced letter share their first or their last half,
so only words with an equal half meet in a task. There, each pair of a position and a letter has a
bit set over the task's words. A word is compared with all others at once by walking its letters
over these bit sets: one set tracks the words without an error so far, others those with one error,
read one position further on after an insertion.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.llm.grouping import cells
from regiopanel.llm.storage import stored
from regiopanel.llm.words import ragged, slices, utf8

_MEET = 4096  # about as many words meet in a task
_QUERIES = 512  # compared at once with all of them
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_ASCII_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))
_ACCENTED = 0xC3  # first byte of the characters from À to ÿ


def _count_words(texts: pa.Array, least_letters: int) -> pa.RecordBatch:
    """The distinct words of some texts and how often each occurs."""
    data, offsets = utf8(texts)
    data = _LOWER[data]
    accents = np.flatnonzero(data == _ACCENTED)
    inside = _IS_ASCII_LETTER[data]
    inside[accents] = inside[accents + 1] = True
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True  # a word never runs from one text into the next
    before, after = np.append(False, inside), np.append(inside, False)
    starts = np.flatnonzero(after & (~before | first))
    ends = np.flatnonzero(before & (~after | first))
    long = ends - starts - np.searchsorted(accents, ends) + np.searchsorted(accents, starts) >= least_letters
    starts, sizes = starts[long], (ends - starts)[long]
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [
        None, pa.py_buffer(np.append(0, np.cumsum(sizes))), pa.py_buffer(data[ragged(starts, sizes)])])
    word, n = words.value_counts().flatten()
    return pa.RecordBatch.from_arrays([word.cast(pa.string()), n], names=["word", "n"])


def word_counts(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of the longest runs of A-Z, a-z and À-ÿ in whole texts; A-Z count as a-z.

    Rarer and shorter words are left out. Null texts have none. Counts are added up within tasks
    before they are shuffled, so a frequent word costs one row per task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                yield _count_words(part["text"], least_letters)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _letters(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def near_pairs(short: list[str], long: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words one error apart, the first one of ``length`` letters.

    ``short`` has distinct words of that length and ``long`` words with one letter more. Words of equal
    length are found in both orders. Results are numbers in ``short + long``.
    """
    own, longer = _letters(short, length), _letters(long, length + 1)
    alphabet = np.unique(np.concatenate([own.ravel(), longer.ravel()]))
    own, longer = np.searchsorted(alphabet, own), np.searchsorted(alphabet, longer)
    total = len(short) + len(long)
    blocks = -(-total // 64)
    index = np.zeros((length + 1, len(alphabet), blocks), np.uint64)
    for place in range(length + 1):
        there = np.zeros((len(alphabet), 64 * blocks), np.uint8)
        if place < length:
            there[own[:, place], np.arange(len(short))] = 1
        there[longer[:, place], np.arange(len(short), total)] = 1
        index[place] = np.packbits(there, axis=1, bitorder="little").view(np.uint64)
    one_more = np.packbits(np.arange(64 * blocks) >= len(short), bitorder="little").view(np.uint64)

    found = [np.zeros((2, 0), np.int64)]
    for start in range(0, len(short), _QUERIES):
        queries = own[start:start + _QUERIES]
        equal = np.full((len(queries), blocks), ~np.uint64(0))
        replaced, inserted = np.zeros_like(equal), np.zeros_like(equal)
        for place in range(length):
            here, next_ = index[place][queries[:, place]], index[place + 1][queries[:, place]]
            inserted = (inserted | equal) & next_
            replaced = replaced & here | equal & ~here
            equal &= here
        near = (inserted | equal) & one_more | replaced & ~one_more
        query, block = np.nonzero(near)
        bits = np.unpackbits(near[query, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, bit = np.nonzero(bits)
        pair = np.stack([query[row] + start, 64 * block[row] + bit])
        found.append(pair[:, pair[1] < total])
    first, second = np.concatenate(found, axis=1)
    return first, second


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of words one error apart, in both orders.

    ``vocabulary`` has distinct words ``word`` of at least two letters and their counts ``n``. A word
    of n letters meets those of n and n + 1 letters with an equal half. Where many words share a half,
    they are split into blocks, and each pair of blocks meets.
    """
    def compare(table: pa.Table) -> pa.Table:
        rows = table.select(["size", "item", "n"]).combine_chunks().to_pandas().drop_duplicates(["size", "item"])
        pairs = []
        for size, own in rows.groupby("size"):
            is_long = own["item"].str.len() > size
            if is_long.all():
                continue
            words, counts = (own[c][~is_long].tolist() + own[c][is_long].tolist() for c in ("item", "n"))
            short = int((~is_long).sum())
            a, b = near_pairs(words[:short], words[short:], int(size))
            both = b >= short  # pairs of equal length are there in both orders
            a, b = np.concatenate([a, b[both]]), np.concatenate([b, a[both]])
            words, counts = np.array(words, dtype=object), np.array(counts)
            pairs.append((words[a], words[b], counts[b]))
        columns = zip(*pairs, strict=True) if pairs else ([np.zeros(0, object)], [np.zeros(0, object)], [np.zeros(0, np.int64)])
        return pa.table([pa.array(np.concatenate(c), kind) for c, kind in zip(columns, _PAIR.types, strict=True)], schema=_PAIR)

    sized = vocabulary.select(F.col("word").alias("item"), "n", F.explode(
        F.array(F.length("word"), F.length("word") - 1)).alias("size"))
    half = F.floor(F.col("size") / 2).cast("int")
    # The last half is counted from the end, which an earlier insertion doesn't move.
    halves = F.array(F.left("item", half), F.right("item", F.col("size") - half))
    keyed = sized.select("item", "n", "size", F.posexplode(halves).alias("side", "half")).select(
        "item", "n", "size", F.xxhash64("size", "side", "half").alias("component"), F.lit(1).alias("weight"))
    tasks = max(1, 4 * vocabulary.count() // _MEET)
    met = cells(keyed, "weight", _MEET).withColumn("task", F.pmod(F.xxhash64("component", "row", "column"), F.lit(tasks)))
    return met.groupBy("task").applyInArrow(compare, "word string, near string, near_n long").distinct()


_PAIR = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def group_variants(vocabulary: DataFrame, times: int = 5) -> DataFrame:
    """Each word of ``vocabulary`` (``word``, ``n``) with the more frequent word it is a variant of.

    ``form`` is the most frequent word one error away (of equally frequent ones the first in code
    point order) if it is at least ``times`` as frequent, and ``form_n`` its count. ``root`` is where
    following forms ends, the word itself if it has none. ``n_near`` counts all words one error away.
    An empty vocabulary gives no rows.
    """
    vocabulary = stored(vocabulary, "vocabulary")
    near = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("most"))
    frequent = -F.col("most.less") >= times * F.col("n")
    words = stored(vocabulary.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("most.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("most.less")).alias("form_n")), "variants")

    # Counts grow by ``times`` with every step, which bounds the steps; each round doubles those taken.
    highest = words.where("form IS NOT NULL").agg(F.max("form_n")).first()[0] or 1
    steps, roots = math.log(highest, times), words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "roots")
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
