"""Removal of exactly repeated passages of a corpus by grouping its suffixes.

Think of the suffix tree of all texts, with words as letters. A passage of ``window`` words that
occurs twice is an inner node at that depth or deeper. The tree is never built whole: suffixes are
split into groups by a short run of words that they share, and only nodes at the depth asked for
are kept, named by the hash of the words that lead to them. The run is the one with the least hash
within the suffix's first ``window`` words, so equal passages always fall into the same group, and
neighbouring suffixes mostly share a group and travel as one row.

A line that stands in very many texts would gather all suffixes around it in one group. Runs that
occur often are therefore found first, in a sample of places, and name no group: a suffix that has
other runs too goes by those, and one that has none by all its ``window`` words. The sample only
decides how suffixes are dealt out; all of them are compared.

Each task first settles the repeats among its own texts and sends one witness of each passage, so
a passage found in a third of all texts is a few rows per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.llm.words import scramble, slices, span_hashes, words_of

RUN = 8  # words of the run that names a group
SLICE_BYTES = 4 << 20  # of text whose own repeats are settled before the shuffle
SAMPLED = 250  # one place in so many is looked at to find frequent runs
FREQUENT = 40  # sampled places of a run that names no group: it stands in about 10,000 places
_NO_GROUP = np.uint64(2**64 - 1)
_SUFFIXES = pa.schema([("prefix", pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("first", pa.int32()),
                       ("last", pa.int32()), ("nodes", pa.list_(pa.int64()))])
_SPANS = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])


def _least_over(x: np.ndarray, n: int) -> np.ndarray:
    """The minimum of every ``n`` neighbouring values."""
    width = 1
    while 2 * width <= n:
        x = np.minimum(x[:-width], x[width:])
        width *= 2
    return np.minimum(x[:len(x) - (n - width)], x[n - width:])


def _starts_of_runs(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns differs from the row before."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _repeated(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node: whether it occurs again, and whether this is its first place."""
    order = np.argsort(nodes, kind="stable")
    ordered = nodes[order]
    same = ordered[1:] == ordered[:-1]
    again, first = np.zeros(len(nodes), dtype=bool), np.ones(len(nodes), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    first[order[1:][same]] = False
    return again, first


def frequent_runs(texts: DataFrame, window: int) -> np.ndarray:
    """Hashes of the runs that stand in too many places of ``text`` to name a group.

    There is at most one for every ``SAMPLED * FREQUENT`` words or so, and usually next to none.
    """
    share, run = 1 / SAMPLED, min(RUN, window)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                runs = words_of(part["text"]).ngrams(run)[0]
                yield pa.RecordBatch.from_arrays([pa.array(runs[draw.random(len(runs)) < share].view(np.int64))], names=["run"])

    often = texts.select("text").mapInArrow(sample, "run long").groupBy("run").count().where(F.col("count") >= FREQUENT)
    return often.select("run").toArrow()["run"].to_numpy().view(np.uint64)


def _suffix_rows(part: pa.RecordBatch, window: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Spans settled within the batch, and the suffixes that others need to be compared with."""
    found = words_of(part["text"])
    nodes, owner, first = found.ngrams(window)
    if not len(nodes):
        return
    run = min(RUN, window)
    runs = np.arange(len(found.hashes) - run + 1)
    names = span_hashes(found.hashes, runs, runs + run)
    names[np.isin(names, frequent)] = _NO_GROUP
    least = _least_over(names, window - run + 1)[first]
    least = np.where(least == _NO_GROUP, nodes, least)
    place = first - found.offsets[owner]
    again, witness = _repeated(nodes)
    for chosen, group in ((np.flatnonzero(again), None), (np.flatnonzero(witness), least)):
        if not len(chosen):
            continue
        own, at = owner[chosen], place[chosen]
        # Rows are unbroken runs of places of one text, and of one group.
        line = at - np.arange(len(at))
        starts = _starts_of_runs(own, line, *([] if group is None else [group[chosen]]))
        ends = np.append(starts[1:], len(chosen))
        if group is None:
            keys, lists = scramble(nodes[chosen[starts]]), pa.nulls(len(starts), pa.list_(pa.int64()))
        else:
            keys = group[chosen[starts]]
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(chosen)).astype(np.int32)),
                                             pa.array(nodes[chosen].view(np.int64)))
        rows = pa.array(own[starts])
        yield pa.RecordBatch.from_arrays([
            pa.array(keys.view(np.int64)), part["doc_id"].take(rows), part["text_key"].take(rows),
            pa.array(at[starts].astype(np.int32)), pa.array(at[ends - 1].astype(np.int32)), lists], schema=_SUFFIXES)


def _spans_of_groups(rows: pa.Table) -> pa.RecordBatch:
    """Spans of suffixes whose node occurs again; ``rows`` holds whole groups."""
    rows = rows.combine_chunks()
    settled = rows.filter(rows["nodes"].is_null()).select(_SPANS.names)
    rows = rows.filter(rows["nodes"].is_valid())
    if len(rows):
        lists = rows["nodes"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        chosen = np.flatnonzero(_repeated(lists.flatten().to_numpy())[0])
        row = np.repeat(np.arange(len(rows)), sizes)[chosen]
        place = chosen - (np.cumsum(sizes) - sizes)[row] + rows["first"].to_numpy()[row]
        if len(chosen):
            starts = _starts_of_runs(row, place - np.arange(len(place)))
            ends = np.append(starts[1:], len(chosen)) - 1
            own = rows.select(["doc_id", "text_key"]).take(pa.array(row[starts]))
            settled = pa.concat_tables([settled, pa.table(
                [own["doc_id"], own["text_key"], pa.array(place[starts].astype(np.int32)),
                 pa.array(place[ends].astype(np.int32))], schema=_SPANS)])
    return settled.combine_chunks().to_batches()[0] if len(settled) else pa.RecordBatch.from_pylist([], schema=_SPANS)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Work through rows sorted by group; a group cut by a batch's end waits for its rest."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        prefixes = batch["prefix"].to_numpy()
        cut = int(np.searchsorted(prefixes, prefixes[-1]))
        if waiting and waiting[-1]["prefix"][-1].as_py() != prefixes[0]:
            yield _spans_of_groups(pa.Table.from_batches(waiting))
            waiting = []
        if cut:
            yield _spans_of_groups(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield _spans_of_groups(pa.Table.from_batches(waiting))


def suffix_groups(keyed: DataFrame, window: int) -> DataFrame:
    """Rows of suffixes of ``text``, to be compared with those of equal ``prefix``."""
    frequent = frequent_runs(keyed, window)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield from _suffix_rows(part, window, frequent)

    return keyed.mapInArrow(suffixes, "prefix long, doc_id long, text_key long, first int, last int, nodes array<long>")


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Drop every word covered by a run of ``window`` words that also starts anywhere else.

    Words are runs of anything but ASCII white space, compared as they are. All occurrences go, the
    first one too, also within one text. Returns per row ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``, the kept words joined by single spaces. A null or shorter text loses nothing; null
    gives an empty text. Repeated rows are copies of each other, so their long texts go.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for text, spans in zip(part["text"].to_pylist(), part["spans"].to_pylist(), strict=True):
                    words = (text or "").encode().split()  # of bytes: splits at ASCII white space only
                    kept, end, removed = [], 0, 0
                    for span in sorted((s["first"], s["last"] + window) for s in spans or ()):
                        kept += words[end:span[0]]
                        removed += max(0, span[1] - max(end, span[0]))
                        end = max(end, span[1])
                    kept += words[end:]
                    rows.append((len(words), removed, b" ".join(kept)))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True))],
                    names=["doc_id", "n_words", "n_removed", "text"])

    spans = suffix_groups(keyed, window).repartition("prefix").sortWithinPartitions("prefix").mapInArrow(
        _compare, "doc_id long, text_key long, first int, last int")
    spans = spans.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_set(F.struct("first", "last")).alias("spans"))
    joined = keyed.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(keep, "doc_id long, n_words long, n_removed long, text string")
