"""Language identification with a bidirectional recurrent network over bytes.

The network labels every byte of a text; a document's probabilities are the mean over its bytes. It
is trained on the driver on a bounded sample of short excerpts, then applied to whole texts on the
executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiopanel.llm.gru import ByteGru
from regiopanel.llm.sampling import per_label
from regiopanel.llm.words import slices, utf8

UNDETERMINED = "und"
EXCERPTS = 600  # about as many training excerpts per language
EXCERPT_CHARS = 96
TRAINING_BYTES = 112  # longer excerpts become two sequences
HIDDEN = 8
TRAINING = {"steps": 250, "batch": 96}
SEGMENT = 256  # bytes read in one go; the state starts anew with each
SEGMENTS = 4096  # read side by side


@dataclass
class LanguageModel:
    languages: list[str]
    network: ByteGru | None


def _segments(texts: pa.Array, steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Whole texts cut into segments of at most ``steps`` bytes: all bytes, starts, lengths, text numbers."""
    data, offsets = utf8(texts)
    sizes = np.diff(offsets)
    count = -(-sizes // steps)
    owner = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    starts = offsets[owner] + number * steps
    return data, starts, np.minimum(steps, offsets[owner + 1] - starts), owner


def _sequences(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, steps: int) -> np.ndarray:
    """Segments as columns of bytes, filled up with zeros."""
    places = np.arange(steps)[:, None]
    inside = places < lengths
    return np.where(inside, data[np.where(inside, starts + places, 0)], 0) if len(data) else np.zeros((steps, 0), np.uint8)


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model on rows with ``doc_id``, ``text`` and ``lang``; null texts and labels are skipped.

    One excerpt of ``EXCERPT_CHARS`` characters is taken from about ``EXCERPTS`` documents of each
    language, at a place given by a hash. Without any labelled row every text is undetermined.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    room = F.greatest(F.lit(1), F.length("text") - EXCERPT_CHARS)
    excerpt = F.substring("text", F.pmod(F.xxhash64(F.lit("excerpt"), "doc_id"), room).cast("int") + 1, F.lit(EXCERPT_CHARS))
    sample = per_label(rows, "lang", EXCERPTS).select(excerpt.alias("text"), "lang").toArrow()
    names = sorted(set(sample["lang"].to_pylist()))
    if not names:
        return LanguageModel([], None)
    data, starts, lengths, owner = _segments(sample["text"], TRAINING_BYTES)
    classes = np.searchsorted(names, sample["lang"].to_pylist())[owner]
    network = ByteGru.new(HIDDEN, len(names))
    if len(lengths):
        network.train(_sequences(data, starts, lengths, TRAINING_BYTES), lengths, classes, **TRAINING)
    return LanguageModel(names, network)


def has_letter(text: str) -> Column:
    """Whether the column ``text`` holds a letter of any script; null holds none."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``columns`` of the input, ``lang_pred`` and ``score`` (mean probability, 0 to 1) of every whole text.

    A text that is null or has no letter is ``und`` with score 0. Repeated rows get equal results.
    Input columns named like the two new ones can't be among ``columns``. Only the texts go to Python
    workers; the other columns stay behind.
    """
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slices(pa.RecordBatch.from_arrays([batch], names=["text"]), "text"):
                data, starts, lengths, owner = _segments(part["text"], SEGMENT)
                pooled = np.zeros((len(model.languages), len(part)))
                for i in range(0, len(owner), SEGMENTS):  # a long text stays within the memory of a short one
                    own = slice(i, i + SEGMENTS)
                    sums = model.network.pooled(_sequences(data, starts[own], lengths[own], SEGMENT), lengths[own])
                    pooled += [np.bincount(owner[own], row, len(part)) for row in sums]
                total = np.maximum(pooled.sum(axis=0), 1e-9)
                best = pooled.argmax(axis=0)
                names = pa.array(np.array([*model.languages], dtype=object)[best], pa.string())
                yield pa.StructArray.from_arrays(
                    [names, pa.array(np.clip(pooled[best, np.arange(len(part))] / total, 0, 1))], names=["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in columns]
    if model.network is None:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    # Called nondeterministic so that Spark scores a text once, however often the result is used.
    score = F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()
    rows = docs.select(*(c.alias(f"_{i}") for i, c in enumerate(kept)), has_letter("text").alias("_letters"), score("text").alias("_told"))
    return rows.select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(columns)),
                       F.when(F.col("_letters"), F.col("_told.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                       F.when(F.col("_letters"), F.col("_told.score")).otherwise(0.0).alias("score"))
