"""Text quality by compression with two dictionaries.

One zstandard dictionary is built from text labelled good, one from text labelled bad. A text that
the first compresses better resembles good text. The normalised difference of the two sizes is
turned into a probability by a logistic curve. The curve also sees how far the text compresses at
all, since text that repeats itself is tiny with either dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.llm.sampling import per_label
from regiopanel.llm.words import slices

SAMPLE = 3000  # about as many labelled documents per label; half build dictionaries, half fit the curve
SAMPLE_CHARS = 4000  # of each sampled document, in one excerpt
DICTIONARY = 64 << 10
LEVEL = 3
PART = 4096  # bytes compressed at a time, so that the dictionary counts throughout a long text


def _parts(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i:i + PART] for i in range(0, len(data), PART)]


@dataclass
class QualityModel:
    """Dictionaries for bad and good text, and the curve's weights; None: too few labels to fit."""

    dictionaries: tuple[bytes, bytes] | None
    curve: np.ndarray

    def features(self, texts: list[str | None]) -> np.ndarray:
        made = []
        for data in self.dictionaries or ():
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(
                dict_data=dictionary, level=LEVEL, write_content_size=False, write_dict_id=False))
        rows = np.zeros((len(texts), 3))
        for i, text in enumerate(texts):
            parts = _parts(text)
            if made and parts:
                bad, good = (sum(len(c.compress(p)) for p in parts) for c in made)
                rows[i] = (bad - good) / (bad + good), min(bad, good) / sum(map(len, parts)), len(parts[0]) ** -0.5
        return _curve_terms(rows)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.curve, -30, 30)))


def _curve_terms(x: np.ndarray) -> np.ndarray:
    """A constant, the three measures, their squares and products."""
    pairs = [x[:, i] * x[:, j] for i in range(3) for j in range(i, 3)]
    return np.column_stack([np.ones(len(x)), x, *pairs])


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a slight pull towards zero."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 1e-2 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(weights)), slope)
    return weights


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the documents named by ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Uses about ``SAMPLE`` documents of each label and ``SAMPLE_CHARS`` characters of each, at a place
    given by a hash, so that all parts of long texts count. With only one of the labels present, every
    score is the share of good labels.
    """
    chosen = per_label(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "quality", SAMPLE)
    # The sample is bounded, so the small side can be sent to every task.
    room = F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS + 1)
    excerpt = F.substring("text", F.pmod(F.xxhash64(F.lit("excerpt"), "doc_id"), room).cast("int") + 1, F.lit(SAMPLE_CHARS))
    sample = docs.select("doc_id", excerpt.alias("text")).join(
        F.broadcast(chosen), "doc_id").where("text <> ''").select("doc_id", "quality", "text").toPandas()
    counts = {r["quality"]: r["n"] for r in labels.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    share = (counts.get(1, 0) + 1) / (counts.get(0, 0) + counts.get(1, 0) + 2)
    flat = QualityModel(None, np.array([np.log(share / (1 - share))] + [0.0] * 9))
    sample = sample.sort_values(["doc_id", "text"]).reset_index(drop=True)
    building = sample.groupby("quality").cumcount() % 2 == 0
    parts = [[p for t in sample.text[building & (sample.quality == q)] for p in _parts(t)] for q in (0, 1)]
    if min(map(len, parts)) == 0 or sample.quality[~building].nunique() < 2:
        return flat
    model = QualityModel(tuple(_dictionary(p) for p in parts), flat.curve)
    fitting = sample[~building]
    model.curve = _fit_curve(model.features(fitting.text.to_list()), fitting.quality.to_numpy())
    # The sample holds both labels about equally often; shift the curve to their true shares.
    sampled = fitting.quality.mean()
    model.curve[0] += np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
    return model


def _dictionary(parts: list[bytes]) -> bytes:
    """A trained dictionary; of too little text to train on, the text itself."""
    try:
        return zstandard.train_dictionary(DICTIONARY, parts, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(parts)[-DICTIONARY:]


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely good) of every whole text.

    Null and empty texts get the curve's value for no text. Repeated rows get equal scores.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = pd.Series(model.score(part["text"].to_pylist()), dtype=float)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores)], names=["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, "doc_id long, score double")
