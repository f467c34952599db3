"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder of tables. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiopanel.llm import decontamination, language, line_dedup, minhash, packing
from regiopanel.llm.queries import word_tokenizer
from regiopanel.llm.storage import stored

CHANCE = 1.2  # a language has to be this much likelier than a blind guess


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, and fill in ``lang`` where it is missing.

    Rejected are texts without a letter and those in which no language is likelier than ``CHANCE``
    times a blind guess. Without any labelled document there is no model, and all texts with a letter
    stay as they are.
    """
    model = language.train(docs)
    if model.network is None:
        return docs.where(language.has_letter("text"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    least = CHANCE / len(model.languages) if len(model.languages) > 1 else 0.0
    told = language.identify(rows, model, ("row",)).where(
        (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= least))
    lang = F.coalesce("row.lang", "lang_pred")
    return told.select(*(lang.alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take later occurrences of repeated three-line passages out of the texts."""
    return line_dedup.dedup_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    dropped = minhash.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    leaked = decontamination.leaks(docs, benchmark).select("doc_id")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of what is left in training sequences of 2048, and return them with their places."""
    return packing.pack(docs, word_tokenizer(), end_id=0, keep_ids=True)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", unrepeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each keeps is stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if i < len(STAGES) - 1:
            docs = stored(docs, name.replace(" ", "-"))
    return docs
