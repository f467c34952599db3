"""The operators applied to a folder of tables; each function takes the session and the folder.

``TOKENIZER_DIR`` in the environment names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiopanel.llm import bpe, decontamination, language, line_dedup, minhash, packing, passages, quality, token_files, vectors
from regiopanel.session import job_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _remainder(divisor: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the rest are held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to compressed token files and describe what is read back from them."""
    path = job_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, word_tokenizer(), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"), word_tokenizer(), end_id=0)


def encoded_and_decoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents by forced cuts, and the text decoded from them, as digests."""
    path = word_tokenizer()
    decoded = bpe.decode_ids(bpe.encode_texts(_table(spark, tables_dir, "documents"), path), path)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the later occurrences of repeated three-line passages."""
    return line_dedup.dedup_lines(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their four-word shingles."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"), words=4)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, and each one's number of links."""
    return vectors.near_vectors(_table(spark, tables_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item found."""
    return decontamination.leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from three quarters of the labelled ones."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    found = quality.score(docs, quality.train(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def unrepeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur more than once."""
    return passages.remove_repeats(_table(spark, tables_dir, "documents"), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
