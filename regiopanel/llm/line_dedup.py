"""Removal of repeated passages at line level, with Spark's own expressions only.

A window is three consecutive lines of one text. Windows are hashed and grouped over the whole
corpus. All occurrences but the first, in document order, are removed, and a line goes if any
removed window covers it. The first occurrence of every line stays: a removed window has an earlier
twin that holds the line at an earlier place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3

# The same rule stated in DuckDB's SQL.
DEDUP_LINES_SQL = """
WITH lines AS (SELECT doc_id, string_split(text, chr(10)) AS l FROM documents WHERE text IS NOT NULL),
starts AS (SELECT doc_id, l, unnest(range(len(l) - 2)) AS p FROM lines),
windows AS (SELECT doc_id, p, l[p + 1 : p + 3] AS w FROM starts),
ranked AS (
  SELECT doc_id, p, row_number() OVER (PARTITION BY w ORDER BY doc_id, p) AS n
  FROM windows WHERE trim(array_to_string(w, ''), ' ') <> ''),
covered AS (SELECT DISTINCT doc_id, p + unnest([0, 1, 2]) AS p FROM ranked WHERE n > 1),
numbered AS (SELECT doc_id, unnest(l) AS line, unnest(range(len(l))) AS p FROM lines),
kept AS (
  SELECT doc_id, string_agg(line, chr(10) ORDER BY p) AS text
  FROM numbered ANTI JOIN covered USING (doc_id, p) GROUP BY doc_id)
SELECT d.doc_id, CASE WHEN d.text IS NULL THEN NULL ELSE coalesce(k.text, '') END AS text, d.lang, d.source,
       CASE WHEN d.text IS NULL THEN d.n_chars ELSE length(coalesce(k.text, '')) END AS n_chars
FROM documents d LEFT JOIN kept k USING (doc_id)
"""


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, not anew wherever ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _windows(lines: Column) -> Column:
    """Place and 128-bit hash of each window; windows of blank lines alone are left out."""
    def window(i: Column) -> Column:
        own = [F.get(lines, i + k) for k in range(WINDOW)]
        return F.struct(i.alias("place"), F.xxhash64(*own).alias("h1"), F.xxhash64(F.lit(1), *reversed(own)).alias("h2"),
                        (F.trim(F.concat(*own)) == "").alias("blank"))
    places = F.when(F.size(lines) >= WINDOW, F.sequence(F.lit(0), F.size(lines) - WINDOW))
    return F.filter(F.transform(places, window), lambda w: ~w["blank"])


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences of repeated windows removed from ``text``.

    Columns and rows stay as they are; ``n_chars``, if there is one, follows the new text. A text
    that is removed whole becomes empty; a null text stays null; texts of fewer than three lines
    stay. Rows that share id and text count as one document and stay alike.
    """
    key = [F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text")]
    lines = F.split("text", "\n", -1)
    windows = docs.select(*key, F.explode(_once(lines, _windows)).alias("w")).select("_id", "_text", "w.place", "w.h1", "w.h2")
    here = F.struct("_id", "_text", "place")
    firsts = windows.groupBy("h1", "h2").agg(F.min(here).alias("first"), F.max(here).alias("last")).where(
        ~F.col("first").eqNullSafe(F.col("last")))
    later = windows.join(firsts, ["h1", "h2"]).where(~here.eqNullSafe(F.col("first")))
    covered = later.groupBy("_id", "_text").agg(F.collect_set("place").alias("_starts"))

    columns = docs.columns
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("_row"), *key)
    joined = own.join(covered.withColumnsRenamed({"_id": "_cid", "_text": "_ctext"}),
                      F.col("_id").eqNullSafe(F.col("_cid")) & (F.col("_text") == F.col("_ctext")), "left")
    gone = F.flatten(F.transform("_starts", lambda s: F.sequence(s, s + WINDOW - 1)))

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    old = F.col("_row")["text"]
    text = F.when(F.col("_starts").isNull(), old).otherwise(_once(F.split(old, "\n", -1), rest))
    joined = joined.withColumn("_new", text)
    changed = {"text": F.col("_new"),
               "n_chars": F.coalesce(F.length("_new").cast(dict(docs.dtypes).get("n_chars", "long")),
                                     F.col("_row")["n_chars"]) if "n_chars" in columns else None}
    return joined.select(*(changed.get(c, F.col("_row")[c]).alias(c) for c in columns))
