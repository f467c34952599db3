"""The stored panel is rebuilt when its input files change and reused while they do not."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from frames import spark_rows
from regiopanel.plans import panel as panel_plan
from regiopanel.plans import store
from regiopanel.sources import snapshots
from regiopanel.sources.tables import InputTables


def test_store_follows_its_inputs(spark, data_dir, tmp_path):
    src = tmp_path / "tables"
    src.mkdir()
    for name in ("case_feed", "feed_fetches", "population_stats"):
        shutil.copy(f"{data_dir}/sf0.001/{name}.parquet", src / f"{name}.parquet")
    tables = InputTables(spark, str(src))
    first = store.input_signature(spark, tables)
    assert store.input_signature(spark, tables) == first
    built = spark_rows(store.stored_panel(spark, tables))
    again = store.stored_panel(spark, tables)
    assert spark_rows(again) == built
    root = f"{store.shared_root(spark)}/panel_store/{first}/panel"
    assert len(snapshots.versions(spark, root)) == 1

    # Replace the feed with one that lacks the national series: the signature and the panel change.
    feed = spark.read.parquet(str(src / "case_feed.parquet")).where(
        F.coalesce(F.col("prname") != "National", F.lit(True))).toPandas()
    (src / "case_feed.parquet").unlink()
    feed.to_parquet(src / "case_feed.parquet", index=False)
    second = store.input_signature(spark, tables)
    assert second != first
    rebuilt = store.stored_panel(spark, tables)
    assert rebuilt.where(F.col("region") == "National").count() == 0
    expected = panel_plan.with_month(panel_plan.indicator_panel(
        tables.case_feed(), tables.feed_fetches(), tables.population_stats()))
    assert spark_rows(rebuilt) == spark_rows(expected)
