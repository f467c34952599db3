"""The national series' latest day, maintained from the feed read as a stream.

The latest panel row of a series depends on its two latest days only (the
day itself, and the day before it for the deltas). The stream therefore keeps
a state of at most two rows: after each batch, the batch's best revision per
day is merged with the stored two rows and the two latest days are kept. A
late line for an older day cannot matter once two later days are known, and a
revision of a kept day replaces it by the usual revision order.

Per batch the national lines are first reduced by the distributed
latest-revision aggregation (keyed by day, so the heavy national series
spreads over tasks); only the batch's two latest days reach the state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regiopanel import catalog
from regiopanel.config import DEFAULT, PanelConfig
from regiopanel.operators import filters, revisions
from regiopanel.plans import jobs, panel as panel_plan
from regiopanel.sources import feed as feed_src
from regiopanel.sources import snapshots
from regiopanel.sources.population import scan_population


def _two_latest(rows: DataFrame) -> DataFrame:
    return rows.orderBy(F.col("date").desc()).limit(2)


def _read_state(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.read_latest(spark, f"{root}/state", jobs.STATE_DDL)


def merge_national_batch(spark: SparkSession, raw_lines: DataFrame, fetches: DataFrame,
                         population_stats: DataFrame, root: str, cfg: PanelConfig = DEFAULT) -> None:
    """Fold one batch of feed lines into the two-row national state and republish the latest row.

    Lines whose download is not logged yet wait for a later batch, as in the panel merge.
    """
    raw_lines = jobs.with_waiting_lines(spark, raw_lines, root)
    lines = feed_src.clean_lines(raw_lines, cfg).where(F.col("region") == cfg.national_region)
    # Batches add up, so neither their lines nor the log are sent to every task through the driver.
    known = lines.join(feed_src.by_download(feed_src.complete_downloads(fetches)), "fetch_id")
    national = filters.from_start_date(known, cfg)
    batch_best = _two_latest(revisions.latest_revision(national))
    if snapshots.latest_version(spark, f"{root}/state") is not None:
        candidates = batch_best.unionByName(_read_state(spark, root))
        batch_best = _two_latest(revisions.latest_revision(candidates))
    state = batch_best.select(*jobs.STATE_COLUMNS)
    snapshots.publish(state, f"{root}/state")
    stored = _read_state(spark, root)
    rows = panel_plan.derive_panel(stored, scan_population(population_stats, cfg), cfg)
    snapshots.publish(_two_latest(rows).limit(1), f"{root}/latest")
    jobs.publish_waiting_lines(spark, raw_lines, fetches, root)


def start_national_latest(spark: SparkSession, lines: DataFrame, fetches: Callable[[], DataFrame],
                          population_stats: Callable[[], DataFrame], root: str, checkpoint: str,
                          cfg: PanelConfig = DEFAULT, once: bool = True) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_national_batch(batch.sparkSession, batch, fetches(), population_stats(), root, cfg)

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_national_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current national row (empty before any national line arrived)."""
    if snapshots.latest_version(spark, f"{root}/latest") is None:
        return spark.createDataFrame([], catalog.PANEL_SCHEMA_DDL)
    return snapshots.read_latest(spark, f"{root}/latest", catalog.PANEL_SCHEMA_DDL)
