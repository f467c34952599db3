"""Batch jobs that build and maintain the stored panel.

Storage layout under a job root:

* ``state``    the latest cleaned revision per (region, date), all series and
               days, with the download time and id that won;
* ``panel``    the sixteen-column panel plus ``month``;
* ``progress`` one row naming the last merged download.

State and panel are stored by month (``sources.months``). A rebuild or merge writes new folders and
then switches to them in one step, so readers keep the previous version until then. A merge writes
only the months its lines touch. Stopped half-way, it is completed by running it again: merging is
idempotent, and lines leave the wait list only after the merge that used them.

The panel is a pure function of the state and the population table, so a
merge only has to update the state's touched keys and recompute the touched
regions from their earliest changed day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiopanel.config import DEFAULT, PanelConfig
from regiopanel.operators import filters, revisions
from regiopanel.plans import panel as panel_plan
from regiopanel.sources import feed as feed_src
from regiopanel.sources import months, snapshots
from regiopanel.sources.population import scan_population

STATE_DDL = ("region string, date date, total_deaths bigint, total_cases bigint, total_recovered bigint, "
             "total_tested bigint, new_cases bigint, fetch_id bigint, fetched_at timestamp_ntz")
# Order of rows within each stored file.
SORTED = ("date", "region")
STATE_COLUMNS = ("region", "date", "total_deaths", "total_cases", "total_recovered", "total_tested",
                 "new_cases", "fetch_id", "fetched_at")


def _with_state_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.date_format("date", "yyyy-MM"))


def panel_from_state(state: DataFrame, population: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    base = filters.from_start_date(filters.exclude_prefix(state, cfg), cfg)
    return panel_plan.with_month(panel_plan.derive_panel(base, population, cfg))


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """The latest cleaned revision per region and date, and its month."""
    return months.read(spark, f"{root}/state", STATE_DDL + ", month string")


def read_panel(spark: SparkSession, root: str) -> DataFrame:
    """The current stored panel (sixteen columns and month)."""
    return months.read(spark, f"{root}/panel", panel_plan.STORED_PANEL_DDL)


def _publish_progress(spark: SparkSession, root: str, raw_lines: DataFrame, fetches: DataFrame) -> None:
    """Record the latest complete download merged so far, by time and then id."""
    seen = feed_src.complete_downloads(fetches).join(raw_lines.select("fetch_id").distinct(), "fetch_id", "left_semi")
    seen = seen.select(F.struct("fetched_at", "fetch_id").alias("download"))
    if snapshots.latest_version(spark, f"{root}/progress") is not None:
        seen = seen.unionAll(snapshots.read_latest(spark, f"{root}/progress").select(
            F.struct("last_fetched_at", "last_fetch_id")))
    last = seen.agg(F.max("download").alias("last")).select(
        F.col("last.fetch_id").alias("last_fetch_id"), F.col("last.fetched_at").alias("last_fetched_at"))
    snapshots.publish(last.withColumn("merged_at", F.localtimestamp()), f"{root}/progress")


def build_panel(spark: SparkSession, raw_feed: DataFrame, fetches: DataFrame, population_stats: DataFrame,
                root: str, cfg: PanelConfig = DEFAULT) -> str:
    """Rebuild state and panel from the whole feed and publish them; return the panel snapshot folder.

    The state is written first and the panel derived from the written state,
    which cuts the lineage: a lost executor re-reads stored files instead of
    recomputing the feed aggregation. Lines whose download isn't in the fetch
    log yet wait for a later merge.
    """
    state = panel_plan.latest_feed_rows(raw_feed, feed_src.by_download(fetches), cfg)
    path = build_from_state(spark, state, population_stats, root, cfg)
    _publish_progress(spark, root, raw_feed, fetches)
    publish_waiting_lines(spark, raw_feed, fetches, root)
    return path


def feed_to_panel_job(spark: SparkSession, input_dir: str, output_root: str, cfg: PanelConfig = DEFAULT) -> str:
    """Start-up job: read case_feed, feed_fetches and population_stats under ``input_dir``,
    replace the stored panel under ``output_root``; return the new panel folder."""
    base = input_dir.rstrip("/")
    raw = feed_src.read_feed(spark, f"{base}/case_feed.parquet")
    fetches = spark.read.parquet(f"{base}/feed_fetches.parquet")
    stats = spark.read.parquet(f"{base}/population_stats.parquet")
    return build_panel(spark, raw, fetches, stats, output_root, cfg)


def _months(df: DataFrame) -> list[str]:
    """Distinct months of a DataFrame's dates; bounded by the date span (twelve a year)."""
    return sorted(r.month for r in df.select(F.date_format("date", "yyyy-MM").alias("month")).distinct().collect()
                  if r.month is not None)


def with_waiting_lines(spark: SparkSession, raw_lines: DataFrame, root: str) -> DataFrame:
    """``raw_lines`` and those that earlier merges set aside for want of a log entry."""
    waiting = f"{root}/pending"
    if snapshots.latest_version(spark, waiting) is None:
        return raw_lines
    return raw_lines.unionByName(snapshots.read_latest(spark, waiting).select(*raw_lines.columns))


def publish_waiting_lines(spark: SparkSession, raw_lines: DataFrame, fetches: DataFrame, root: str) -> None:
    """Set aside the lines whose download isn't in the fetch log yet, in place of the old wait list.

    A line can land before its download is logged. It is offered again to every later merge, until
    its download is known. Call this only once the merge of ``raw_lines`` is published: a line that
    is merged twice does no harm, one that is in neither place is lost.
    """
    # Mostly there are none, and a look at the lines' distinct downloads tells.
    unknown = raw_lines.select("fetch_id").distinct().join(
        feed_src.by_download(fetches.select("fetch_id")), "fetch_id", "left_anti").select(F.col("fetch_id").alias("_unknown"))
    if snapshots.latest_version(spark, f"{root}/pending") is not None or not unknown.isEmpty():
        waiting = raw_lines.join(unknown, F.col("fetch_id").eqNullSafe(F.col("_unknown")), "left_semi").distinct()
        snapshots.publish(waiting, f"{root}/pending")


def merge_downloads(spark: SparkSession, new_raw_lines: DataFrame, fetches: DataFrame,
                    population_stats: DataFrame, root: str, cfg: PanelConfig = DEFAULT) -> str | None:
    """Merge newly arrived feed lines into the stored state and panel; return the panel folder.

    Lines of incomplete downloads are skipped; lines of downloads not yet in
    the fetch log wait for a later merge. Only the months the new lines
    touch are rewritten: the state's touched months are re-aggregated with the
    new lines, and the panel is recomputed for each touched region from its
    earliest changed day, so the deltas after a revised day are corrected. The
    result equals a full rebuild over all lines merged so far, whatever their
    lateness or order, and merging the same lines again changes nothing. With
    no stored state yet this is a full build. Returns None when no usable line
    arrived.
    """
    raw_lines = with_waiting_lines(spark, new_raw_lines, root)
    path = _merge(spark, raw_lines, fetches, population_stats, root, cfg)
    if path is not None:
        _publish_progress(spark, root, raw_lines, fetches)
    publish_waiting_lines(spark, raw_lines, fetches, root)
    return path


def _merge(spark: SparkSession, raw_lines: DataFrame, fetches: DataFrame, population_stats: DataFrame, root: str,
           cfg: PanelConfig) -> str | None:
    lines = feed_src.lines_of_complete_downloads(feed_src.clean_lines(raw_lines, cfg), fetches)
    staging = f"{root}/_staging"
    incoming = snapshots.publish(revisions.latest_revision(lines), f"{staging}/incoming")
    new = spark.read.parquet(incoming)
    if new.isEmpty():
        snapshots.remove(spark, incoming)
        return None
    if snapshots.latest_version(spark, f"{root}/panel") is None:
        # No build has finished: a state left by one that stopped is merged with the new lines.
        if snapshots.latest_version(spark, f"{root}/state") is not None:
            new = revisions.latest_revision(read_state(spark, root).drop("month").unionByName(new))
        return build_from_state(spark, new, population_stats, root, cfg)

    # State: re-aggregate the months that received lines.
    state_months = _months(new)
    old_state = read_state(spark, root).where(F.col("month").isin(state_months)).drop("month")
    merged = revisions.latest_revision(old_state.unionByName(new))
    months.publish(_with_state_month(merged.select(*STATE_COLUMNS)), f"{root}/state", SORTED, state_months)

    # Panel: touched regions from their earliest changed day; other rows of those months stay.
    # Each touched region is recomputed from its last panel row before that day, the seed of its
    # deltas; a narrow scan of the old panel finds it, so the state is read from that month on.
    touched = new.groupBy(F.col("region").alias("_touched")).agg(F.min("date").alias("from_date"))
    old_keys = read_panel(spark, root).select("region", "date")
    seeds = old_keys.join(touched, old_keys["region"].eqNullSafe(touched["_touched"])).where(
        F.col("date") < F.col("from_date")).groupBy(F.col("_touched").alias("_seeded")).agg(
        F.max("date").alias("seed_date"))
    starts = touched.join(seeds, touched["_touched"].eqNullSafe(seeds["_seeded"]), "left").select(
        "_touched", "from_date", F.coalesce("seed_date", "from_date").alias("start"))
    starts_path = snapshots.publish(starts, f"{staging}/starts")
    starts = spark.read.parquet(starts_path)
    first_month = starts.agg(F.date_format(F.min("start"), "yyyy-MM")).first()[0]
    state_rows = read_state(spark, root).where(F.col("month") >= first_month).drop("month")
    region_rows = state_rows.join(starts, state_rows["region"].eqNullSafe(starts["_touched"])).where(
        F.col("date") >= F.col("start")).select(*STATE_COLUMNS)
    fresh = panel_from_state(region_rows, scan_population(population_stats, cfg), cfg)
    fresh = fresh.join(starts, fresh["region"].eqNullSafe(starts["_touched"]), "inner").where(
        F.col("date") >= F.col("from_date")).select(*fresh.columns)
    touched = starts.select("_touched", "from_date")
    fresh_path = snapshots.publish(fresh, f"{staging}/fresh")
    fresh = spark.read.schema(panel_plan.STORED_PANEL_DDL).parquet(fresh_path)
    panel_months = _months(fresh)
    old_panel = read_panel(spark, root).where(F.col("month").isin(panel_months))
    kept = old_panel.join(touched, old_panel["region"].eqNullSafe(touched["_touched"]), "left").where(
        F.col("from_date").isNull() | (F.col("date") < F.col("from_date"))).select(*old_panel.columns)
    path = months.publish(kept.unionByName(fresh), f"{root}/panel", SORTED, panel_months)
    for staged in (fresh_path, starts_path, incoming):
        snapshots.remove(spark, staged)
    return path


def build_from_state(spark: SparkSession, state: DataFrame, population_stats: DataFrame, root: str,
                     cfg: PanelConfig = DEFAULT) -> str:
    """Publish ``state`` and the panel derived from it as new snapshots; return the panel folder."""
    months.publish(_with_state_month(state.select(*STATE_COLUMNS)), f"{root}/state", SORTED)
    stored = read_state(spark, root).drop("month")
    return months.publish(panel_from_state(stored, scan_population(population_stats, cfg), cfg), f"{root}/panel", SORTED)
