"""Stored-panel jobs: full rebuild, incremental merges and streams all give the same panel."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frames import spark_rows
from regiopanel.plans import jobs, panel as panel_plan
from regiopanel.sources import snapshots
from regiopanel.sources.tables import InputTables
from regiopanel.streaming import national


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return InputTables(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def full_panel(tables):
    p = panel_plan.indicator_panel(tables.case_feed(), tables.feed_fetches(), tables.population_stats())
    return spark_rows(panel_plan.with_month(p))


def test_rebuild_is_repeatable_and_replaces_the_panel(spark, tables, full_panel, tmp_path):
    root = str(tmp_path / "panel")
    jobs.feed_to_panel_job(spark, tables.root, root)
    assert spark_rows(jobs.read_panel(spark, root)) == full_panel
    jobs.feed_to_panel_job(spark, tables.root, root)
    assert len(snapshots.versions(spark, f"{root}/panel")) == 2
    assert spark_rows(jobs.read_panel(spark, root)) == full_panel


@pytest.mark.parametrize("cut", ["2020-04-01 00:00:00", "2020-09-15 12:00:00", "2021-01-01 00:00:00"])
def test_merge_equals_rebuild_and_is_idempotent(spark, tables, full_panel, tmp_path, cut):
    root = str(tmp_path / "merge")
    fetches, feed, stats = tables.feed_fetches(), tables.case_feed(), tables.population_stats()
    t = F.lit(cut).cast("timestamp_ntz")
    early = feed.join(fetches.where(F.col("fetched_at") <= t).select("fetch_id"), "fetch_id", "left_semi")
    late = feed.join(fetches.where(F.col("fetched_at") > t).select("fetch_id"), "fetch_id", "left_semi")
    jobs.build_panel(spark, early, fetches, stats, root)
    jobs.merge_downloads(spark, late, fetches, stats, root)
    assert spark_rows(jobs.read_panel(spark, root)) == full_panel
    jobs.merge_downloads(spark, late, fetches, stats, root)
    assert spark_rows(jobs.read_panel(spark, root)) == full_panel
    progress = snapshots.read_latest(spark, f"{root}/progress").first()
    assert progress.last_fetch_id is not None


def _land(tables, folder, groups, which=None):
    """Write feed lines as landing files, one per group of downloads.

    Groups interleave downloads, so each file mixes early and late downloads
    and the stream sees lines out of their download order.
    """
    fetches = tables.feed_fetches().select("fetch_id", "fetched_at").toPandas().sort_values("fetched_at")
    ids = list(fetches["fetch_id"])
    chunks = [ids[i::groups] for i in range(groups)]
    feed = tables.case_feed().toPandas()
    for n, chunk in enumerate(chunks):
        if which is None or n in which:
            feed[feed["fetch_id"].isin(chunk)].to_parquet(folder / f"lines_{n:03d}.parquet", index=False)


def test_command_line_builds_and_merges(spark, tables, full_panel, tmp_path):
    from regiopanel.__main__ import main

    out = str(tmp_path / "cli")
    main(["build-panel", "--input", tables.root, "--output", out], spark=spark)
    assert spark_rows(jobs.read_panel(spark, out)) == full_panel
    main(["merge", "--input", tables.root, "--output", out, "--feed", tables.path("case_feed")], spark=spark)
    assert spark_rows(jobs.read_panel(spark, out)) == full_panel
    assert main(["store-boundaries", "--input", tables.root, "--output", str(tmp_path / "b")], spark=spark)


def test_lines_wait_until_their_download_is_logged(spark, tables, full_panel, tmp_path):
    root = str(tmp_path / "pending")
    fetches, feed, stats = tables.feed_fetches(), tables.case_feed(), tables.population_stats()
    late_ids = fetches.orderBy(F.col("fetched_at").desc()).limit(40).select("fetch_id")
    logged_early = fetches.join(late_ids, "fetch_id", "left_anti")
    jobs.merge_downloads(spark, feed, logged_early, stats, root)
    assert snapshots.read_latest(spark, f"{root}/pending").count() > 0
    assert spark_rows(jobs.read_panel(spark, root)) != full_panel
    empty = feed.limit(0)
    jobs.merge_downloads(spark, empty, fetches, stats, root)
    assert spark_rows(jobs.read_panel(spark, root)) == full_panel
    assert snapshots.read_latest(spark, f"{root}/pending").count() == 0


@pytest.mark.parametrize("writes", range(8))
def test_a_stopped_merge_is_completed_by_the_next(spark, tables, full_panel, tmp_path, monkeypatch, writes):
    """Stop a merge after each of its writes; readers keep a whole panel and a rerun loses no line."""
    root = str(tmp_path / "stopped")
    fetches, feed, stats = tables.feed_fetches(), tables.case_feed(), tables.population_stats()
    cut = F.lit("2020-09-15 12:00:00").cast("timestamp_ntz")
    early = fetches.where(F.col("fetched_at") <= cut)
    # The later half waits, since its downloads aren't logged yet.
    jobs.merge_downloads(spark, feed, early, stats, root)
    before, done, publish = spark_rows(jobs.read_panel(spark, root)), [], snapshots.publish

    def stopping(*args, **kwargs):
        if len(done) == writes:
            raise InterruptedError
        done.append(1)
        return publish(*args, **kwargs)

    monkeypatch.setattr(snapshots, "publish", stopping)
    try:
        jobs.merge_downloads(spark, feed.limit(0), fetches, stats, root)
    except InterruptedError:
        assert spark_rows(jobs.read_panel(spark, root)) in (before, full_panel)
    monkeypatch.setattr(snapshots, "publish", publish)
    jobs.merge_downloads(spark, feed.limit(0), fetches, stats, root)
    assert spark_rows(jobs.read_panel(spark, root)) == full_panel
    used = fetches.where("status = 'complete'").join(feed.select("fetch_id").distinct(), "fetch_id", "left_semi")
    last = max((r.fetched_at, r.fetch_id) for r in used.collect())
    progress = snapshots.read_latest(spark, f"{root}/progress").first()
    assert (progress.last_fetched_at, progress.last_fetch_id) == last


def test_a_rebuild_keeps_lines_of_unlogged_downloads(spark, tables, full_panel, tmp_path):
    root = str(tmp_path / "rebuilt")
    fetches, feed, stats = tables.feed_fetches(), tables.case_feed(), tables.population_stats()
    late_ids = fetches.orderBy(F.col("fetched_at").desc()).limit(40).select("fetch_id")
    jobs.build_panel(spark, feed, fetches.join(late_ids, "fetch_id", "left_anti"), stats, root)
    assert spark_rows(jobs.read_panel(spark, root)) != full_panel
    jobs.merge_downloads(spark, feed.limit(0), fetches, stats, root)
    assert spark_rows(jobs.read_panel(spark, root)) == full_panel


def test_national_batches_are_not_broadcast(spark, tables, tmp_path, monkeypatch):
    plans, latest = [], national.revisions.latest_revision

    def seen(lines):
        plans.append(lines._jdf.queryExecution().executedPlan().toString())
        return latest(lines)

    monkeypatch.setattr(national.revisions, "latest_revision", seen)
    national.merge_national_batch(spark, tables.case_feed(), tables.feed_fetches(), tables.population_stats(),
                                  str(tmp_path / "batch"))
    assert "ShuffledHashJoin" in plans[0] and "Broadcast" not in plans[0]


def test_a_rebuild_meets_the_download_log_without_sorting_the_feed(spark, tables, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(jobs, "build_from_state", lambda _, state, *rest: plans.append(
        state._jdf.queryExecution().executedPlan().toString()))
    jobs.feed_to_panel_job(spark, tables.root, str(tmp_path / "hashed"))
    assert "ShuffledHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
