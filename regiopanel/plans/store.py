"""The stored panel that the dashboard's views read.

The panel is a pure function of the feed, the download log and the
population table. Views therefore read a stored copy instead of rebuilding it
from the raw feed: the copy is built once (as the service builds its panel
once at start-up) and kept under the shared folder, keyed by a signature of the
input tables (path, size, number of files and modification time) and a version of the rules
that build it. Changed inputs or rules
give a new signature and so a new build; unchanged inputs reuse the stored
copy, across sessions too. The stored copy is partitioned by month, so a date
filter reads only the months it needs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from regiopanel.config import DEFAULT, PanelConfig
from regiopanel.plans import history, jobs
from regiopanel.plans import panel as panel_plan
from regiopanel.session import shared_root
from regiopanel.sources import feed as feed_src
from regiopanel.sources import months, snapshots
from regiopanel.sources.tables import InputTables

PANEL_INPUTS = ("case_feed", "feed_fetches", "population_stats")


# Raise this when the panel's rules or its stored layout change, so that older copies are left alone.
RULES = 2


def _table_facts(spark: SparkSession, path: str) -> str:
    """Size, number of files and change time of a table, in two calls however many files it has."""
    fs, jpath = snapshots.fs_and_path(spark, path)
    if not fs.exists(jpath):
        return f"{path}:missing"
    content = fs.getContentSummary(jpath)
    changed = fs.getFileStatus(jpath).getModificationTime()
    return f"{path}:{content.getLength()}:{content.getFileCount()}:{changed}"


def input_signature(spark: SparkSession, tables: InputTables, cfg: PanelConfig = DEFAULT) -> str:
    """A digest of the panel's input tables, configuration and rules."""
    h = hashlib.sha256(repr((RULES, cfg)).encode())
    for name in PANEL_INPUTS:
        h.update(_table_facts(spark, tables.path(name)).encode())
    return h.hexdigest()[:24]


def stored_history(spark: SparkSession, tables: InputTables, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """The stored history of the panel for these inputs, built if absent."""
    root = f"{shared_root(spark)}/panel_store/{input_signature(spark, tables, cfg)}"
    if snapshots.latest_version(spark, f"{root}/history") is None:
        history.store_history(spark, tables.root, root, cfg)
    return history.read_history(spark, root)


def stored_panel(spark: SparkSession, tables: InputTables, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """The stored panel for these inputs (sixteen columns and month), built if absent."""
    root = f"{shared_root(spark)}/panel_store/{input_signature(spark, tables, cfg)}"
    if snapshots.latest_version(spark, f"{root}/panel") is None:
        fetches = feed_src.by_download(tables.feed_fetches())
        panel = panel_plan.indicator_panel(tables.case_feed(), fetches, tables.population_stats(), cfg)
        months.publish(panel_plan.with_month(panel), f"{root}/panel", jobs.SORTED)
    return jobs.read_panel(spark, root)
