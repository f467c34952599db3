"""The dashboard's six tables switch together, and extracts are written as chosen."""

from __future__ import annotations

import datetime as dt

import pytest

from frames import spark_rows
from regiopanel import catalog
from regiopanel.__main__ import main
from regiopanel.plans import dashboard, queries
from regiopanel.sources import snapshots

PANEL = catalog.PANEL_SCHEMA_DDL


def _panel(spark, rows):
    """Panel rows with only some columns filled."""
    filled = [{"region": region, "date": dt.date.fromisoformat(day)} | values for region, day, values in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in catalog.PANEL_COLUMNS) for r in filled], PANEL)


def test_a_stopped_refresh_leaves_the_six_tables_of_the_last(spark, data_dir, tmp_path, monkeypatch):
    old, new, root = f"{data_dir}/odd", f"{data_dir}/sf0.001", str(tmp_path)
    dashboard.refresh_dashboard(spark, old, root)
    before = {name: spark_rows(rows) for name, rows in dashboard.read_dashboard(spark, root).items()}
    publish = snapshots.publish
    for writes in (0, 3, 6):
        left = [None] * writes

        def stopping(rows, path, *args, **kwargs):
            if "/runs/" in path or path == root:
                if not left:
                    raise InterruptedError
                left.pop()
            return publish(rows, path, *args, **kwargs)

        monkeypatch.setattr(snapshots, "publish", stopping)
        with pytest.raises(InterruptedError):
            dashboard.refresh_dashboard(spark, new, root)
        monkeypatch.setattr(snapshots, "publish", publish)
        assert list(dashboard.read_dashboard(spark, root)) == list(dashboard.DATED_BY)
        assert len(snapshots.versions(spark, root)) == 1
    dashboard.refresh_dashboard(spark, new, root)
    for name, rows in dashboard.read_dashboard(spark, root).items():
        assert spark_rows(rows) == spark_rows(getattr(queries, name)(spark, new)), name
        assert spark_rows(rows) != before[name]


def test_extract_command(spark, data_dir, tmp_path):
    tables, folder = f"{data_dir}/sf0.001", tmp_path / "june"
    main(["extract", "--input", tables, "--output", str(folder), "--region", "National", "--from", "2020-06-01", "--to", "2020-06-03",
          "--indicator", "new_cases", "--indicator", "total_cases"], spark=spark)
    text = [line for part in sorted(folder.glob("*.csv")) for line in part.read_text().splitlines()]
    assert text[0] == "region,date,new_cases,total_cases"
    assert [line.split(",")[:2] for line in text if not line.startswith("region")] == [["National", f"2020-06-0{i}"] for i in (1, 2, 3)]
    with pytest.raises(catalog.UnknownIndicator):
        main(["extract", "--input", tables, "--output", str(tmp_path / "none"), "--indicator", "deaths"], spark=spark)
    assert not (tmp_path / "none").exists()
