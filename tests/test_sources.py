"""Sources and sinks: feed text, snapshot refresh, boundary ingest and CSV round trips."""

from __future__ import annotations

import datetime as dt
import math
import sqlite3
import struct
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from regiopanel.functions.geometry import wkb_problem
from regiopanel.sources import boundaries as boundary_src
from regiopanel.sources import fallback, feed, snapshots
from regiopanel.sources.feed import read_feed, scan_feed_text
from regiopanel.sources.tables import InputTables


def _ring(points, order="<"):
    return struct.pack(order + "I", len(points)) + b"".join(struct.pack(order + "dd", *p) for p in points)


def _polygon(rings, order="<"):
    flag = 1 if order == "<" else 0
    return bytes([flag]) + struct.pack(order + "II", 3, len(rings)) + b"".join(_ring(r, order) for r in rings)


SQUARE = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]


def test_wkb_checks():
    good = _polygon([SQUARE])
    assert wkb_problem(good) is None
    assert wkb_problem(_polygon([SQUARE], ">")) is None
    multi = bytes([1]) + struct.pack("<II", 6, 2) + good + _polygon([SQUARE], ">")
    assert wkb_problem(multi) is None
    assert wkb_problem(None) == "null_geometry"
    assert wkb_problem(good[:-3]) == "truncated"
    assert wkb_problem(good + b"\x00") == "trailing_bytes"
    assert wkb_problem(_polygon([SQUARE[:-1] + [(0.5, 0.5)]])) == "open_ring"
    assert wkb_problem(_polygon([SQUARE[:3] + [(0.0, 0.0)]][:1])) is None
    assert wkb_problem(_polygon([[(0.0, 0.0), (1.0, 0.0), (0.0, 0.0)]])) == "short_ring"
    assert wkb_problem(_polygon([[(0.0, 0.0), (math.nan, 0.0), (1.0, 1.0), (0.0, 0.0)]])) == "non_finite"
    point = bytes([1]) + struct.pack("<Idd", 1, 0.0, 0.0)
    assert wkb_problem(point) == "bad_type"
    assert wkb_problem(b"\x07" + good[1:]) == "bad_byte_order"


def test_scan_boundaries_matches_a_direct_walk(spark, data_dir):
    rows = InputTables(spark, f"{data_dir}/odd").boundaries()
    kept, quarantine = boundary_src.scan_boundaries(rows)
    local = rows.toPandas()
    local["problem"] = local["geometry"].map(lambda g: wkb_problem(None if g is None else bytes(g)))
    valid = local[local["problem"].isna()]
    expect = {r: len({bytes(g) for g in grp["geometry"]}) for r, grp in valid.groupby("region")}
    got = {r.region: r.geometries for r in kept.collect()}
    assert got == expect
    for r in kept.collect():
        files = set(valid[(valid["region"] == r.region) & valid["geometry"].map(lambda g: bytes(g) == bytes(r.geometry))]
                    ["source_file"])
        assert r.source_file in files
    assert quarantine.count() == int(local["problem"].notna().sum())
    assert set(r.reason for r in quarantine.collect()) <= {"null_geometry", "truncated", "trailing_bytes",
                                                           "open_ring", "short_ring", "non_finite", "bad_type",
                                                           "bad_byte_order"}


def _gpkg(path, features):
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE gpkg_contents (table_name TEXT, data_type TEXT)")
    con.execute("CREATE TABLE gpkg_geometry_columns (table_name TEXT, column_name TEXT)")
    con.execute("INSERT INTO gpkg_contents VALUES ('areas', 'features')")
    con.execute("INSERT INTO gpkg_geometry_columns VALUES ('areas', 'geom')")
    con.execute("CREATE TABLE areas (fid INTEGER PRIMARY KEY, region TEXT, pruid TEXT, geom BLOB)")
    for region, pruid, wkb in features:
        header = b"GP" + bytes([0, 0b00000011]) + struct.pack("<i", 4326) + struct.pack("<4d", 0, 1, 0, 1)
        con.execute("INSERT INTO areas (region, pruid, geom) VALUES (?, ?, ?)", (region, pruid, header + wkb))
    con.commit()
    con.close()


def test_geopackage_files_are_read_in_parallel(spark, tmp_path):
    a, b = _polygon([SQUARE]), _polygon([[(x + 2, y) for x, y in SQUARE]])
    _gpkg(tmp_path / "part_a.gpkg", [("Alpha", "1", a), ("Beta", "2", b)])
    _gpkg(tmp_path / "part_b.gpkg", [("Gamma", None, a)])
    rows = boundary_src.read_geopackages(spark, str(tmp_path)).collect()
    got = sorted((r.region, r.pruid, bytes(r.geometry), r.source_file) for r in rows)
    assert got == [("Alpha", "1", a, "part_a.gpkg"), ("Beta", "2", b, "part_a.gpkg"), ("Gamma", None, a, "part_b.gpkg")]


def test_feed_text_tokens_from_csv(spark, tmp_path):
    # Made-up feed lines with tokens, blanks, quotes and a line break inside a remark.
    text = ('prname,pruid,date,numdeaths,numtotal,numrecover,numtested,numtoday,fetch_id,note\n'
            'A, NA ,01-05-2020,N/A,  ,n/a,"1,200",-,7,"said ""hi"",\nthen left"\n'
            ' B ,x,NA,N\\A,12.5,40*,~40,3,8,\n')
    path = tmp_path / "feed.csv"
    path.write_text(text)
    rows = scan_feed_text(read_feed(spark, str(path), fmt="csv", multiline=True)).orderBy("fetch_id").collect()
    a, b = rows
    assert (a.pruid, a.numdeaths, a.numtotal, a.numrecover, a.numtested, a.numtoday) == (None, None, None, "n/a",
                                                                                        "1,200", "-")
    assert a.note == 'said "hi",\nthen left'
    assert (b.prname, b.date, b.numdeaths, b.numtotal, b.numtested) == (" B ", None, "N\\A", "12.5", "~40")


def test_feed_refresh_takes_mirrors_and_keeps_the_old_snapshot(spark, data_dir, tmp_path):
    t = InputTables(spark, f"{data_dir}/sf0.001")
    feed, fetches = t.case_feed(), t.feed_fetches()
    root = str(tmp_path / "feed")
    first = fallback.refresh_feed_snapshot(spark, feed, fetches, root)
    complete = feed.join(fetches.where(F.col("status") == "complete").select("fetch_id"), "fetch_id", "left_semi")
    got = fallback.current_feed(spark, root)
    assert got.exceptAll(complete.select(*got.columns)).count() == 0
    assert complete.select(*got.columns).exceptAll(got).count() == 0
    partial = fetches.where(F.col("status") == "partial").select("fetch_id")
    assert spark.read.parquet(first["set_aside"]).count() == feed.join(partial, "fetch_id", "left_semi").count()
    # A write that never committed leaves the last complete snapshot current.
    broken = snapshots.new_version_path(f"{root}/feed")
    spark.createDataFrame([(1,)], "x int").write.parquet(broken)
    (Path(broken) / "_SUCCESS").unlink()
    assert snapshots.latest_version(spark, f"{root}/feed") == first["feed"]


def test_mirror_rule(spark):
    rows = [(1, "primary", "unreachable", "f1", 1), (2, "mirror", "complete", "f1", 2),
            (3, "primary", "complete", "f2", 3), (4, "mirror", "complete", "f2", 4),
            (5, "primary", "partial", "f3", 5), (6, "national", "complete", "n1", 6),
            (7, "national", "partial", "n2", 7)]
    fetches = spark.createDataFrame(
        [(i, dt.datetime(2020, 5, 1, h), s, st, f) for i, s, st, f, h in rows],
        "fetch_id bigint, fetched_at timestamp_ntz, source string, status string, file_name string")
    assert sorted(r.fetch_id for r in fallback.chosen_downloads(fetches).collect()) == [2, 3, 6]


@pytest.mark.parametrize("name", ["scan_boundaries"])
def test_registered_storage_queries_run(spark, data_dir, name):
    from regiopanel.plans import queries

    out = getattr(queries, name)(spark, f"{data_dir}/sf0.001")
    assert out.count() > 0
