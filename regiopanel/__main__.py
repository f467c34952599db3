"""Command-line entry for the batch jobs, for use with spark-submit.

    spark-submit -m regiopanel build-panel --input /data/indicators --output /shared/panel
    spark-submit -m regiopanel merge --input /data/indicators --output /shared/panel --feed /landing/new
    spark-submit -m regiopanel refresh-feed --input /data/indicators --output /shared/feed
    spark-submit -m regiopanel store-boundaries --input /data/indicators --output /shared/boundaries
    spark-submit -m regiopanel refresh-dashboard --input /data/indicators --output /shared/dashboard
    spark-submit -m regiopanel store-history --input /data/indicators --output /shared/history
    spark-submit -m regiopanel extract --input /data/indicators --output /shared/downloads/june \\
        --region National --from 2020-06-01 --to 2020-06-30 --indicator new_cases

Each job reads the input tables (``<input>/<name>.parquet``) and publishes new
snapshot versions under ``--output``; readers keep seeing the previous version
until a job has committed. ``extract`` writes one new CSV folder instead.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from regiopanel.plans import dashboard, history, jobs
from regiopanel.sources import boundaries, fallback
from regiopanel.sources.feed import read_feed
from regiopanel.sources.tables import InputTables


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> str:
    parser = argparse.ArgumentParser(prog="regiopanel")
    parser.add_argument("job", choices=["build-panel", "merge", "refresh-feed", "store-boundaries", "refresh-dashboard",
                                        "store-history", "extract"])
    parser.add_argument("--input", required=True, help="folder holding the input tables")
    parser.add_argument("--output", required=True, help="root folder of the stored tables")
    parser.add_argument("--feed", help="feed lines to merge (Parquet), for the merge job")
    parser.add_argument("--region", action="append", help="extract: a region's exact name; may be repeated (default: the nation)")
    parser.add_argument("--all-regions", action="store_true", help="extract: every region")
    parser.add_argument("--from", dest="lo", type=dt.date.fromisoformat, help="extract: first day")
    parser.add_argument("--to", dest="hi", type=dt.date.fromisoformat, help="extract: last day")
    parser.add_argument("--indicator", action="append", help="extract: an indicator; may be repeated (default: all)")
    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"regiopanel-{args.job}").getOrCreate()
    tables = InputTables(spark, args.input)
    if args.job == "build-panel":
        out = jobs.feed_to_panel_job(spark, args.input, args.output)
    elif args.job == "merge":
        if not args.feed:
            parser.error("merge needs --feed")
        out = jobs.merge_downloads(spark, read_feed(spark, args.feed), tables.feed_fetches(),
                                   tables.population_stats(), args.output) or "nothing to merge"
    elif args.job == "refresh-feed":
        out = fallback.refresh_feed_snapshot(spark, tables.case_feed(), tables.feed_fetches(), args.output)["feed"]
    elif args.job == "refresh-dashboard":
        out = dashboard.refresh_dashboard(spark, args.input, args.output)
    elif args.job == "store-history":
        out = history.store_history(spark, args.input, args.output)
    elif args.job == "extract":
        out = dashboard.write_extract(spark, args.input, args.output, args.region, args.all_regions, args.lo, args.hi,
                                      args.indicator)
    else:
        out = boundaries.store_boundaries(spark, tables.boundaries(), args.output)["boundaries"]
    print(out)
    return out


if __name__ == "__main__":
    main(sys.argv[1:])
