"""Command line: run an end-to-end job or one question over a folder of input tables.

    python -m crease refresh  --data DIR --lake LAKE --warehouse WH
    python -m crease ingest   --data DIR --lake LAKE
    python -m crease publish  --lake LAKE --warehouse WH
    python -m crease query NAME --data DIR [--out PATH] [--show N]

The session comes from ``SparkSession.builder.getOrCreate()``, so master and settings are
taken from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from crease.plans import ingest, jobs, publish
from crease.schemas import CLEAN_MATCH, DELIVERY
from crease.sources.lake import read_lake
from crease.sources.tables import BALL_ROWS, LANDING_FILES, MATCH_ROWS, TEAM_ALIASES, read_table


def _questions():
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="crease", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("refresh", help="replace lake and warehouse from a full snapshot")
    p.add_argument("--data", required=True)
    p.add_argument("--lake", required=True)
    p.add_argument("--warehouse", required=True)
    p = sub.add_parser("ingest", help="validate and store landed files")
    p.add_argument("--data", required=True)
    p.add_argument("--lake", required=True)
    p = sub.add_parser("publish", help="publish warehouse tables from an ingest lake")
    p.add_argument("--lake", required=True)
    p.add_argument("--warehouse", required=True)
    p = sub.add_parser("query", help="answer one question")
    p.add_argument("name", choices=sorted(_questions()))
    p.add_argument("--data", required=True)
    p.add_argument("--out", help="write the answer as Parquet here instead of showing it")
    p.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"crease-{args.command}").getOrCreate()
    if args.command == "refresh":
        result = publish.refresh(read_table(spark, args.data, MATCH_ROWS), read_table(spark, args.data, BALL_ROWS),
                                 read_table(spark, args.data, TEAM_ALIASES), args.lake, args.warehouse)
    elif args.command == "ingest":
        result = ingest.ingest(read_table(spark, args.data, LANDING_FILES), read_table(spark, args.data, TEAM_ALIASES),
                               args.lake)
    elif args.command == "publish":
        lake = args.lake.rstrip("/")
        result = publish.publish(read_lake(spark, f"{lake}/{ingest.LAKE_MATCHES}", CLEAN_MATCH),
                                 read_lake(spark, f"{lake}/{ingest.LAKE_DELIVERIES}", DELIVERY), args.warehouse)
    else:
        result = _questions()[args.name](spark, args.data)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
            return
    result.show(getattr(args, "show", 20), truncate=False)


if __name__ == "__main__":
    main()
