"""Command line for the batch and streaming jobs.

    spark-submit --py-files clickpaths.zip clickpaths/__main__.py ingest --table T --checkpoint C --servers B
    python -m clickpaths rank year=2025/month=06/day=04
    python -m clickpaths count 20250604
    python -m clickpaths export --table T --out DIR
    python -m clickpaths runs --store S
    python -m clickpaths show --store S --run RUN_ID --page 1

`rank` and `count` find their tables by the settings CLICKPATHS_TABLE,
CLICKPATHS_LINES and CLICKPATHS_RESULTS of the environment, or by --table, --lines
and --results. Every path takes any URI Spark can read. Without --master the cluster named by
spark-submit is used.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpaths.config import build_session
from clickpaths.operators import ranking
from clickpaths.plans.io_jobs import count_prefix_paths
from clickpaths.plans.master_jobs import TOP, rank_partition
from clickpaths.sources import clicks as click_source
from clickpaths.sources import exports, messages, results
from clickpaths.streaming import ingest


def _add_setting(parser: argparse.ArgumentParser, name: str) -> None:
    """An option whose value otherwise comes from the environment."""
    setting = f"CLICKPATHS_{name.upper()}"
    default = os.environ.get(setting)
    parser.add_argument(f"--{name}", default=default, required=default is None, help=f"default: the setting {setting}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickpaths", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; default: the one spark-submit names")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest", help="stream click messages into the hour-partitioned master table")
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--servers", help="Kafka bootstrap servers")
    p.add_argument("--topic", default="support-clicks")
    p.add_argument("--message-files", help="replay archived messages from this folder instead of Kafka")
    p.add_argument("--format", default="parquet")
    p.add_argument("--trigger", default="5 seconds")
    p.add_argument("--once", action="store_true", help="process what is available, then stop")

    p = sub.add_parser("rank", help="write the top paths of one partition as JSON lines")
    p.add_argument("partition", help="such as year=2025/month=06/day=04")
    _add_setting(p, "table")
    _add_setting(p, "results")
    p.add_argument("--top", type=int, default=TOP)

    p = sub.add_parser("count", help="write the number of distinct paths of the click files of a stamp prefix")
    p.add_argument("prefix", help="such as 20250604")
    _add_setting(p, "lines")
    _add_setting(p, "results")

    p = sub.add_parser("export", help="export usable clicks as CSV with a header")
    p.add_argument("--table", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--append", action="store_true")

    p = sub.add_parser("runs", help="list the ranking runs of a results store")
    p.add_argument("--store", required=True)

    p = sub.add_parser("show", help="show one run's ranking and its Sankey edges into a page")
    p.add_argument("--store", required=True)
    p.add_argument("--run", required=True)
    p.add_argument("--page", type=int, default=1)
    return parser


def print_rows(df: DataFrame) -> None:
    """Prints every row, tab-separated under its column names, a partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=None)

    if args.command == "ingest":
        settings = ingest.IngestSettings(args.table, args.checkpoint, args.servers, args.topic,
                                         args.format, args.trigger)
        if args.message_files:
            source = ingest.read_message_files(spark, args.message_files)
        else:
            source = ingest.read_kafka(spark, args.servers, args.topic)
        query = ingest.persist_stream(source, settings, once=args.once)
        query.awaitTermination()
    elif args.command == "rank":
        table = click_source.read_master_table(spark, args.table)
        print(rank_partition(table, args.partition, args.results, args.top))
    elif args.command == "count":
        lines = messages.read_json_line_files(spark, args.lines, args.prefix)
        print(count_prefix_paths(lines, args.prefix, args.results, dt.datetime.now(dt.timezone.utc)))
    elif args.command == "export":
        typed = click_source.typed_clicks(click_source.read_master_table(spark, args.table))
        exports.write_clicks_csv(click_source.usable_clicks(typed), args.out,
                                 "append" if args.append else "overwrite")
    elif args.command == "runs":
        print_rows(results.list_runs(results.read_results_store(spark, args.store)).orderBy("run_id"))
    elif args.command == "show":
        rankings = results.load_rankings(results.read_results_store(spark, args.store)).where(
            F.col("run_id") == args.run)
        print_rows(results.show_rankings(rankings).orderBy("rank"))
        print_rows(ranking.sankey_edges(rankings.where(F.size("path") > 0), args.page))
    return 0


if __name__ == "__main__":
    sys.exit(main())
