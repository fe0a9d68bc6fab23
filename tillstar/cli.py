"""Command-line interface. Run with ``python -m tillstar <command>`` or through ``spark-submit``."""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillstar.ingest.archive import archive_exports, restore_exports
from tillstar.ingest.compaction import compact_months
from tillstar.ingest.landing import DEFAULT_SOURCE, read_complete_lines, ingest_exports
from tillstar.ingest.validation import DEFAULT_RULES, ValidationRules
from tillstar.plans.declared import load_declared
from tillstar.plans.end_to_end import run_all
from tillstar.plans.incremental import load_increment
from tillstar.plans.publishing import publish_reports, publish_to_database
from tillstar.plans.refresh import refresh_star
from tillstar.plans.repair import repair_star
from tillstar.quality.date_repair import with_repaired_dates
from tillstar.registry import discover_queries
from tillstar.schema import DATE, LOCATION, LOCATION_JOIN_KEY
from tillstar.session import build_session
from tillstar.sources.catalog import create_database
from tillstar.sources.files import require_distinct_paths
from tillstar.sources.jdbc import Connection
from tillstar.sources.tables import read_raw_csv, stream_folder
from tillstar.streaming import loads, monitors
from tillstar.warehouse.star import Filters, read_star

_RAW_STREAMS = {
    "clean-lines": loads.CleanLineStream,
    "star": loads.StarStream,
    "rolling-week": monitors.RollingWeekStream,
    "upload-quality": monitors.UploadQualityStream,
}
_STAR_STREAMS = ("monthly-trend", "category-totals")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(args.master), args)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate the CSV exports in INBOX and land the accepted ones in DATA_DIR."""
    ingest_exports(
        spark,
        args.inbox,
        args.data_dir,
        args.source_label,
        ValidationRules(min_rows=args.min_rows),
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive every file in INBOX to the export_lines table in ARCHIVE_DIR and verify that it can be restored."""
    archive_exports(spark, args.inbox, args.archive_dir, args.source_label)


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore the files archived in ARCHIVE_DIR to the new folder OUT_DIR."""
    restore_exports(spark, args.archive_dir, args.out_dir)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the closed months of DATA_DIR's raw zone. Rerun if interrupted."""
    print("compacted:", *compact_months(spark, args.data_dir, args.target_mb << 20))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the star schema in STAR_DIR from the raw zone in RAW_DIR, which may be the same folder."""
    raw_df = (
        read_raw_csv(spark, args.raw_dir, multi_line=args.multi_line)
        if args.csv or args.multi_line
        else read_complete_lines(spark, args.raw_dir)
    )
    refresh_star(
        with_repaired_dates(raw_df) if args.repair_dates else raw_df,
        create_database(spark, args.database, args.star_dir),
        location_on=LOCATION.identity if args.one_row_per_line else LOCATION_JOIN_KEY,
        resume=args.resume,
    )


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Build the eight dashboard reports from the star schema in STAR_DIR and write them to OUT_DIR."""
    filters = Filters(
        args.first_date, args.last_date, args.category, args.region, args.segment
    )
    publish_reports(read_star(spark, args.star_dir).where(filters), args.out_dir)


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Ingest INBOX, refresh the star schema and write the reports, all into DATA_DIR."""
    database = create_database(spark, args.database, args.data_dir)
    run_all(
        args.inbox, database, args.source_label, ValidationRules(min_rows=args.min_rows)
    )


def _load_increment(spark: SparkSession, args: Namespace) -> None:
    """Upsert the raw zone in RAW_DIR into the star schema in STAR_DIR, writing the result to OUT_DIR."""
    require_distinct_paths(spark, args.star_dir, args.out_dir)
    load_increment(
        read_star(spark, args.star_dir),
        read_complete_lines(spark, args.raw_dir),
        args.out_dir,
    )


def _load_declared(spark: SparkSession, args: Namespace) -> None:
    """Load the rows in STAR_DIR that conform to the declared schema into OUT_DIR, and quarantine the rest."""
    require_distinct_paths(spark, args.star_dir, args.out_dir)
    load_declared(
        read_star(spark, args.star_dir),
        create_database(spark, args.database, args.out_dir),
    ).show()


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Copy the star schema in STAR_DIR to OUT_DIR without duplicate dimension rows, orphan keys or duplicate lines."""
    require_distinct_paths(spark, args.star_dir, args.out_dir)
    repair_star(read_star(spark, args.star_dir), args.out_dir)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Replace the five star schema tables in the relational database at JDBC_URL."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    publish_to_database(
        read_star(spark, args.star_dir),
        Connection(args.jdbc_url, properties, args.connections),
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run the named query over DATA_DIR; see the list command."""
    query = discover_queries().get(args.name)
    if not query:
        raise SystemExit(f"there is no query {args.name}; see the list command")
    if args.out_dir and "out_dir" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{args.name} takes no --out-dir; use --save to keep its result"
        )
    options = {"out_dir": args.out_dir} if args.out_dir else {}
    _save_or_show(query(spark, args.data_dir, **options), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement over fact_orders and the dim_ tables in STAR_DIR."""
    read_star(spark, args.star_dir).create_views()
    _save_or_show(spark.sql(args.statement), args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that processes files arriving in SOURCE and maintains its tables in OUT_DIR."""
    if args.job == "ingest":
        job = loads.IngestStream(
            spark,
            args.out_dir,
            args.source,
            args.source_label,
            ValidationRules(min_rows=args.min_rows),
        )
    elif args.job in _RAW_STREAMS:
        job = _RAW_STREAMS[args.job](spark, args.out_dir)
    elif not args.star_dir:
        raise SystemExit(f"the {args.job} stream needs --star-dir")
    elif args.job == "monthly-trend":
        job = monitors.MonthlyTrendStream(
            spark, args.out_dir, read_star(spark, args.star_dir)[DATE.table]
        )
    else:
        job = monitors.CategoryTotalsStream(
            spark, args.out_dir, read_star(spark, args.star_dir)
        )

    source = job.source() if args.job == "ingest" else stream_folder(spark, args.source)
    job.start(source, args.every).awaitTermination()


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstar", description="Retail sales analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, metavar=argument.upper())
        return subparser

    ingest_parser = add_command("ingest", _ingest, "inbox", "data_dir")
    archive_parser = add_command("archive", _archive, "inbox", "archive_dir")
    add_command("restore", _restore, "archive_dir", "out_dir")
    compact_parser = add_command("compact", _compact, "data_dir")
    refresh_parser = add_command("refresh", _refresh, "raw_dir", "star_dir")
    reports_parser = add_command("reports", _reports, "star_dir", "out_dir")
    run_all_parser = add_command("run-all", _run_all, "inbox", "data_dir")
    add_command("load-increment", _load_increment, "star_dir", "raw_dir", "out_dir")
    declared_parser = add_command(
        "load-declared", _load_declared, "star_dir", "out_dir"
    )
    add_command("repair", _repair, "star_dir", "out_dir")
    publish_parser = add_command("publish", _publish, "star_dir", "jdbc_url")
    query_parser = add_command("query", _query, "name", "data_dir")
    sql_parser = add_command("sql", _sql, "star_dir", "statement")
    stream_parser = add_command("stream", _stream, "source", "out_dir")

    for source_label_parser in (
        ingest_parser,
        archive_parser,
        run_all_parser,
        stream_parser,
    ):
        source_label_parser.add_argument(
            "--source-label",
            default=DEFAULT_SOURCE,
            help="audit tag of the stored rows",
        )
    for min_rows_parser in (ingest_parser, run_all_parser, stream_parser):
        min_rows_parser.add_argument(
            "--min-rows",
            type=int,
            default=DEFAULT_RULES.min_rows,
            help="smallest accepted export",
        )
    for database_parser, default in (
        (refresh_parser, "sales"),
        (run_all_parser, "sales"),
        (declared_parser, "sales_declared"),
    ):
        database_parser.add_argument(
            "--database",
            default=default,
            help=f"catalog database of the tables (default {default})",
        )
    for output_parser in (query_parser, sql_parser):
        output_parser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet folder",
        )
        output_parser.add_argument(
            "--rows", type=int, default=20, help="rows to show otherwise"
        )
    query_parser.add_argument(
        "--out-dir",
        help="where a query that writes tables keeps them, instead of scratch space",
    )

    compact_parser.add_argument(
        "--target-mb", type=int, default=128, help="size of the merged files"
    )

    input_options = refresh_parser.add_mutually_exclusive_group()
    input_options.add_argument(
        "--csv", action="store_true", help="RAW_DIR is CSV with one common header"
    )
    input_options.add_argument(
        "--multi-line",
        action="store_true",
        help="like --csv, with line breaks inside quotes",
    )
    input_options.add_argument(
        "--repair-dates",
        action="store_true",
        help="correct month-first dates before cleaning",
    )
    refresh_parser.add_argument(
        "--one-row-per-line",
        action="store_true",
        help="match locations on all five attributes",
    )
    refresh_parser.add_argument(
        "--resume", action="store_true", help="keep what an interrupted run finished"
    )

    for date_flag in ("--first-date", "--last-date"):
        reports_parser.add_argument(
            date_flag, type=date.fromisoformat, metavar="YYYY-MM-DD"
        )
    for filter_flag in ("--category", "--region", "--segment"):
        reports_parser.add_argument(
            filter_flag, action="append", help="may be repeated"
        )

    publish_parser.add_argument(
        "--properties",
        type=Path,
        help="JSON file of JDBC options, such as user and password",
    )
    publish_parser.add_argument(
        "--connections", type=int, default=8, help="parallel connections per table"
    )

    stream_parser.add_argument(
        "--job", required=True, choices=["ingest", *_RAW_STREAMS, *_STAR_STREAMS]
    )
    stream_parser.add_argument(
        "--star-dir", help=f"the stored star, for {' and '.join(_STAR_STREAMS)}"
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute'; else stop when done",
    )
    return parser
