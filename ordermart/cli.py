"""Load a sales-order warehouse from ERP exports, keep it up to date, and run reports."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from ordermart.errors import DataRejected, TargetBusy
from ordermart.functions.text import MISSING_TOKENS, MissingTokens
from ordermart.model.star import build_calendar_for_fact
from ordermart.plans import backfill, incremental, ingest, publication, staged_load
from ordermart.plans.refresh import GATE_MODES, DailyRefresh, RefreshFailed, step_report
from ordermart.schema import EXPORT_COLUMNS, FEED_SCHEMA, STAR_SCHEMAS
from ordermart.session import create_session
from ordermart.sources.csv_files import read_export, require_non_empty
from ordermart.sources.database import Database
from ordermart.sources.lock import exclusive_run
from ordermart.sources.scratch import materialize
from ordermart.sources.tables import Tables
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming import loads, monitors
from ordermart.streaming.runner import read_feed_stream

QUERY_PACKAGES = (
    "plans model quality reports supply matching predictions streaming".split()
)

# Optional arguments accepted by some queries.
QUERY_OPTIONS = {
    "output": {
        "metavar": "FOLDER",
        "help": "where the query keeps the tables that it stores",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the first day that a model may not learn from",
    },
    "day": {"type": date.fromisoformat, "help": "the day of the stock count"},
    "z": {"type": float, "help": "the standard deviations that a safety stock covers"},
    "seed": {"type": int, "help": "the seed of a sample"},
    "strict": {"action": "store_true", "help": "stop on a failed check"},
}

FEED_STREAMS = {
    "change-log": loads.log_changes,
    "quality": monitors.monitor_quality,
    "overdue": monitors.alert_overdue_orders,
    "shipments": monitors.count_plant_shipments,
}

# Credentials come from the environment, which keeps them out of process listings.
CREDENTIAL_VARIABLES = {
    "user": "ORDERMART_DB_USER",
    "password": "ORDERMART_DB_PASSWORD",
}


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries by name. Each takes a Spark session and a data directory."""
    modules = (
        import_module(f"ordermart.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the warehouse from a full CSV export."""
    job = DailyRefresh(
        spark,
        args.export,
        args.target,
        gate=args.gate,
        bounds=dict(args.expect),
        namespace=args.namespace,
        missing=_get_missing_tokens(args),
        read_options=_get_read_options(args),
        retry_delay_seconds=args.retry_delay,
    )
    try:
        job.run().read("load_counts").show()
    except RefreshFailed as failure:
        step_report(Warehouse(spark, args.target), failure).show()
        raise


def ingest_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a directory of CSV exports with differing headers into one staging table."""
    ingest.ingest_report(
        ingest.ingest_files(spark, args.landing, args.target, args.strict)
    ).show()


def stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a star schema from a CSV export and stage its five tables as CSV."""
    raw_df = require_non_empty(
        materialize(read_export(spark, args.export, **_get_read_options(args)))
    )
    staged_load.stage_star(
        staged_load.build_star(raw_df, _get_missing_tokens(args)), args.staging
    )


def load_staged(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the warehouse from staged CSV tables."""
    warehouse = staged_load.load_staged(
        spark, args.staging, args.target, args.namespace, _get_missing_tokens(args)
    )
    warehouse.read(staged_load.LOAD_AUDIT_TABLE).show()


def load_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge pending exports from the change feed into the warehouse."""
    feed = spark.read.schema(FEED_SCHEMA).parquet(args.feed)
    incremental.load_backlog(feed, args.target, args.runs, args.namespace)


def backfill_months(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload only the months that a CSV export covers."""
    raw_df = materialize(read_export(spark, args.export, **_get_read_options(args)))
    missing_tokens = _get_missing_tokens(args) or None
    months = backfill.replace_export_months(
        raw_df, args.target, args.namespace, missing_tokens
    )
    months.filter("action != 'kept'").show()


def publish_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Truncate and reload a database's star schema and date dimension, then verify row counts."""
    credentials = {
        key: os.environ[v] for key, v in CREDENTIAL_VARIABLES.items() if v in os.environ
    }
    properties = {**credentials, "cascadeTruncate": str(args.cascade).lower()}
    database = Database(
        args.url, args.schema, args.batch_size, args.connections, properties
    )
    tables = Tables(spark, args.data)
    tables_to_publish = {
        "dim_date": build_calendar_for_fact(tables.fact),
        **tables.star(),
    }
    publication.publish(tables_to_publish, database, dict(args.expect)).show()


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates tables from a landing directory or the change feed."""
    if args.job == "files":
        loads.ingest_files(spark, args.source, args.target, args.every)
    elif args.job == "upsert":
        loads.upsert_star(
            read_feed_stream(spark, args.source),
            args.target,
            args.every,
            args.namespace,
        )
    elif args.job == "region-kpis":
        tables = Tables(spark, args.warehouse or args.target)
        feed = read_feed_stream(spark, args.source)
        monitors.track_region_kpis(
            feed, tables.fact, tables.customers, args.target, args.every
        )
    else:
        FEED_STREAMS[args.job](
            read_feed_stream(spark, args.source), args.target, args.every
        )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the data appended to a target and list the superseded directories."""
    with exclusive_run(spark, args.target):
        warehouse = Warehouse(spark, args.target, args.namespace)
        warehouse.compact()
        warehouse.publish()
        print(*warehouse.superseded_folders(), sep="\n")


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a data directory or a published warehouse."""
    result = get_available_queries()[args.name](
        spark, args.data, **_get_query_options(args)
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _get_query_options(args: argparse.Namespace) -> dict:
    options = {
        name: value for name, value in vars(args).items() if name in QUERY_OPTIONS
    }
    query_params = inspect.signature(get_available_queries()[args.name]).parameters
    if unsupported := options.keys() - query_params.keys():
        raise SystemExit(f"{args.name} takes no --{min(unsupported)}")
    return options


def _get_read_options(args: argparse.Namespace) -> dict:
    return {
        "date_format": args.date_format,
        **({"multiLine": False} if args.single_line else {}),
    }


def _get_missing_tokens(args: argparse.Namespace) -> MissingTokens:
    """Return missing-value tokens for the columns overridden by ``--missing`` or ``--spare``."""
    overrides = {
        column: list(MISSING_TOKENS) for column, _ in (*args.missing, *args.spare)
    }
    for column, token in args.missing:
        overrides[column].append(token)
    return {
        c: [t for t in tokens if (c, t) not in args.spare]
        for c, tokens in overrides.items()
    }


def _column_token(text: str) -> tuple[str, str]:
    column, separator, token = text.partition("=")
    if column not in EXPORT_COLUMNS or not separator:
        raise argparse.ArgumentTypeError(
            "expected COLUMN=TOKEN with a column of the export"
        )
    return column, token


def _expected_rows(text: str) -> tuple[str, tuple[int, int]]:
    table, _, bounds = text.partition("=")
    min_rows, _, max_rows = bounds.partition(":")
    if table not in STAR_SCHEMAS or not (min_rows.isdigit() and max_rows.isdigit()):
        raise argparse.ArgumentTypeError(
            f"expected TABLE=MIN:MAX with one of {list(STAR_SCHEMAS)}"
        )
    return table, (int(min_rows), int(max_rows))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if handler in (
            refresh,
            load_staged,
            load_changes,
            backfill_months,
            stream,
            compact,
        ):
            subparser.add_argument(
                "--namespace", help="from now on, let SQL find the warehouse here"
            )
        if handler in (refresh, stage, load_staged, backfill_months):
            token_kwargs = {
                "type": _column_token,
                "action": "append",
                "metavar": "COLUMN=TOKEN",
            }
            subparser.add_argument(
                "--missing", default=[], help="also means no value", **token_kwargs
            )
            subparser.add_argument(
                "--spare", default=[], help="a real value, as region=NA", **token_kwargs
            )
        if handler in (refresh, publish_database):
            expect_kwargs = {
                "type": _expected_rows,
                "action": "append",
                "metavar": "TABLE=MIN:MAX",
            }
            subparser.add_argument(
                "--expect",
                default=[],
                help="the rows a table must have",
                **expect_kwargs,
            )
        if "export" in path_args:
            subparser.add_argument(
                "--date-format", help="how dates are written, such as dd.MM.yyyy"
            )
            subparser.add_argument(
                "--single-line",
                action="store_true",
                help="no value spans lines, which saves a pass over large files",
            )
        return subparser

    subparser = add_command("refresh", refresh, "export", "target")
    subparser.add_argument("--gate", choices=GATE_MODES, default="strict")
    subparser.add_argument("--retry-delay", type=float, default=300, metavar="SECONDS")

    subparser = add_command("ingest", ingest_files, "landing", "target")
    subparser.add_argument(
        "--strict", action="store_true", help="stop if any file is refused"
    )

    add_command("stage", stage, "export", "staging")
    add_command("load-staged", load_staged, "staging", "target")
    add_command("backfill", backfill_months, "export", "target")

    subparser = add_command("load-changes", load_changes, "feed", "target")
    subparser.add_argument(
        "--runs", type=int, default=1, help="steps in which to load a backlog"
    )

    subparser = add_command("publish-database", publish_database, "data", "url")
    subparser.add_argument("--schema", default=Database.schema)
    subparser.add_argument("--batch-size", type=int, default=Database.batch_size)
    subparser.add_argument("--connections", type=int, default=Database.connections)
    subparser.add_argument(
        "--cascade", action="store_true", help="empty tables despite foreign keys"
    )

    subparser = add_command("stream", stream)
    subparser.add_argument(
        "job", choices=["files", "upsert", "region-kpis", *FEED_STREAMS]
    )
    subparser.add_argument("source")
    subparser.add_argument("target")
    subparser.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )
    subparser.add_argument(
        "--warehouse", help="where region-kpis finds customers and prices"
    )

    add_command("compact", compact, "target")

    queries = get_available_queries()
    subparser = add_command("query", query)
    subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{n}: {q.__doc__.splitlines()[0]}" for n, q in queries.items()
    )
    subparser.add_argument("name", choices=queries, metavar="name")
    subparser.add_argument("data")
    subparser.add_argument(
        "--save", metavar="FOLDER", help="write the result there as Parquet"
    )
    subparser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
    for name, option_kwargs in QUERY_OPTIONS.items():
        subparser.add_argument(f"--{name}", default=argparse.SUPPRESS, **option_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 1 on a validation, refresh or concurrency error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordermart").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or create_session(), args)
    except (DataRejected, RefreshFailed, TargetBusy) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
