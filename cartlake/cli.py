"""Command-line interface for the full pipeline, individual stages, releases, incremental loads, streams and jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartlake.jobs import discover_jobs
from cartlake.operators.cleaning import standardize
from cartlake.plans import bronze, gold, incremental, silver, views
from cartlake.plans.late_rows import add_late_rows
from cartlake.plans.refresh import RefreshError, refresh
from cartlake.plans.releases import release_load
from cartlake.plans.settings import LoadSettings
from cartlake.quality import gate
from cartlake.scratch import scratch_scope
from cartlake.session import build_session
from cartlake.sources import files
from cartlake.sources.compaction import TARGET_BYTES, CompactableTable
from cartlake.sources.holiday_feed import read_saved_response
from cartlake.sources.lake import Lake
from cartlake.sources.releases import Releases, open_lake
from cartlake.streaming import complaints, layers, order_state, totals
from cartlake.streaming.plumbing import AVAILABLE_NOW_TRIGGER, read_raw_stream

log = logging.getLogger("cartlake")

Arguments = argparse.Namespace

STREAMS = (
    "items",
    "payments",
    "order-state",
    "monthly-revenue",
    "hourly-orders",
    "complaints",
)


class UsageError(Exception):
    """Raised when the current session doesn't support the requested operation."""


def _read_holiday_responses(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return args.holidays and read_saved_response(
        spark, args.holidays, args.year, args.run_time, args.holidays_url
    )


def _resolve_load_settings(args: Arguments) -> LoadSettings:
    return replace(
        args.settings, table_names={**args.settings.table_names, **dict(args.table)}
    )


def _cmd_refresh(spark: SparkSession, args: Arguments) -> None:
    """Run the full pipeline: Bronze, Silver, the quality gate and Gold."""
    refresh(
        spark,
        args.input,
        _read_holiday_responses(spark, args),
        args.lake,
        args.run_time,
        _resolve_load_settings(args),
    )


def _cmd_release(spark: SparkSession, args: Arguments) -> None:
    """Stage a full load and publish it as the lake's next release if it passes the quality gate."""
    releases = Releases(spark, args.lake)
    responses_df = _read_holiday_responses(spark, args)
    log.info(
        "Published release %d",
        release_load(
            releases,
            args.input,
            responses_df,
            args.run_time,
            _resolve_load_settings(args),
        ),
    )


def _cmd_history(spark: SparkSession, args: Arguments) -> None:
    """List the tables in each release with their row counts and schema changes."""
    _write_or_show(
        Releases(spark, args.lake)
        .history()
        .orderBy("release_no", "layer", "table_name"),
        args,
    )


def _cmd_rollback(spark: SparkSession, args: Arguments) -> None:
    """Roll back by republishing an earlier release."""
    log.info("Published release %d", Releases(spark, args.lake).roll_back(args.release))


def _cmd_bronze(spark: SparkSession, args: Arguments) -> None:
    """Ingest the CSV tables and the holiday feed into Bronze."""
    lake = Lake(spark, args.lake)
    responses_df = _read_holiday_responses(spark, args)
    writes = bronze.ingest_inputs(
        lake, args.input, responses_df, args.run_time, _resolve_load_settings(args)
    )
    if responses_df is not None:
        bronze.require_feed(writes)


def _cmd_silver(spark: SparkSession, args: Arguments) -> None:
    """Clean the latest Bronze snapshots and overwrite Silver."""
    silver.promote(Lake(spark, args.lake), args.settings)


def _cmd_gate(spark: SparkSession, args: Arguments) -> None:
    """Run the data quality checks on Silver and exit with status 1 on the first failure."""
    gate.enforce(Lake(spark, args.lake), args.settings.rules)
    log.info("Silver passed all checks")


def _cmd_gold(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the Gold star schema if Silver passes the quality gate."""
    _cmd_gate(spark, args)
    gold.promote_silver_to_gold(Lake(spark, args.lake))


def _cmd_views(spark: SparkSession, args: Arguments) -> None:
    """Publish the dashboard view definitions to the lake and, optionally, to a catalog database."""
    uses_builtin_catalog = (
        spark.conf.get("spark.sql.catalog.spark_catalog", "builtin") == "builtin"
    )
    if (
        args.database
        and uses_builtin_catalog
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        raise UsageError(
            "--database needs a catalog that outlasts this command, and the session's is in memory"
        )
    log.info(
        "Published %s",
        ", ".join(views.publish_views(Lake(spark, args.lake), args.database)),
    )


def _cmd_sql(spark: SparkSession, args: Arguments) -> None:
    """Run a Spark SQL query against the lake's published views, or the default views if none are published."""
    lake = open_lake(spark, args.lake, args.release)
    views.create_views(
        lake,
        views.read_view_definitions(Lake(spark, args.lake))
        or views.view_definitions(lake),
    )
    _write_or_show(spark.sql(args.query), args)


def _read_with_lineage(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(files.literal(path))
    return bronze.with_lineage(
        df, path.rstrip("/").rpartition("/")[2], datetime.now(timezone.utc)
    )


def _cmd_update(spark: SparkSession, args: Arguments) -> None:
    """Upsert a batch of order updates into Silver and Gold, subject to the quality gate."""
    updates_df = standardize(
        _read_with_lineage(spark, args.updates), args.settings.times_of("orders")
    )
    log.info(
        "Rewrote the months %s",
        incremental.apply_updates(
            Lake(spark, args.lake), updates_df, args.settings.rules
        ),
    )


def _cmd_append(spark: SparkSession, args: Arguments) -> None:
    """Add late-arriving order_items, payments and reviews (Parquet in INPUT) to Silver and Gold, subject to the quality gate."""
    tables = [
        entry
        for entry in files.list_entries(spark, args.input)
        if entry.name in gold.ROLLUPS
    ]
    if not tables:
        raise FileNotFoundError(f"{args.input} holds none of {', '.join(gold.ROLLUPS)}")
    add_late_rows(
        Lake(spark, args.lake),
        {table.name: _read_with_lineage(spark, table.path) for table in tables},
        args.settings,
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files of a partitioned Parquet table."""
    CompactableTable(spark, args.table, args.by).compact(args.megabytes * 2**20)


def _cmd_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming query over the Parquet files arriving in INPUT/<table>."""
    lake = Lake(spark, args.lake)
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW_TRIGGER

    def read_stream(table: str) -> DataFrame:
        return read_raw_stream(spark, f"{args.input}/{table}", table)

    query_factories = {
        "items": lambda: layers.ingest_to_bronze(
            lake, "order_items", read_stream("order_items"), trigger
        ),
        "payments": lambda: layers.clean_payments(
            lake, read_stream("payments"), trigger
        ),
        "order-state": lambda: order_state.track_order_states(
            lake, read_stream("order_updates"), trigger
        ),
        "monthly-revenue": lambda: totals.track_monthly_revenue(
            lake, read_stream("payments"), trigger=trigger
        ),
        "hourly-orders": lambda: totals.track_hourly_orders(
            lake, read_stream("orders"), trigger=trigger
        ),
        "complaints": lambda: complaints.start_complaints_stream(
            lake, read_stream("orders"), read_stream("reviews"), trigger
        ),
    }
    query_factories[args.stream]().awaitTermination()


def _cmd_run(spark: SparkSession, args: Arguments) -> None:
    """Run a job by name against a lake or a raw Parquet export."""
    options = {"lake_root": args.lake} if args.lake else {}
    _write_or_show(discover_jobs()[args.job](spark, args.data, **options), args)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _parse_table_mapping(text: str) -> tuple[str, str]:
    stem, _, table = text.partition("=")
    if not (stem and table):
        raise argparse.ArgumentTypeError(f"expected FILE=TABLE, not {text}")
    return stem, table


def _read_settings_file(path: str) -> LoadSettings:
    try:
        return LoadSettings.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument("--lake", required=True, help="root folder of the lake")

    load_parser = argparse.ArgumentParser(add_help=False, parents=[lake_parser])
    load_parser.add_argument(
        "--settings",
        type=_read_settings_file,
        default=LoadSettings(),
        help="JSON file of schemas, time forms and rules",
    )

    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument("--input", required=True, help="folder of CSV tables")
    input_parser.add_argument(
        "--holidays", help="JSON file with one year's answer of the holiday feed"
    )
    input_parser.add_argument("--year", type=int, help="the year of that answer")
    input_parser.add_argument(
        "--holidays-url", help="where the answer came from, for lineage"
    )
    input_parser.add_argument(
        "--run-time", type=datetime.fromisoformat, default=datetime.now(timezone.utc)
    )
    input_parser.add_argument(
        "--table",
        type=_parse_table_mapping,
        action="append",
        default=[],
        metavar="FILE=TABLE",
        help="load FILE.csv as TABLE",
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; without it, rows are shown",
    )
    output_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show"
    )

    version_parser = argparse.ArgumentParser(add_help=False)
    version_parser.add_argument(
        "--release",
        type=int,
        help="which release of a versioned lake; by default the newest",
    )

    parser = argparse.ArgumentParser(prog="cartlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser

    add_command("refresh", _cmd_refresh, load_parser, input_parser)
    add_command("bronze", _cmd_bronze, load_parser, input_parser)
    add_command("silver", _cmd_silver, load_parser)
    add_command("gate", _cmd_gate, load_parser)
    add_command("gold", _cmd_gold, load_parser)
    add_command("views", _cmd_views, lake_parser).add_argument(
        "--database", help="database of a lasting catalog"
    )
    add_command(
        "sql", _cmd_sql, lake_parser, version_parser, output_parser
    ).add_argument("query")
    add_command("release", _cmd_release, load_parser, input_parser)
    add_command("history", _cmd_history, lake_parser, output_parser)
    add_command("rollback", _cmd_rollback, lake_parser).add_argument(
        "release", type=int
    )
    add_command("update", _cmd_update, load_parser).add_argument(
        "--updates", required=True, help="Parquet table of changed orders"
    )
    add_command("append", _cmd_append, load_parser).add_argument(
        "--input", required=True
    )
    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("table", help="folder of the table")
    compact_parser.add_argument(
        "--by", default=incremental.MONTH, help="the column that it is partitioned by"
    )
    compact_parser.add_argument(
        "--megabytes",
        type=int,
        default=TARGET_BYTES // 2**20,
        help="file size to aim for",
    )
    stream_parser = add_command("stream", _cmd_stream, lake_parser)
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument("--input", required=True)
    stream_parser.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute' instead of catching up once",
    )
    run_parser = add_command("run", _cmd_run, output_parser)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data",
        required=True,
        help="root of a lake, or folder of a raw Parquet export",
    )
    run_parser.add_argument(
        "--lake",
        help="where a job that stores tables puts them; without it, they are not kept",
    )
    subparsers.add_parser("jobs", help="List the jobs that 'run' knows.").set_defaults(
        action=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the process exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.action is None:
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if (
        args.action is _cmd_run
        and args.lake
        and "lake_root" not in inspect.signature(discover_jobs()[args.job]).parameters
    ):
        parser.error(f"{args.job} stores no table, so it takes no --lake")
    if getattr(args, "holidays", None) and args.year is None:
        parser.error("--holidays needs --year")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            args.action(spark, args)
    except (
        RefreshError,
        gate.GateError,
        bronze.UnusableFeedError,
        FileNotFoundError,
        UsageError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0
