"""The command line: one subcommand for each job, for a scheduler to call.

A failed job ends with a non-zero exit status. The Spark master and its settings come from
``spark-submit`` or ``spark-defaults.conf`` as usual.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerload.errors import LoadError
from ledgerload.feeds import DEALS, DETAIL_FEEDS, PRODUCTS, Dialect, Feed
from ledgerload.plans import (
    detail_layer,
    load,
    mart_layer,
    month_end,
    rd_layer,
    report_transfer,
)
from ledgerload.plans.daily import in_standard_layout, run_daily_jobs
from ledgerload.plans.replay import replay_rejects
from ledgerload.report.period_files import export_by_period
from ledgerload.runlog.store import RunLog
from ledgerload.scratch import scratch_scope
from ledgerload.streaming.files import append_new_files, route_folder
from ledgerload.streaming.runner import StreamOptions
from ledgerload.tables.base import Warehouse
from ledgerload.tables.catalog import CatalogWarehouse
from ledgerload.tables.compaction import TARGET_FILE_BYTES, compact
from ledgerload.tables.jdbc import Database

logger = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "analytics",
    "inbox",
    "marts",
    "operators",
    "quality",
    "report",
    "runlog",
    "sinks",
)


def discover_queries(module_names: Iterable[str]) -> dict[str, Query]:
    """The public functions that some modules define, by name."""
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def raw_layer_queries() -> dict[str, Query]:
    """Every check, mart and report that takes a session and the folder of a raw layer."""
    return discover_queries(
        f"ledgerload.{package}.queries" for package in _QUERY_PACKAGES
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerload").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerload {args.command}").getOrCreate()
    try:
        with scratch_scope():
            result = args.run(spark, args)
    except LoadError as error:
        logger.error("%s failed: %s", args.command, error, exc_info=error.__cause__)
        return 1
    logger.info("%s finished%s", args.command, "" if result is None else f": {result}")
    return 0


def _load_detail(spark: SparkSession, args: argparse.Namespace) -> object:
    """Refresh the six detail tables from a folder, in one logged run."""
    load_layer = detail_layer.load_detail_layer
    if args.resume is not None:
        load_layer = partial(detail_layer.resume_detail_layer, args.resume)
    warehouse = _create_warehouse(spark, args)
    feeds = _resolve_feeds(args, *DETAIL_FEEDS)
    return load_layer(args.folder, warehouse, feeds, guess_dates=args.guess_dates)


def _load_rd(spark: SparkSession, args: argparse.Namespace) -> object:
    """Append the deals and replace the products from a folder."""
    feeds = _resolve_feeds(args, DEALS, PRODUCTS)
    return rd_layer.load_rd_layer(args.folder, _create_warehouse(spark, args), *feeds)


def _load_table(spark: SparkSession, args: argparse.Namespace) -> object:
    """Refresh or append to any table, with the columns that the files and the table have."""
    table = _create_warehouse(spark, args).table(args.table)
    feed = Feed(args.table, Dialect(args.separator, args.encoding))
    run = load.append_files if args.append else load.refresh_table
    return run(
        args.path,
        feed,
        table,
        coerce_dates=args.coerce_dates,
        guess_dates=args.guess_dates,
    )


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run both loads, the export and the import on a database in the standard layout."""
    rd_database = args.rd_database and _create_database(spark, args.rd_database)
    run_daily_jobs(
        args.folder,
        args.export_folder,
        _create_database(spark, args.database),
        rd_database,
    )


def _replay_rejected_deals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the rejected deals whose dates and amounts can be mended."""
    replay_rejects(_create_catalog_warehouse(spark, args).table(rd_layer.DEAL_TABLE))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a table's small files."""
    compact(_create_catalog_warehouse(spark, args).table(args.table), args.file_bytes)


def _append_new_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the deal files of a folder that have not been loaded before."""
    table = _create_warehouse(spark, args).table(args.table)
    options = StreamOptions(args.checkpoint, args.interval)
    append_new_files(args.folder, table, options).awaitTermination()


def _route_inbox(spark: SparkSession, args: argparse.Namespace) -> None:
    """Route each new file ID.FEED.csv of a folder to its feed's landing table or to quarantine."""
    options = StreamOptions(args.checkpoint, args.interval)
    route_folder(
        args.folder, _create_warehouse(spark, args), options
    ).awaitTermination()


def _export_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export Form 101 to a folder, in a logged run."""
    warehouse = _create_warehouse(spark, args)
    table = warehouse.table(args.table)
    log = RunLog(warehouse)
    report_transfer.export_report(table, args.folder, log, file_name=args.file_name)


def _export_periods(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export Form 101 as one sorted file for each period, with a manifest."""
    export_by_period(
        _create_warehouse(spark, args).table(args.table).read(), args.folder
    )


def _import_report(spark: SparkSession, args: argparse.Namespace) -> object:
    """Replace the copy of Form 101 from files, in a logged run."""
    warehouse = _create_warehouse(spark, args)
    return report_transfer.import_report(
        args.path, warehouse.table(args.table), RunLog(warehouse)
    )


def _build_marts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the turnover, balance, account history and deal marts from the loaded tables."""
    mart_layer.build_marts(_create_catalog_warehouse(spark, args), since=args.since)


def _close_month(spark: SparkSession, args: argparse.Namespace) -> object:
    """Load the detail layer, build Form 101, export it and import it again."""
    warehouse = _create_catalog_warehouse(spark, args)
    return month_end.close_month(
        args.folder, args.export_folder, warehouse, close_id=args.resume
    )


def _show_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the latest loads, exports and imports."""
    log = RunLog(_create_warehouse(spark, args))
    for runs in (log.etl_log(), log.export_import_log()):
        runs.orderBy("start_time", ascending=False).show(args.runs, truncate=False)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the result of a check, mart or report on a raw layer to a new Parquet folder."""
    raw_layer_queries()[args.name](spark, args.raw_layer).write.parquet(args.output)


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if args.warehouse:
        return _create_catalog_warehouse(spark, args)
    database = _create_database(spark, args.database)
    return in_standard_layout(database) if args.standard_layout else database


def _create_database(spark: SparkSession, settings: Path) -> Database:
    return Database(spark, **json.loads(settings.read_text(encoding="utf-8")))


def _create_catalog_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> CatalogWarehouse:
    if not args.warehouse:
        raise LoadError(
            f"{args.command} works on the files of tables, so it needs --warehouse"
        )
    return CatalogWarehouse(spark, args.warehouse, args.prefix)


def _resolve_feeds(args: argparse.Namespace, *feeds: Feed) -> list[Feed]:
    return [
        Feed(feed.name, feed.dialect) if args.undeclared else feed for feed in feeds
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerload", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for positional in positionals:
            sub.add_argument(positional)
        return sub

    def job(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        sub = command(run, *positionals)
        target = sub.add_mutually_exclusive_group(required=True)
        target.add_argument(
            "--warehouse", help="the folder that holds the catalog tables"
        )
        target.add_argument(
            "--database", type=Path, help="a JSON file with a JDBC url and options"
        )
        sub.add_argument(
            "--prefix", default="", help="goes before every catalog namespace"
        )
        sub.add_argument(
            "--standard-layout",
            action="store_true",
            help='use names like "DS"."FT_POSTING_F"',
        )
        return sub

    detail = job(_load_detail, "folder")
    rd = job(_load_rd, "folder")
    close = job(_close_month, "folder", "export_folder")
    for sub in (detail, rd):
        sub.add_argument(
            "--undeclared",
            action="store_true",
            help="take the columns from files and targets",
        )
    for sub in (detail, close):
        sub.add_argument(
            "--resume", type=int, metavar="ID", help="continue a run that stopped"
        )

    table = job(_load_table, "path", "table")
    table.add_argument("--separator", default=",")
    table.add_argument("--encoding", default="utf-8")
    table.add_argument(
        "--append", action="store_true", help="keep stored rows; create the table"
    )
    table.add_argument(
        "--coerce-dates", action="store_true", help="detect forms; bad is null"
    )
    for sub in (detail, table):
        sub.add_argument(
            "--guess-dates", action="store_true", help="also read other date forms"
        )

    daily = command(_daily, "folder", "export_folder")
    daily.add_argument(
        "--database", type=Path, required=True, help="a JSON file with a JDBC url"
    )
    daily.add_argument(
        "--rd-database", type=Path, help="another one, if rd lies elsewhere"
    )
    job(_replay_rejected_deals)
    job(_compact, "table").add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES
    )

    for stream in (
        job(_append_new_files, "folder", "table", "checkpoint"),
        job(_route_inbox, "folder", "checkpoint"),
    ):
        stream.add_argument(
            "--interval", help="keep watching this often, such as '1 minute'"
        )
    job(_build_marts).add_argument(
        "--since", type=date.fromisoformat, help="leave earlier days"
    )

    export = job(_export_report, "folder")
    export.add_argument(
        "--file-name", help="write this one file instead of one for each task"
    )
    for sub in (export, job(_export_periods, "folder")):
        sub.add_argument("--table", default=report_transfer.FORM_TABLE)
    job(_import_report, "path").add_argument(
        "--table", default=report_transfer.FORM_COPY_TABLE
    )
    job(_show_log).add_argument("--runs", type=int, default=20)

    query = command(_query)
    queries = raw_layer_queries()
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in queries.items()
    )
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the names below"
    )
    query.add_argument("raw_layer")
    query.add_argument("output")
    return parser
