"""Run the retail warehouse's jobs and reports. Paths may be any URI that Spark can access."""

import argparse
import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators.landing import batch_status
from shelfledger.operators.profiling import key_types
from shelfledger.operators.views import fact_with_geography, fact_with_month
from shelfledger.plans import refresh
from shelfledger.plans.evolving_feeds import publish_feeds
from shelfledger.plans.loads import load_sales
from shelfledger.plans.product_dimension import ProductDimensionTable
from shelfledger.plans.recounts import StockCountTable
from shelfledger.plans.sales_history import TARGET_FILE_BYTES, SalesHistory
from shelfledger.plans.status import table_status, week_status
from shelfledger.plans.stored_fact import WeeklyFactTable
from shelfledger.queries import get_all_reports
from shelfledger.schemas import FEEDS, JOIN_KEY_PAIRS
from shelfledger.session import create_spark_session
from shelfledger.sources.catalog import Warehouse
from shelfledger.sources.commits import CommitLog
from shelfledger.sources.csv_files import load_tables
from shelfledger.sources.filesystem import join
from shelfledger.sources.landing_area import LandingArea
from shelfledger.sources.tables import RetailTables
from shelfledger.streaming.batch_ready import BatchReadyStream
from shelfledger.streaming.current_stock import CurrentStockStream
from shelfledger.streaming.job import await_queries
from shelfledger.streaming.rolling_revenue import RollingRevenueStream
from shelfledger.streaming.sales_lines import SalesLineStream
from shelfledger.streaming.stockout_alerts import StockoutAlertStream
from shelfledger.streaming.weekly_fact import WeeklyFactStream

# Lets a scheduler distinguish an incomplete batch from a failed job.
EXIT_INCOMPLETE_BATCH = 3

STREAMS = {
    "weekly-fact": WeeklyFactStream,
    "sales-lines": SalesLineStream,
    "current-stock": CurrentStockStream,
    "stockout-alerts": StockoutAlertStream,
    "rolling-revenue": RollingRevenueStream,
    "batch-ready": BatchReadyStream,
}

_SHARED_OPTIONS = {
    "data": {"help": "folder of the source tables, each stored as <name>.parquet"},
    "landing": {"help": "landing folder, which holds data/<table>_<yyyy-MM-dd>.csv"},
    "output": {"help": "folder of the tables that the job writes"},
    "database": {"help": "database in which the published tables are registered"},
    "run-date": {
        "help": "date of the batch, as yyyy-MM-dd",
        "type": date.fromisoformat,
    },
}
_OPTION_TYPES = {int: int, str: str, date: date.fromisoformat, type(None): str}


def _stage_batch(spark: SparkSession, args: Namespace) -> None:
    """Write the five source tables to the landing folder as one day's CSV batch."""
    feeds = RetailTables(spark, args.data).feeds()
    landing = LandingArea(spark, args.landing)
    print(json.dumps(landing.stage(feeds, args.run_date, compress=not args.plain)))


def _check_batch(spark: SparkSession, args: Namespace) -> int:
    """Show which of a day's five files have landed."""
    landing = LandingArea(spark, args.landing)
    status = batch_status(landing.listing(args.run_date.isoformat()), args.run_date)
    status.show(truncate=False)
    if not status.first().batch_complete:
        return EXIT_INCOMPLETE_BATCH
    if args.key_types:
        tables = load_tables(spark, landing.manifest(args.run_date), infer_types=True)
        key_types(tables, JOIN_KEY_PAIRS).show(truncate=False)
    return 0


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Publish the fact and dimension tables from one day's batch, if all its files have landed."""
    landing = LandingArea(spark, args.landing)
    warehouse = _get_warehouse(spark, args)
    outcome = refresh.refresh_warehouse(
        landing,
        warehouse,
        args.run_date,
        infer_types=args.infer_types,
        by_week=args.by_week,
    )
    return _report_outcome(outcome)


def _refresh_latest(spark: SparkSession, args: Namespace) -> int:
    """Publish the latest complete batch, quarantining malformed records."""
    landing = LandingArea(spark, args.landing)
    return _report_outcome(
        refresh.refresh_from_latest_batch(landing, _get_warehouse(spark, args))
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the fact and dimension tables from the five CSV files listed in a manifest."""
    tables = load_tables(spark, args.manifest, args.infer_types)
    refresh.publish_batch(tables, _get_warehouse(spark, args), by_week=args.by_week)


def _show_status(spark: SparkSession, args: Namespace) -> None:
    """Show the size of the published tables and the latest weeks in the fact table."""
    warehouse = _open_published_warehouse(spark, args)
    table_status(warehouse).show()
    week_status(warehouse).orderBy("yr_wk_num", ascending=False).show()


def _load_sales(spark: SparkSession, args: Namespace) -> None:
    """Load all landed sales files into one typed table and a quarantine table."""
    load_sales(LandingArea(spark, args.landing), args.output)


def _publish_feeds(spark: SparkSession, args: Namespace) -> None:
    """Publish all landed batches as one typed table per feed, allowing for schema evolution."""
    publish_feeds(LandingArea(spark, args.landing), _get_warehouse(spark, args))


def _merge_fact(spark: SparkSession, args: Namespace) -> None:
    """Merge recent loads into the week-partitioned fact table, or build it from all loads."""
    tables = RetailTables(spark, args.data)
    fact_table = WeeklyFactTable(join(args.output, "fact_by_week"), tables.calendar)
    if args.since is None:
        fact_table.build(tables.sales, tables.inventory)
    else:
        fact_table.merge_loads(tables.sales, tables.inventory, args.since)


def _backfill_fact(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a range of weeks in the week-partitioned fact table."""
    tables = RetailTables(spark, args.data)
    fact_table = WeeklyFactTable(join(args.output, "fact_by_week"), tables.calendar)
    fact_table.backfill(tables.sales, tables.inventory, *args.weeks)


def _upsert_counts(spark: SparkSession, args: Namespace) -> None:
    """Upsert one day's load of stock counts, replacing earlier counts with recounts."""
    inventory = RetailTables(spark, args.data).inventory
    table = StockCountTable(spark, join(args.output, "latest_counts"))
    table.upsert(
        inventory.filter(inventory.load_dt == args.run_date), args.run_date.isoformat()
    )


def _upsert_products(spark: SparkSession, args: Namespace) -> None:
    """Merge the product snapshots into the stored product dimension."""
    tables = RetailTables(spark, args.data)
    product_table = ProductDimensionTable(spark, join(args.output, "all_products"))
    if not product_table.exists():
        product_table.create(tables.product)
    product_table.apply(tables.product_snapshots)


def _compact_sales(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files of the stored sales history."""
    SalesHistory(spark, join(args.output, "sales_history")).compact(
        args.file_bytes
    ).show()


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a warehouse or stored table that were replaced or never published."""
    for folder in CommitLog(spark, args.output).unused_folders():
        print(folder)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on the Parquet files that arrive in <inbox>/<table>."""
    if args.job == "weekly-fact":
        calendar = RetailTables(spark, args.data or args.inbox).calendar
        job = WeeklyFactStream(spark, args.output, calendar, args.interval)
    else:
        job = STREAMS[args.job](spark, args.output, args.interval)
    await_queries(job.watch(args.inbox))


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Answer SQL over the four published tables, fact_with_geography and fact_with_month."""
    warehouse = _open_published_warehouse(spark, args)
    fact = warehouse.table("fact")
    result = warehouse.sql(
        args.text,
        fact_with_geography=fact_with_geography(fact, warehouse.table("store")),
        fact_with_month=fact_with_month(fact, warehouse.table("calendar")),
    )
    _show_or_save(result, args)


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Run one of the predefined reports."""
    options = {
        option.name: getattr(args, option.name)
        for option in _get_report_options(args.report)
    }
    _show_or_save(args.report(spark, args.data, **options), args)


def _get_report_options(report: Callable) -> list[inspect.Parameter]:
    """Return the report parameters that can be set from the command line."""
    parameters = inspect.signature(report).parameters.values()
    return [
        parameter
        for parameter in parameters
        if type(parameter.default) in _OPTION_TYPES
    ]


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.output, args.database)


def _open_published_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open the warehouse and register its current table locations.

    The catalog may be new, or stale after an interrupted refresh.
    """
    warehouse = _get_warehouse(spark, args)
    warehouse.register(refresh.PUBLISHED_TABLES)
    return warehouse


def _report_outcome(outcome: refresh.RefreshOutcome) -> int:
    print(json.dumps(asdict(outcome), default=str))
    return 0 if outcome.published else EXIT_INCOMPLETE_BATCH


def _show_or_save(result: DataFrame, args: Namespace) -> None:
    if args.save_to is None:
        result.show(args.rows)
    else:
        result.write.parquet(args.save_to)


def _parse_manifest(text: str) -> dict[str, str]:
    manifest = json.loads(text)
    if not isinstance(manifest, dict) or sorted(manifest) != sorted(FEEDS):
        raise argparse.ArgumentTypeError(
            f"must map exactly {', '.join(FEEDS)} to locations"
        )
    return manifest


def _add_command(
    commands, name: str, job: Callable, *required: str, about=None
) -> ArgumentParser:
    about = about or job.__doc__
    command = commands.add_parser(name, help=about, description=about)
    command.set_defaults(run=job)
    command.add_argument(
        "--app-name", default=f"shelfledger {name}", help="Spark application name"
    )
    for option in required:
        command.add_argument(f"--{option}", required=True, **_SHARED_OPTIONS[option])
    return command


def _add_batch_commands(commands) -> None:
    stage = _add_command(commands, "stage", _stage_batch, "data", "landing", "run-date")
    stage.add_argument("--plain", action="store_true", help="do not gzip the parts")
    check = _add_command(commands, "check", _check_batch, "landing", "run-date")
    check.add_argument(
        "--key-types", action="store_true", help="also compare join key types"
    )

    target_args = ("output", "database")
    daily_refresh = _add_command(
        commands, "refresh", _refresh, "landing", *target_args, "run-date"
    )
    _add_command(commands, "refresh-newest", _refresh_latest, "landing", *target_args)
    publish = _add_command(commands, "publish", _publish, *target_args)
    publish.add_argument(
        "--manifest", required=True, type=_parse_manifest, help="JSON: table to file"
    )
    for command in (daily_refresh, publish):
        command.add_argument(
            "--infer-types", action="store_true", help="ignore the declared types"
        )
        command.add_argument(
            "--by-week", action="store_true", help="partition the fact by week"
        )
    _add_command(commands, "status", _show_status, *target_args)
    _add_command(commands, "load-sales", _load_sales, "landing", "output")
    _add_command(commands, "publish-feeds", _publish_feeds, "landing", *target_args)


def _add_update_commands(commands) -> None:
    merge = _add_command(commands, "merge-fact", _merge_fact, "data", "output")
    merge.add_argument(
        "--since", type=date.fromisoformat, help="first load date to merge"
    )
    backfill = _add_command(commands, "backfill-fact", _backfill_fact, "data", "output")
    backfill.add_argument(
        "--weeks", required=True, type=int, nargs=2, metavar=("FIRST", "LAST")
    )
    _add_command(
        commands, "upsert-counts", _upsert_counts, "data", "output", "run-date"
    )
    _add_command(commands, "upsert-products", _upsert_products, "data", "output")
    compact = _add_command(commands, "compact-sales", _compact_sales, "output")
    compact.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="target size"
    )
    _add_command(commands, "unused", _list_unused_folders, "output")

    stream = _add_command(commands, "stream", _run_stream, "output")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--inbox", required=True, help="folder in which files arrive")
    stream.add_argument(
        "--data", help="folder of calendar_dim.parquet, if it is not the inbox"
    )
    stream.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and end"
    )


def _add_query_commands(commands) -> None:
    sql = _add_command(commands, "sql", _run_sql, "output", "database")
    sql.add_argument("text", help="the query")
    query_commands = [sql]

    report_parser = commands.add_parser("report", help=_run_report.__doc__)
    report_commands = report_parser.add_subparsers(required=True, metavar="NAME")
    for name, report in get_all_reports().items():
        command = _add_command(
            report_commands, name, _run_report, "data", about=report.__doc__
        )
        command.set_defaults(report=report)
        for option in _get_report_options(report):
            flag = option.name.replace("_", "-")
            parse = _OPTION_TYPES[type(option.default)]
            command.add_argument(
                f"--{flag}",
                type=parse,
                default=option.default,
                help="default: %(default)s",
            )
        query_commands.append(command)

    for command in query_commands:
        command.add_argument(
            "--save-to", help="write the whole result to a new Parquet folder"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="rows to print without --save-to"
        )


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="shelfledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_batch_commands(commands)
    _add_update_commands(commands)
    _add_query_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfledger").setLevel(logging.INFO)
    return args.run(create_spark_session(args.app_name), args) or 0
