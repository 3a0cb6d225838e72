"""The daily refresh: load a batch of landed CSV snapshots and publish it as a star schema.

Every run writes all four tables from one full batch into its own staging directory, and only then
switches the warehouse over to it. A failed or interrupted run leaves the published tables
unchanged, and can be retried with the same arguments.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from shelfledger.functions.csv_text import VALUE_PATTERNS
from shelfledger.operators.csv_lines import accepted_records, rejected_lines
from shelfledger.operators.csv_schemas import with_inferred_types
from shelfledger.operators.fact import weekly_fact
from shelfledger.operators.joins import broadcast_if_small
from shelfledger.schemas import DIMENSIONS, FEED_COLUMNS, FEEDS
from shelfledger.sources.catalog import Warehouse
from shelfledger.sources.csv_files import (
    get_column_names,
    find_layouts,
    is_read_error,
    load_tables,
    read_validated,
)
from shelfledger.sources.landing_area import LandingArea
from shelfledger.sources.workspace import run_concurrently

PUBLISHED_TABLES = (*DIMENSIONS, "fact")
QUARANTINE_TABLE = "rejected_lines"
FACT_FEEDS = ("sales", "inventory")

# A landed calendar may contain duplicate dates, so its size is checked before it is broadcast.
MAX_BROADCAST_DAYS = 100_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshOutcome:
    """The result of a refresh: the tables it published, or the missing feeds to alert on."""

    run_date: date | None
    published: tuple[str, ...] = ()
    missing: tuple[str, ...] = ()


def log_written(table: str) -> None:
    """Log that ``table`` was written. This is the default progress callback."""
    log.info("Wrote %s", table)


def refresh_warehouse(
    landing: LandingArea,
    warehouse: Warehouse,
    run_date: date,
    *,
    infer_types: bool = False,
    by_week: bool = False,
    on_written: Callable[[str], None] = log_written,
) -> RefreshOutcome:
    """Publish the batch for ``run_date``. If any of its files is missing, change nothing."""
    manifest = landing.manifest(run_date)
    missing = tuple(feed for feed in FEEDS if feed not in manifest)
    if missing:
        log.warning(
            "The batch of %s lacks %s; nothing is published",
            run_date,
            ", ".join(missing),
        )
        return RefreshOutcome(run_date, missing=missing)
    fast_path_feeds = (
        {} if infer_types else {feed: manifest[feed] for feed in FACT_FEEDS}
    )
    tables = load_tables(landing.spark, manifest, infer_types, fast_path_feeds)
    reload = (
        partial(load_tables, landing.spark, fast_path_feeds)
        if fast_path_feeds
        else None
    )
    publish_batch(
        tables, warehouse, by_week=by_week, on_written=on_written, reload=reload
    )
    return RefreshOutcome(run_date, published=PUBLISHED_TABLES)


def refresh_from_latest_batch(
    landing: LandingArea, warehouse: Warehouse
) -> RefreshOutcome:
    """Publish the valid lines of the latest complete batch and quarantine the malformed ones."""
    run_date = landing.newest_complete_date()
    if run_date is None:
        log.warning("No complete batch has landed; nothing is published")
        return RefreshOutcome(None)
    manifest = landing.manifest(run_date)

    def validate(feed: str) -> tuple[DataFrame, DataFrame]:
        layouts = find_layouts(landing.spark, [manifest[feed]])
        schema = FEED_COLUMNS[feed]
        header_cols = get_column_names(layouts) if feed in DIMENSIONS else []
        new_cols = [name for name in header_cols if name not in schema]
        parsed = read_validated(
            landing.spark, layouts, schema | dict.fromkeys(new_cols, "string")
        )
        accepted = with_inferred_types(
            accepted_records(parsed), new_cols, VALUE_PATTERNS
        )
        return accepted, rejected_lines(parsed)

    accepted, rejected = zip(
        *run_concurrently(landing.spark, validate, FEEDS).values(), strict=True
    )
    tables = dict(zip(FEEDS, accepted, strict=True))
    publish_batch(tables, warehouse, rejected=reduce(DataFrame.unionByName, rejected))
    return RefreshOutcome(run_date, published=PUBLISHED_TABLES)


def publish_batch(
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    *,
    rejected: DataFrame | None = None,
    by_week: bool = False,
    on_written: Callable[[str], None] = log_written,
    reload: Callable[[], Mapping[str, DataFrame]] | None = None,
) -> None:
    """Write the dimension and fact tables of a loaded batch, then commit and register all four.

    Any ``rejected`` lines are stored with them. ``by_week`` partitions the fact table by week to
    enable partition pruning. If reading sales or inventory fails, the fact table is built from
    the DataFrames returned by ``reload`` instead.
    """
    draft = warehouse.draft()
    small_tables = {name: tables[name] for name in DIMENSIONS}
    if rejected is not None:
        small_tables[QUARANTINE_TABLE] = rejected
    written = draft.write_all(small_tables)
    for name in written:
        on_written(name)
    calendar = broadcast_if_small(written["calendar"], MAX_BROADCAST_DAYS)

    def write_fact(feeds: Mapping[str, DataFrame]) -> None:
        fact = weekly_fact(feeds["sales"], feeds["inventory"], calendar)
        draft.write("fact", fact, partition_by="yr_wk_num" if by_week else None)

    try:
        write_fact(tables)
    except Exception as error:
        if reload is None or not is_read_error(error):
            raise
        log.warning(
            "Sales or inventory are irregular; reading each file by its own layout"
        )
        write_fact(reload())
    on_written("fact")
    draft.commit()
    warehouse.register(PUBLISHED_TABLES)


def publish_dimensions(manifest: Mapping[str, str], warehouse: Warehouse) -> None:
    """Publish only the three dimension files, preserving all source columns and values."""
    warehouse.publish(
        load_tables(warehouse.spark, {name: manifest[name] for name in DIMENSIONS})
    )
