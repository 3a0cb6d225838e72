"""Load jobs that split their input across tables, so that no row is silently dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.functions.file_names import parse_batch_file_name
from shelfledger.operators.audits import validate_stock_counts
from shelfledger.operators.csv_lines import accepted_records, rejected_lines
from shelfledger.operators.profiling import duplicate_keys
from shelfledger.operators.sampling import filter_to_sample, sample_pairs
from shelfledger.schemas import DAY_KEY, FEED_COLUMNS
from shelfledger.sources import filesystem
from shelfledger.sources.csv_files import find_layouts, read_validated
from shelfledger.sources.landing_area import LandingArea
from shelfledger.sources.parquet_tables import write_table, write_tables
from shelfledger.sources.workspace import materialize


def load_sales(landing: LandingArea, output_dir: str) -> dict[str, DataFrame]:
    """Load all landed sales snapshots into ``sales``, routing rejected lines to ``quarantine``."""
    layouts = find_layouts(landing.spark, landing.snapshots("sales").values())
    parsed = read_validated(landing.spark, layouts, FEED_COLUMNS["sales"])
    accepted = accepted_records(
        parsed.withColumns(parse_batch_file_name("file_name")), "batch_date"
    )
    return write_tables(
        {"sales": accepted, "quarantine": rejected_lines(parsed)}, output_dir
    )


def quarantine_counts(inventory: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write valid stock counts to ``clean`` and the rest to ``quarantine`` with their failed rules.

    Duplicate keys are materialized once. There are usually few, so neither write needs a shuffle.
    """
    duplicates = materialize(duplicate_keys(inventory, DAY_KEY), "repeated-keys")
    validated = validate_stock_counts(inventory, duplicates)
    is_valid = F.col("broken_rules") == ""
    return write_tables(
        {
            "clean": validated.filter(is_valid).drop("broken_rules"),
            "quarantine": validated.filter(~is_valid),
        },
        output_dir,
    )


def write_sample_extract(
    sales: DataFrame, inventory: DataFrame, output_dir: str, seed: int
) -> DataFrame:
    """Write sales and inventory for 10% of each store's products and return the ``pairs`` table."""
    pairs = write_table(
        sample_pairs(sales, inventory, seed), filesystem.join(output_dir, "pairs")
    )
    write_tables(
        {
            "sales": filter_to_sample(sales, pairs),
            "inventory": filter_to_sample(inventory, pairs),
        },
        output_dir,
    )
    return pairs
