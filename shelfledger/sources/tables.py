"""Typed source tables, stored as ``<name>.parquet`` files or directories under a common root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.schemas import FEEDS, TABLE_COLUMNS, FEED_TO_TABLE, to_ddl
from shelfledger.sources import filesystem


@dataclass(frozen=True)
class RetailTables:
    """Lazy access to the source tables in ``folder``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema to avoid schema inference from Parquet footers."""
        path = filesystem.join(self.folder, f"{name}.parquet")
        return self.spark.read.schema(to_ddl(TABLE_COLUMNS[name])).parquet(path)

    def feeds(self, names: tuple[str, ...] = FEEDS) -> dict[str, DataFrame]:
        """Return the daily feed tables, keyed by the short feed names used in file names."""
        return {name: self.read(FEED_TO_TABLE[name]) for name in names}

    @property
    def sales(self) -> DataFrame:
        return self.read("sales_txn")

    @property
    def inventory(self) -> DataFrame:
        return self.read("inventory")

    @property
    def calendar(self) -> DataFrame:
        """The calendar dimension, with a broadcast hint: a century of dates is only 36,525 rows."""
        return F.broadcast(self.read("calendar_dim"))

    @property
    def store(self) -> DataFrame:
        return self.read("store_dim")

    @property
    def product(self) -> DataFrame:
        return self.read("product_dim")

    @property
    def product_snapshots(self) -> DataFrame:
        return self.read("product_snapshots")

    @property
    def landing_files(self) -> DataFrame:
        return self.read("landing_files")

    @property
    def landing_lines(self) -> DataFrame:
        return self.read("landing_lines")
