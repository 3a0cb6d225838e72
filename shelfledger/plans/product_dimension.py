"""Product dimension table. Delisted products are retained so historical fact rows still join."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators.products import merge_snapshots, init_product_dimension
from shelfledger.sources.catalog import TransactionalTableStore

_TABLE = "product"


class ProductDimensionTable:
    """The product dimension stored at ``path``, with the columns of the initial product list.

    Each update is staged and then swapped in, so an interrupted run loses no data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._tables = TransactionalTableStore(spark, path)

    def exists(self) -> bool:
        """Return whether the dimension has been created."""
        return _TABLE in self._tables.paths()

    def read(self) -> DataFrame:
        """Return all current and delisted products, with ``last_seen_dt`` and ``is_active``."""
        return self._tables.spark.read.parquet(self._tables.path(_TABLE))

    def create(self, product: DataFrame) -> None:
        """Initialize the dimension from a product list, overwriting any existing data."""
        self._tables.replace({_TABLE: init_product_dimension(product)})

    def apply(self, snapshots: DataFrame) -> None:
        """Merge one or more full snapshots into the dimension. The merge is idempotent."""
        self._tables.replace({_TABLE: merge_snapshots(self.read(), snapshots)})
