"""Publish the star schema as Parquet tables under one root, registered in one database."""

import uuid
from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfledger.schemas import quoted
from shelfledger.sources import filesystem
from shelfledger.sources.commits import CommitLog
from shelfledger.sources.parquet_tables import write_table
from shelfledger.sources.workspace import create_scratch_dir, run_concurrently


class TableTransaction:
    """A multi-table write that is invisible to readers until ``commit``."""

    def __init__(self, commit_log: CommitLog):
        self._log = commit_log
        self._run = commit_log.new_run()
        self._written: list[str] = []

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Stage one table and return a DataFrame that reads the staged files."""
        staged_df = write_table(
            df, filesystem.join(self._log.root, self._run, name), partition_by
        )
        self._written.append(name)
        return staged_df

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Stage multiple tables concurrently."""
        return run_concurrently(
            self._log.spark, lambda name: self.write(name, tables[name]), tables
        )

    def commit(self) -> None:
        """Atomically replace the previous versions of all staged tables."""
        folders = {name: [f"{self._run}/{name}"] for name in self._written}
        self._log.append(self._log.current().next(folders))


@dataclass(frozen=True)
class TransactionalTableStore:
    """Parquet tables under ``root``, one directory each, with atomic multi-table replacement."""

    spark: SparkSession
    root: str

    def paths(self) -> dict[str, str]:
        """Return the current path of each table."""
        log = CommitLog(self.spark, self.root)
        return {
            name: log.locate(folders)[0]
            for name, folders in log.current().folders.items()
        }

    def path(self, name: str) -> str:
        """Return the current path of a table."""
        if name not in (paths := self.paths()):
            raise ValueError(f"No table {name} has been published at {self.root}.")
        return paths[name]

    def draft(self) -> TableTransaction:
        """Begin a transaction that writes to a new run directory."""
        return TableTransaction(CommitLog(self.spark, self.root))

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Write tables and commit them once every write has succeeded."""
        transaction = self.draft()
        transaction.write_all(tables)
        transaction.commit()


@dataclass(frozen=True)
class Warehouse(TransactionalTableStore):
    """A table store whose tables are registered in the catalog as ``<database>.<name>``."""

    database: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create a temporary warehouse whose files are deleted when the application exits."""
        root = create_scratch_dir(spark, "warehouse")
        warehouse = cls(spark, root, f"retail_{uuid.uuid4().hex}")
        warehouse.create_database(location=filesystem.join(root, "database"))
        return warehouse

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def create_database(self, location: str | None = None) -> None:
        """Create the database if missing, at ``location`` or the catalog's default location."""
        statement = f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)}"
        if location is None:
            self.spark.sql(statement)
        else:
            self.spark.sql(
                f"{statement} LOCATION :location", args={"location": location}
            )

    def register(self, names: Iterable[str]) -> None:
        """Register external tables at their current paths, using the Parquet file schemas.

        Data files are not modified.
        """
        self.create_database()
        run_concurrently(self.spark, self._register, names)

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Write all tables and register them once every write has succeeded."""
        self.replace(tables)
        self.register(tables)

    def has_table(self, name: str) -> bool:
        """Return whether a table is registered in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        """Return a registered table as a DataFrame."""
        return self.spark.table(self.qualified(name))

    def sql(self, query: str, **views: DataFrame) -> DataFrame:
        """Run a SQL query that references warehouse tables and ``views`` by unqualified name.

        The session's current database and temp views are restored before returning.
        """
        catalog = self.spark.catalog
        with ExitStack() as stack:
            stack.callback(catalog.setCurrentDatabase, catalog.currentDatabase())
            catalog.setCurrentDatabase(quoted(self.database))
            for name, df in views.items():
                df.createTempView(name)
                stack.callback(catalog.dropTempView, name)
            return self.spark.sql(query)

    def _register(self, name: str) -> None:
        spark, table = self.spark, self.qualified(name)
        path = filesystem.qualify_path(spark, self.path(name))
        is_partitioned = filesystem.has_partitions(spark, path)
        if self.has_table(name):
            # Dropping a managed table would delete its data.
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} exists and is not an external table.")
            if (
                spark.read.parquet(path).dtypes == self.table(name).dtypes
                and not is_partitioned
            ):
                spark.sql(
                    f"ALTER TABLE {table} SET LOCATION :path", args={"path": path}
                )
                spark.catalog.refreshTable(table)
                return
            # A refresh would miss schema and partition changes, so drop and recreate the table.
            spark.sql(f"DROP TABLE {table}")
        spark.catalog.createTable(table, path=path, source="parquet")
        if is_partitioned:
            spark.catalog.recoverPartitions(table)
