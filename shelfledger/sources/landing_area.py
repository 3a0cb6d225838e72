"""Landing area for the daily CSV snapshots."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.file_names import DATA_FOLDER, batch_file_name
from shelfledger.operators.landing import deduplicate_batch_files, complete_batches
from shelfledger.schemas import FEEDS
from shelfledger.sources import filesystem
from shelfledger.sources.csv_files import write_csv
from shelfledger.sources.workspace import run_concurrently, create_small_df


@dataclass(frozen=True)
class LandingArea:
    """Manages snapshots named ``<table>_<yyyy-MM-dd>.csv`` at any depth under ``<root>/data``."""

    spark: SparkSession
    root: str

    def path(self, table: str, run_date: date) -> str:
        """Return the staging path of a table's snapshot for ``run_date``."""
        return filesystem.join(self.root, DATA_FOLDER, batch_file_name(table, run_date))

    def stage(
        self, tables: Mapping[str, DataFrame], run_date: date, compress: bool = True
    ) -> dict[str, str]:
        """Write the tables as snapshots for ``run_date`` and return their manifest.

        Restaging a date overwrites only that date. Every batch contains the full history, so part
        files are gzipped unless ``compress`` is False.
        """
        manifest = {name: self.path(name, run_date) for name in tables}
        run_concurrently(
            self.spark,
            lambda name: write_csv(tables[name], manifest[name], compress),
            tables,
        )
        return manifest

    def listing(self, name_filter: str = "") -> DataFrame:
        """List the root-relative ``file_path`` of each entry whose name contains ``name_filter``.

        A snapshot directory is listed as a single entry, and only once its success marker exists.
        Its part files are never listed.
        """
        landed_paths = [
            path
            for path, entry in self._walk(DATA_FOLDER)
            if name_filter in entry.name
            if not entry.is_folder or filesystem.is_complete(self.spark, entry.path)
        ]
        return self._as_listing(landed_paths)

    def manifest(self, run_date: date) -> dict[str, str]:
        """Return the path of each table that has landed for ``run_date``."""
        files_df = deduplicate_batch_files(self.listing(f"_{run_date.isoformat()}."))
        return {
            row.table_name: self._locate(row.file_path) for row in files_df.collect()
        }

    def snapshots(self, table: str) -> dict[date, str]:
        """Return the paths of a table's landed snapshots, keyed by batch date."""
        files_df = deduplicate_batch_files(self.listing(f"{table}_"))
        return {
            row.batch_date: self._locate(row.file_path) for row in files_df.collect()
        }

    def newest_complete_date(self) -> date | None:
        """Return the latest date for which all required tables have landed.

        File names rule out most dates, so only the latest batches are checked for success markers.
        """
        batches_df = complete_batches(
            self._as_listing(path for path, _ in self._walk(DATA_FOLDER))
        )
        dates = sorted((row.batch_date for row in batches_df.collect()), reverse=True)
        return next(
            (day for day in dates if len(self.manifest(day)) == len(FEEDS)), None
        )

    def _locate(self, file_path: str) -> str:
        return filesystem.join(self.root, file_path)

    def _as_listing(self, paths: Iterable[str]) -> DataFrame:
        return create_small_df(
            self.spark, [(path,) for path in paths], {"file_path": "string"}
        )

    def _walk(self, folder: str) -> Iterator[tuple[str, filesystem.FileEntry]]:
        for entry in filesystem.list_folder(self.spark, self._locate(folder)):
            path = f"{folder}/{entry.name}"
            if entry.is_folder and not entry.name.endswith(".csv"):
                yield from self._walk(path)
            else:
                yield path, entry
