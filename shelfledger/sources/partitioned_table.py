"""Partitioned tables with incremental, partition-level updates.

Each change is written to new files and published in one atomic commit. A write can therefore read
the rows it replaces, and an interrupted write leaves the table unchanged.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.operators.joins import shuffle_partition_count
from shelfledger.schemas import to_ddl, quoted
from shelfledger.sources import filesystem
from shelfledger.sources.commits import Commit, CommitLog
from shelfledger.sources.parquet_tables import create_empty_df
from shelfledger.sources.workspace import create_small_df

Partition = int | date | None

# Tables without a date are hash-partitioned by key. A bucket can contain any number of files.
BUCKET = "key_bucket"
BUCKETS = 8

# Appends are compacted once a partition exceeds this number of folders.
MAX_FOLDERS = 16

_PART = "part"
_PIECE = "piece"
_NULL_PART = "none"
# Small files shrink when compacted, so a second pass corrects the file count for the new size.
_COMPACTION_PASSES = 2


def key_bucket(*keys: str) -> Column:
    """Return the hash bucket of ``keys``, for tables without a natural partition column."""
    return F.pmod(F.hash(*keys), F.lit(BUCKETS)).alias(BUCKET)


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by a low-cardinality date or integer column, such as a week."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    partition_by: str

    def touched_by(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``rows``."""
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table, optionally pruned to ``partitions`` without listing the others."""
        folders = self._log.current().folders
        names = (
            folders
            if partitions is None
            else set(map(_format_partition_value, partitions))
        )
        return self._scan(
            [folder for name in names for folder in folders.get(name, [])]
        )

    def version(self) -> Commit:
        """Return the current commit, for use with ``added_since``."""
        return self._log.current()

    def added_since(self, version: Commit) -> tuple[DataFrame | None, DataFrame]:
        """Read files added since ``version`` as (new partitions or None, existing partitions)."""
        new_partition_folders, appended_folders = [], []
        for name, folders in self._log.current().folders.items():
            if name in version.folders:
                appended_folders += [
                    path for path in folders if path not in version.folders[name]
                ]
            else:
                new_partition_folders += folders
        return (
            self._scan(new_partition_folders) if new_partition_folders else None
        ), self._scan(appended_folders)

    def replace_all(self, rows: DataFrame, files_per: str | None = None) -> None:
        """Overwrite the table, with separate files per value of the ``files_per`` column if set."""
        current = self._log.current()
        if files_per is None:
            output_df = self._balanced(rows)
        else:
            # Range partitioning spreads small groups across all tasks and splits large groups.
            typed_df = self._typed(rows).withColumn(_PIECE, F.col(files_per))
            row_hash = F.hash(*map(quoted, self.columns))
            output_df = typed_df.repartitionByRange(
                shuffle_partition_count(rows), _PART, _PIECE, row_hash
            )
        self._commit(current, self._write(output_df), current.folders)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[Partition]
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, keeping the files of all other partitions."""
        current = self._log.current()
        removed = {
            name: current.folders.get(name, [])
            for name in map(_format_partition_value, partitions)
        }
        self._commit(current, self._write(self._balanced(rows)), removed)

    def append(self, rows: DataFrame, batch_no: int | None = None) -> bool:
        """Append rows as new files. Skip and return False if ``batch_no`` is already committed."""
        current = self._log.current()
        is_new = batch_no is None or batch_no > current.last_batch
        if is_new:
            self._commit(current, self._write(self._balanced(rows)), {}, batch_no)
        return is_new

    def merge_appends(
        self, combine: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact recent appends in partitions over ``MAX_FOLDERS``, reducing rows by ``combine``.

        Leading folders larger than all later ones combined are skipped, so each row is rewritten
        only a logarithmic number of times.
        """
        current = self._log.current()
        folders_to_merge = {
            name: self._light_tail(folders)
            for name, folders in current.folders.items()
            if len(folders) > MAX_FOLDERS
        }
        if folders_to_merge:
            df = self._scan(list(chain.from_iterable(folders_to_merge.values())))
            merged_df = self._balanced(combine(df) if combine else df)
            self._commit(current, self._write(merged_df), folders_to_merge)

    def file_sizes(self) -> DataFrame:
        """Return the current file count (``files``) and total size (``bytes``) per partition."""
        stats = [
            (None if name == _NULL_PART else name, *self._size(folders))
            for name, folders in self._log.current().folders.items()
        ]
        stats_df = create_small_df(
            self.spark, stats, {_PART: "string", "files": "long", "bytes": "long"}
        )
        partition_col = (
            F.col(_PART).cast(self.columns[self.partition_by]).alias(self.partition_by)
        )
        return stats_df.select(partition_col, "files", "bytes")

    def compact(self, file_bytes: int, order_by: Sequence[str] = ()) -> None:
        """Rewrite partitions whose average file size is outside 0.5x to 2x ``file_bytes``."""
        for _ in range(_COMPACTION_PASSES):
            current, target_counts = self._log.current(), {}
            for name, folders in current.folders.items():
                file_count, total_bytes = self._size(folders)
                ideal_count = total_bytes / file_bytes
                if (
                    not math.ceil(ideal_count / 2)
                    <= file_count
                    <= math.ceil(2 * ideal_count)
                ):
                    target_counts[name] = math.ceil(ideal_count)
            if not target_counts:
                return
            removed = {name: current.folders[name] for name in target_counts}
            df = self._dealt_to_files(
                self._scan(list(chain(*removed.values()))), target_counts
            )
            self._commit(
                current, self._write(df.sortWithinPartitions(_PART, *order_by)), removed
            )

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.columns)
        reader = self.spark.read.schema(to_ddl(self.columns))
        return reader.parquet(*self._log.locate(folders), recursiveFileLookup=True)

    def _size(self, folders: Sequence[str]) -> tuple[int, int]:
        stats = [
            filesystem.get_folder_size(self.spark, path)
            for path in self._log.locate(folders)
        ]
        return sum(file_count for file_count, _ in stats), sum(
            size for _, size in stats
        )

    def _light_tail(self, folders: Sequence[str]) -> Sequence[str]:
        sizes = [self._size([folder])[1] for folder in folders]
        start = 0
        while start < len(folders) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        return folders[start:]

    def _part(self) -> Column:
        return F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(_NULL_PART)
        ).alias(_PART)

    def _typed(self, rows: DataFrame) -> DataFrame:
        typed_cols = [
            F.col(quoted(name)).cast(sql_type)
            for name, sql_type in self.columns.items()
        ]
        return rows.select(*typed_cols, self._part())

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance to write one file per small partition and split large ones across tasks."""
        return self._typed(rows).hint("rebalance", _PART)

    def _dealt_to_files(self, df: DataFrame, files: Mapping[str, int]) -> DataFrame:
        """Repartition to one task per output file.

        Rows are assigned by source file and row index, so task retries are deterministic.
        """
        names = F.lit(list(files))
        counts = list(files.values())
        offset = F.map_from_arrays(names, F.lit([0, *accumulate(counts[:-1])]))[
            self._part()
        ]
        count = F.map_from_arrays(names, F.lit(counts))[self._part()]
        row_hash = F.hash("_metadata.file_path", "_metadata.row_index")
        indexed_df = df.select(
            "*", self._part(), (offset + F.pmod(row_hash, count)).alias("_file")
        )
        return indexed_df.repartitionById(sum(counts), "_file").drop("_file")

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows to a new run directory and return each partition's relative path."""
        run_dir = self._log.new_run()
        partition_cols = [name for name in (_PART, _PIECE) if name in rows.columns]
        run_path = filesystem.join(self.path, run_dir)
        rows.write.partitionBy(partition_cols).parquet(run_path)
        entries = filesystem.list_folder(self.spark, run_path)
        return {
            entry.name.removeprefix(f"{_PART}="): f"{run_dir}/{entry.name}"
            for entry in entries
        }

    def _commit(
        self,
        current: Commit,
        added: Mapping[str, str],
        removed: Mapping[str, Sequence[str]],
        batch_no: int | None = None,
    ) -> None:
        changes = {
            name: [
                path
                for path in current.folders.get(name, [])
                if path not in removed.get(name, [])
            ]
            for name in {*added, *removed}
        }
        for name, folder in added.items():
            changes[name].append(folder)
        self._log.append(current.next(changes, batch_no))


def _format_partition_value(partition: Partition) -> str:
    return _NULL_PART if partition is None else str(partition)
