"""A commit log for atomically publishing new data files.

Each job writes to its own directories, then commits a small file listing the active directories.
Readers never see partial output, so a job can safely fail at any point. Nothing is overwritten
or deleted; ``unused_folders`` lists the directories that a retention policy can clean up.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from shelfledger.sources import filesystem


@dataclass(frozen=True)
class Commit:
    """The data directories of each table or partition, and the last committed micro-batch ID."""

    number: int = 0
    folders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    last_batch: int = -1

    def next(
        self, changes: Mapping[str, Sequence[str]], batch_id: int | None = None
    ) -> "Commit":
        """Return the next commit with ``changes`` applied, dropping entries with no directories."""
        folders = {
            name: dirs for name, dirs in {**self.folders, **changes}.items() if dirs
        }
        return Commit(
            self.number + 1, folders, self.last_batch if batch_id is None else batch_id
        )


@dataclass(frozen=True)
class CommitLog:
    """A single-writer commit log for data stored in ``<root>/<run>/<name>``."""

    spark: SparkSession
    root: str

    @staticmethod
    def new_run() -> str:
        """Generate a unique run directory name."""
        return f"run-{datetime.now(timezone.utc):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"

    def locate(self, folders: Iterable[str]) -> list[str]:
        """Resolve a commit's relative directory paths against ``root``."""
        return [filesystem.join(self.root, folder) for folder in folders]

    def current(self) -> Commit:
        """Return the latest commit.

        Commit numbers are contiguous, so an exponential search finds it without listing the log.
        """
        latest, step = 0, 1
        while step:
            if filesystem.exists(self.spark, self._file(latest + step)):
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        if not latest:
            return Commit()
        return Commit(
            **json.loads(filesystem.read_file(self.spark, self._file(latest)))
        )

    def append(self, commit: Commit) -> None:
        """Append ``commit`` to the log, failing if another writer already committed that number."""
        content = json.dumps(asdict(commit)).encode()
        filesystem.create_file(self.spark, self._file(commit.number), content)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories. Call only when no job is writing."""
        active_folders = {
            folder for dirs in self.current().folders.values() for folder in dirs
        }
        return [
            entry.path
            for run in filesystem.list_folder(self.spark, self.root)
            if run.name.startswith("run-")
            for entry in filesystem.list_folder(self.spark, run.path)
            if f"{run.name}/{entry.name}" not in active_folders
        ]

    def _file(self, commit_number: int) -> str:
        return filesystem.join(self.root, "_commits", f"{commit_number:010}.json")
