"""Make this package importable in the executors' Python workers."""

import io
import threading
import zipfile
from importlib import resources
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from shelfledger.sources import filesystem
from shelfledger.sources.workspace import create_scratch_dir

_PACKAGE_NAME = __name__.partition(".")[0]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source to the executors, once per application.

    Operators that run Python in tasks call this, so a cluster needs only the third-party packages.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_sources(archive, resources.files(_PACKAGE_NAME), _PACKAGE_NAME)
        path = filesystem.join(
            create_scratch_dir(spark, "library"), f"{_PACKAGE_NAME}-source.zip"
        )
        filesystem.create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))
        _shipped_contexts.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, source_dir, prefix: str) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
