"""Built-in reports. Each is a function taking a SparkSession and the source table directory.

Reports that write tables take an ``output`` directory. It defaults to a temporary directory under
``spark.checkpoint.dir`` that exists for the lifetime of the application.

Where a report can be expressed in plain SQL, the ``<NAME>_SQL`` constant below the function holds
a DuckDB reference query. It is written for clarity, not scale, and the tests compare the two.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "fact",
    "dashboard",
    "landing",
    "profiling",
    "audits",
    "maintenance",
    "sales",
    "stock",
    "estimates",
    "baskets",
    "models",
)


def get_all_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all report functions keyed by name, in ``AREAS`` order."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
