"""The case-sensitive naming convention for landed files: ``<table>_<yyyy-MM-dd>.csv``."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfledger.functions.csv_text import DATE_PATTERN
from shelfledger.schemas import FEEDS

DATA_FOLDER = "data"

_BATCH_FILE = rf"\A(?:{'|'.join(FEEDS)})_({DATE_PATTERN})\.csv\z"


def batch_file_name(table: str, run_date: date) -> str:
    """Return the landing file name for ``table`` on ``run_date``."""
    return f"{table}_{run_date.isoformat()}.csv"


def parse_batch_file_name(file_name: str = "file_name") -> dict[str, Column]:
    """Extract ``table_name`` and ``batch_date``; both are null for an invalid batch file name."""
    batch_date = F.regexp_extract(file_name, _BATCH_FILE, 1).try_cast("date")
    return {
        "table_name": F.when(
            batch_date.isNotNull(), F.substring_index(file_name, "_", 1)
        ),
        "batch_date": batch_date,
    }
