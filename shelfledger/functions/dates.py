"""Date predicates that can be pushed down to scans to skip files and row groups."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def loaded_between(start: date | None, end: date | None) -> Column:
    """Build a predicate for ``start <= load_dt < end``; None leaves that side unbounded."""
    after_start = F.lit(True) if start is None else F.col("load_dt") >= start
    return after_start if end is None else after_start & (F.col("load_dt") < end)


def date_in(name: str, days: Iterable[date | None]) -> Column:
    """Build a predicate matching a date column to ``days``, merging adjacent days into ranges."""
    days = set(days)
    ranges: list[list[date]] = []
    for day in sorted(days - {None}):
        if ranges and day - ranges[-1][1] == timedelta(days=1):
            ranges[-1][1] = day
        else:
            ranges.append([day, day])
    predicates = [
        f"{name} >= DATE '{start}' AND {name} <= DATE '{end}'" for start, end in ranges
    ]
    if None in days:
        predicates.append(f"{name} IS NULL")
    return F.expr(" OR ".join(predicates) or "false")
