"""Helpers for consistent handling of nulls, NaN, monetary amounts and division.

Arguments are columns or SQL expression strings. Nothing here depends on the session's ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from shelfledger.schemas import MONEY_TOTAL_TYPE, quoted

Expression = Column | str


def as_column(value: Expression) -> Column:
    """Convert a SQL expression string to a column; return a column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def filled(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, this can be pushed down."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def nan_to_null(name: str) -> Column:
    """Replace NaN with null in the named column, so that aggregates skip it."""
    return F.expr(f"nanvl({quoted(name)}, NULL)")


def finite_or_null(value: Expression) -> Column:
    """Replace NaN and infinite values with null, as required for model inputs."""
    number = as_column(value)
    return F.when(F.abs(number) < float("inf"), number)


def is_positive(name: str) -> Column:
    """Check that a value is greater than 0, excluding NaN, which Spark sorts above all numbers."""
    return F.expr(f"{quoted(name)} > 0 AND NOT isnan({quoted(name)})")


def as_money(value: Expression) -> Column:
    """Widen an amount to the type used for all published monetary totals."""
    return as_column(value).cast(MONEY_TOTAL_TYPE)


def money_sum(value: Expression) -> Column:
    """Sum monetary amounts exactly, returning 0 if there are none."""
    return as_money(sum_or_zero(value))


def sum_or_zero(value: Expression) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(as_column(value)), F.lit(0))


def safe_divide(numerator: Expression, denominator: Expression) -> Column:
    """Divide as doubles; null for a zero divisor. Decimal division would keep only six places."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def month_start(name: str) -> Column:
    """Truncate a date column to the first day of the month, aliased as ``month_start``."""
    return F.trunc(name, "month").alias("month_start")


def is_missing(field: StructField) -> Column:
    """Check for null, numeric NaN or the string "NaN". An empty string is not missing."""
    name = quoted(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return F.expr(f"{name} IS NULL OR isnan({name})")
    if isinstance(field.dataType, StringType):
        return F.expr(f"{name} IS NULL OR {name} RLIKE r'(?i)\\A *nan *\\z'")
    return F.expr(f"{name} IS NULL")
