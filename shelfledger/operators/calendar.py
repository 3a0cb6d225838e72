"""Week and weekday lookups, always sourced from the calendar dimension rather than computed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.functions.values import filled
from shelfledger.schemas import WEEK_END_DAY


def attach_calendar(
    df: DataFrame, calendar: DataFrame, date_col: str = "cal_dt"
) -> DataFrame:
    """Add ``day_of_wk_num`` and ``yr_wk_num``; both are null for dates not in the calendar."""
    date_lookup = calendar.selectExpr(
        f"cal_dt AS {date_col}", "day_of_wk_num", "yr_wk_num"
    )
    return df.join(date_lookup, date_col, "left")


def filter_to_calendar_weeks(
    df: DataFrame, calendar: DataFrame, date_col: str = "cal_dt"
) -> DataFrame:
    """Keep rows whose date maps to a calendar week, adding ``day_of_wk_num`` and ``yr_wk_num``."""
    return attach_calendar(df, calendar, date_col).filter(filled("yr_wk_num"))


def filter_by_weekday(df: DataFrame, weekday: int = WEEK_END_DAY) -> DataFrame:
    """Keep rows for the given weekday, which defaults to the last day of the week."""
    return df.filter(F.col("day_of_wk_num") == weekday)


def periods(df: DataFrame, period_col: str) -> DataFrame:
    """Return a column's distinct dates or weeks, each with its ``period_no`` and ``next`` period.

    Cardinality is bounded by the time range, so the values fit in one array and are broadcast.
    """
    sorted_periods = (
        df.select(period_col)
        .distinct()
        .agg(F.sort_array(F.collect_list(period_col)).alias("periods"))
    )
    indexed_periods = sorted_periods.selectExpr(
        "periods", f"posexplode(periods) AS (index, {period_col})"
    )
    return F.broadcast(
        indexed_periods.selectExpr(
            period_col, "index + 1 AS period_no", "get(periods, index + 1) AS next"
        )
    )


def week_numbers(calendar: DataFrame) -> DataFrame:
    """Assign a sequential 1-based ``week_no`` so week offsets work across year boundaries."""
    return periods(calendar, "yr_wk_num").selectExpr(
        "yr_wk_num", "period_no AS week_no"
    )
