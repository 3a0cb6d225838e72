"""The weekly fact table, partitioned by week and updated incrementally.

A late-arriving sale can turn a past day into a low-stock day, so the measures are not additive
across increments. Instead, the fact rows affected by an increment are recomputed from their source
rows, and the other rows in their partitions are carried over. The update is idempotent.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfledger.functions.dates import loaded_between, date_in
from shelfledger.functions.values import filled
from shelfledger.operators.fact import weekly_fact
from shelfledger.operators.joins import semi_join, anti_join
from shelfledger.operators.ledger import union_feeds
from shelfledger.schemas import FACT_COLUMNS, FACT_KEY, SALES_DAY_KEY
from shelfledger.sources.partitioned_table import PartitionedTable

Weeks = Collection[int | None]


class WeeklyFactTable:
    """The fact table at ``path``. ``calendar`` defines the weeks and must have one row per date."""

    def __init__(self, path: str, calendar: DataFrame):
        self._table = PartitionedTable(
            calendar.sparkSession, path, FACT_COLUMNS, "yr_wk_num"
        )
        self._calendar = calendar
        self._week_of_day = dict(calendar.select("cal_dt", "yr_wk_num").collect())

    def read(self) -> DataFrame:
        """Return all stored fact rows."""
        return self._table.read()

    def build(self, sales: DataFrame, inventory: DataFrame) -> None:
        """Rebuild and overwrite the whole table."""
        self._table.replace_all(weekly_fact(sales, inventory, self._calendar))

    def source_rows(self, sales: DataFrame, inventory: DataFrame) -> DataFrame:
        """Union the sales and inventory rows that can affect the fact table and add their week."""
        combined = union_feeds(sales.filter(filled(*SALES_DAY_KEY)), inventory)
        return combined.join(
            self._calendar.select("cal_dt", "yr_wk_num"), "cal_dt", "left"
        )

    def merge(
        self,
        new_sales: DataFrame,
        new_inventory: DataFrame,
        sales: DataFrame,
        inventory: DataFrame,
    ) -> None:
        """Upsert the fact rows affected by the new source rows, leaving all others unchanged.

        ``sales`` and ``inventory`` hold the full history, including the new rows. Only the dates of
        the affected weeks are read from them.
        """
        new_rows = self.source_rows(new_sales, new_inventory)
        weeks = self._table.touched_by(new_rows)
        self.recompute(
            new_rows, self.source_rows(*self._in_weeks(sales, inventory, weeks)), weeks
        )

    def merge_loads(
        self,
        sales: DataFrame,
        inventory: DataFrame,
        start: date,
        end: date | None = None,
    ) -> None:
        """Merge the rows loaded since ``start``, ignoring any loaded on or after ``end``."""
        is_known = loaded_between(None, end)
        is_new = loaded_between(start, None)
        sales = sales.filter(is_known)
        inventory = inventory.filter(is_known)
        self.merge(sales.filter(is_new), inventory.filter(is_new), sales, inventory)

    def recompute(
        self,
        new_rows: DataFrame,
        history: DataFrame,
        weeks: Weeks,
        new_week_rows: DataFrame | None = None,
    ) -> None:
        """Recompute the fact rows affected by ``new_rows`` from all ``source_rows`` in ``weeks``.

        ``new_week_rows`` holds the inventory counts and daily sales totals for weeks not yet in
        the table. All of their fact rows are inserts, so they need no key lookup.
        """
        if not weeks and new_week_rows is None:
            return
        keys = new_rows.select(FACT_KEY).distinct()
        affected = semi_join(history, keys, FACT_KEY)
        recomputed = weekly_fact(*_split_feeds(affected), self._calendar)
        if new_week_rows is not None:
            added = weekly_fact(
                *_split_feeds(new_week_rows), self._calendar, sales_are_daily=True
            )
            recomputed = recomputed.unionByName(added)
        unchanged = anti_join(self._table.read(weeks), keys, FACT_KEY)
        self._table.replace_partitions(unchanged.unionByName(recomputed), weeks)

    def backfill(
        self, sales: DataFrame, inventory: DataFrame, first_week: int, last_week: int
    ) -> None:
        """Rebuild only the partitions from ``first_week`` to ``last_week``, inclusive."""
        calendar_weeks = set(self._week_of_day.values()) - {None}
        weeks = {week for week in calendar_weeks if first_week <= week <= last_week}
        rebuilt = weekly_fact(*self._in_weeks(sales, inventory, weeks), self._calendar)
        self._table.replace_partitions(rebuilt, weeks)

    def _in_weeks(
        self, sales: DataFrame, inventory: DataFrame, weeks: Weeks
    ) -> tuple[DataFrame, DataFrame]:
        filtered_sales = sales.filter(self._is_in_weeks("trans_dt", weeks))
        return filtered_sales, inventory.filter(self._is_in_weeks("cal_dt", weeks))

    def _is_in_weeks(self, date_col: str, weeks: Weeks) -> Column:
        """Build a date-range predicate for ``weeks`` that lets a scan skip files and row groups."""
        day_week_pairs = self._week_of_day.items()
        if None not in weeks:
            return date_in(
                date_col, [day for day, week in day_week_pairs if week in weeks]
            )
        # The null partition holds every date that does not map to a week.
        excluded_dates = [day for day, week in day_week_pairs if week not in weeks]
        return F.col(date_col).isNull() | ~date_in(date_col, excluded_dates)


def _split_feeds(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``source_rows`` back into sales and inventory."""
    sales = df.filter("NOT is_count").withColumnRenamed("cal_dt", "trans_dt")
    return sales, df.filter("is_count")
