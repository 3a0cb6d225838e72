"""Data quality audits of the sales and inventory feeds and their impact on the fact table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.functions.measures import daily_measures, weekly_aggregates
from shelfledger.functions.values import (
    as_money,
    filled,
    is_missing,
    money_sum,
    safe_divide,
    sum_or_zero,
)
from shelfledger.operators.calendar import attach_calendar, filter_by_weekday
from shelfledger.operators.coverage import grid_size, row_count
from shelfledger.operators.fact import (
    STOCK_COLUMNS,
    fill_missing_price,
    fill_missing_sales,
    join_sales,
)
from shelfledger.operators.grouping import summarize_by
from shelfledger.operators.joins import lookup_join
from shelfledger.operators.ledger import day_ledger, product_days, union_feeds
from shelfledger.schemas import (
    DAY_KEY,
    FACT_COLUMNS,
    FACT_KEY,
    FEED_COLUMNS,
    PRODUCT_STORE_KEY,
    SALES_DAY_KEY,
    SALES_MEASURES,
    WEEK_END_DAY,
)

# Stock count rules that the fact table relies on. Each predicate is true when its rule is violated.
COUNT_RULES = {
    "missing_key": "cal_dt IS NULL OR prod_key IS NULL OR store_key IS NULL",
    "repeated_key": "unique_entries > 1",
    "missing_stock": "nanvl(inventory_on_hand_qty, NULL) IS NULL",
    "negative_stock": "inventory_on_hand_qty < 0",
    "bad_flag": "out_of_stock_flg IS NULL OR out_of_stock_flg NOT IN (0, 1)",
    "flag_mismatch": "out_of_stock_flg = int(nanvl(inventory_on_hand_qty, NULL) > 0)",
}

# Rows normally arrive the next day, and a week is first published the day after it ends.
EXPECTED_DELAY_DAYS = 1

# Number of reconciliation rows with a null or NaN sales quantity, per ledger row.
_MISSING_QUANTITY_ROWS_SQL = """
    CASE WHEN nanvl(sales_qty, NULL) IS NULL THEN counts + int(sales_lines > 0 AND matches = 0)
         ELSE counts - matches END"""


def reconcile(daily_sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Full outer join daily sales with stock counts, keeping the join keys of both sides.

    Implemented as a left join plus an anti join because Spark cannot split a skewed key in a
    full outer join. Both joins reuse a single scan and aggregation of the sales.
    """
    stock_counts = inventory.selectExpr(
        "cal_dt",
        *[f"{name} AS inventory_{name}" for name in PRODUCT_STORE_KEY],
        *STOCK_COLUMNS,
    )
    # With plain equality, Spark would add a null-key filter to this join, forcing a separate scan.
    join_condition = F.expr(
        """xxhash64(cal_dt, bigint(inventory_prod_key), bigint(inventory_store_key))
             = xxhash64(trans_dt, bigint(prod_key), bigint(store_key))
           AND (cal_dt = trans_dt AND inventory_prod_key = prod_key
                AND inventory_store_key = store_key) <=> true"""
    )
    counts_with_sales = stock_counts.join(daily_sales, join_condition, "left").select(
        *SALES_DAY_KEY, *stock_counts.columns[:3], *SALES_MEASURES, *STOCK_COLUMNS
    )
    inventory_keys = inventory.select(DAY_KEY).distinct().toDF(*SALES_DAY_KEY)
    unmatched_sales = daily_sales.join(inventory_keys, SALES_DAY_KEY, "left_anti")
    return counts_with_sales.unionByName(unmatched_sales, allowMissingColumns=True)


def find_duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    """Return exact duplicate sales lines with their copy count and excess sales amount.

    Lines that share only a receipt and line number are not duplicates.
    """
    column_types = FEED_COLUMNS["sales"]

    def count_duplicates(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*column_types)
            .agg(F.count("*").alias("copies"))
            .filter("copies > 1")
        )

    # Spark normalizes double grouping keys, so partitioning by one would add a second shuffle.
    partition_cols = [
        name for name, sql_type in column_types.items() if sql_type != "double"
    ]
    excess_amt = as_money("coalesce(sales_amt, 0) * (copies - 1)")
    return summarize_by(sales, partition_cols, count_duplicates).withColumn(
        "excess_amt", excess_amt
    )


def missing_sales_rate(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row with the ratio of reconciled rows missing a sales quantity to stock counts."""
    return (
        day_ledger(sales, inventory)
        .agg(
            sum_or_zero(_MISSING_QUANTITY_ROWS_SQL).alias("rows_without_sales"),
            sum_or_zero("counts").alias("inventory_rows"),
        )
        .withColumn(
            "missing_sales_rate", safe_divide("rows_without_sales", "inventory_rows")
        )
    )


def check_missing_week_end_stock(positions: DataFrame, fact: DataFrame) -> DataFrame:
    """Return one row with the expected and observed rates of fact rows missing closing stock.

    The expected rate is derived from the number of Saturday stock counts. The rates match unless
    counts are duplicated or have no quantity.
    """
    return (
        fact.selectExpr(
            "count(*) AS fact_rows", "count_if(eow_stock_level IS NULL) AS open_rows"
        )
        .withColumn("saturday_rows", row_count(filter_by_weekday(positions)))
        .select(
            "fact_rows",
            "saturday_rows",
            (1 - safe_divide("saturday_rows", "fact_rows")).alias("expected_rate"),
            safe_divide("open_rows", "fact_rows").alias("observed_rate"),
        )
    )


def audit_sources(
    sales: DataFrame,
    inventory: DataFrame,
    calendar: DataFrame,
    product: DataFrame,
    store: DataFrame,
) -> DataFrame:
    """Profile the day ledger and return one row of metrics that inform the fact table's design.

    Large feeds are shuffled once: each ledger partition holds all rows of its product-store
    pairs, so the weekly aggregation reuses that partitioning.
    """
    agg_exprs = {
        "sales_rows": "sum(sales_lines)",
        "inventory_rows": "sum(counts)",
        "daily_sales_rows": "count_if(sales_lines > 0)",
        "rows_without_sales": f"sum({_MISSING_QUANTITY_ROWS_SQL})",
        "repeated_keys": "count_if(counts > 1)",
        "saturday_rows": f"sum(counts) FILTER (WHERE day_of_wk_num = {WEEK_END_DAY})",
        "fact_rows": "int(sum(counts) > 0)",
    }
    return (
        attach_calendar(day_ledger(sales, inventory), calendar)
        .groupBy(FACT_KEY)
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()])
        .agg(*[sum_or_zero(name).alias(name) for name in agg_exprs])
        .withColumn("grid_rows", grid_size(calendar, product, store))
        .select(
            "sales_rows",
            "inventory_rows",
            "daily_sales_rows",
            safe_divide("rows_without_sales", "inventory_rows").alias(
                "missing_sales_rate"
            ),
            "repeated_keys",
            "fact_rows",
            (1 - safe_divide("saturday_rows", "fact_rows")).alias(
                "missing_saturday_rate"
            ),
            "grid_rows",
            safe_divide("fact_rows", "grid_rows").alias("grid_coverage"),
        )
    )


def derived_missing_rates(positions: DataFrame) -> DataFrame:
    """Compute null/NaN rates of derived measures in ``distinct_positions`` and the fact table.

    The price is checked before it is zero-filled. Both stages share one aggregation, so the
    positions are computed only once.
    """
    daily_cols = ["eow_stock_level", "eow_stock_on_order"]
    weekly_cols = [*daily_cols, "avg_sales_price", "weeks_on_hand_stock_can_supply"]
    measures = weekly_aggregates()
    weekly_df = positions.groupBy(FACT_KEY).agg(
        F.sum("copies").alias("counts"),
        *[
            F.expr(f"sum(copies * {_null_or_nan_flag(name)}) AS missing_{name}")
            for name in daily_cols
        ],
        *[measures[name].alias(name) for name in weekly_cols],
    )
    metric_specs = [
        ("daily", name, "sum(counts)", f"missing_{name}") for name in daily_cols
    ]
    metric_specs += [
        ("fact", name, "count(*)", _null_or_nan_flag(name)) for name in weekly_cols
    ]
    report_structs = [
        f"""struct('{stage}' AS stage, '{name}' AS column_name, coalesce({count_expr}, 0) AS row_count,
                   try_divide(sum({missing_expr}), {count_expr}) AS missing_rate)"""
        for stage, name, count_expr, missing_expr in metric_specs
    ]
    return weekly_df.agg(F.array(*map(F.expr, report_structs)).alias("reports")).select(
        F.inline("reports")
    )


def zero_fill_audit(
    daily_sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count missing values per daily position and fact column, before and after each zero fill.

    The stages are ``joined`` and ``filled`` for the sales totals, ``position`` for the daily
    measures, and ``fact_unfilled`` and ``fact`` for the price. Each stage adds a missing-value flag
    per column. The flags are aggregated with the fact table, so all five stages take a single pass.
    """
    flags_by_stage: dict[str, dict[str, str]] = {}

    def add_missing_flags(df: DataFrame, stage: str, columns: list[str]) -> DataFrame:
        flags_by_stage[stage] = {name: f"missing_{stage}_{name}" for name in columns}
        flag_exprs = {
            flag: is_missing(df.schema[name])
            for name, flag in flags_by_stage[stage].items()
        }
        return df.withColumns(
            {flag: expr.cast("int") for flag, expr in flag_exprs.items()}
        )

    joined_cols = [
        *DAY_KEY,
        *SALES_MEASURES,
        *STOCK_COLUMNS,
        "day_of_wk_num",
        "yr_wk_num",
    ]
    daily_df = add_missing_flags(
        attach_calendar(join_sales(inventory, daily_sales), calendar),
        "joined",
        joined_cols,
    )
    daily_df = add_missing_flags(fill_missing_sales(daily_df), "filled", joined_cols)
    daily_df = add_missing_flags(
        daily_df.withColumns(daily_measures()),
        "position",
        [*joined_cols, *daily_measures()],
    )
    row_counts = dict.fromkeys(flags_by_stage, sum_or_zero("positions"))

    daily_df = daily_df.withColumn("copies", F.lit(1))
    weekly_df = daily_df.groupBy(FACT_KEY).agg(
        F.count("*").alias("positions"),
        *[
            F.sum(flag).alias(flag)
            for stage_flags in flags_by_stage.values()
            for flag in stage_flags.values()
        ],
        *[measure.alias(name) for name, measure in weekly_aggregates().items()],
    )
    weekly_df = add_missing_flags(weekly_df, "fact_unfilled", list(FACT_COLUMNS))
    weekly_df = add_missing_flags(
        fill_missing_price(weekly_df), "fact", list(FACT_COLUMNS)
    )

    report_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(name).alias("column_name"),
            row_counts.get(stage, F.count("*")).alias("row_count"),
            sum_or_zero(flag).alias("missing_count"),
        )
        for stage, stage_flags in flags_by_stage.items()
        for name, flag in stage_flags.items()
    ]
    report = weekly_df.agg(F.array(*report_structs).alias("reports")).select(
        F.inline("reports")
    )
    return report.withColumn("missing_rate", safe_divide("missing_count", "row_count"))


def _null_or_nan_flag(col_name: str) -> str:
    return f"int(nanvl({col_name}, NULL) IS NULL)"


def orphan_keys(df: DataFrame, dimension_keys: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign key values in ``df`` that are null or missing from their dimension.

    ``dimension_keys`` maps each foreign key column to a single-column DataFrame of valid keys.
    Each check reads only its own key column and aggregates to distinct values before the join.
    """
    reports = [
        df.groupBy(name)
        .agg(F.count("*").alias("row_count"), F.min("load_dt").alias("first_load_dt"))
        .join(valid_keys.toDF(name), name, "left_anti")
        .select(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("key_value"),
            "row_count",
            "first_load_dt",
        )
        for name, valid_keys in dimension_keys.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def revenue_tie_out(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Reconcile weekly revenue: source - sales with no stock count + join duplicates = fact."""
    return (
        attach_calendar(
            day_ledger(sales, inventory).filter("sales_lines > 0"), calendar
        )
        .groupBy("yr_wk_num", "matches")
        .agg(F.sum("sales_amt").alias("sales_amt"))
        .groupBy("yr_wk_num")
        .agg(
            money_sum("sales_amt").alias("source_amt"),
            money_sum("if(matches = 0, sales_amt, 0)").alias("dropped_amt"),
            money_sum("sales_amt * greatest(matches - 1, 0)").alias("repeated_amt"),
            money_sum("sales_amt * matches").alias("fact_amt"),
        )
    )


def store_data_gaps(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Report product-days present in only one feed and the missing Saturday rate, per store."""
    day_count_exprs = {
        "counted_days": "count_if(counts > 0)",
        "days_without_sales": "count_if(sales_lines = 0)",
        "days_without_count": "count_if(counts = 0)",
    }
    weekly_df = (
        attach_calendar(product_days(sales, inventory), calendar)
        .groupBy(FACT_KEY)
        .agg(
            *[F.expr(f"{expr} AS {name}") for name, expr in day_count_exprs.items()],
            F.expr(
                f"count_if(counts > 0 AND day_of_wk_num = {WEEK_END_DAY}) AS saturdays"
            ),
        )
        .selectExpr("*", "yr_wk_num IS NOT NULL AND counted_days > 0 AS in_fact")
    )
    return weekly_df.groupBy("store_key").agg(
        *[F.sum(name).alias(name) for name in day_count_exprs],
        F.count_if("in_fact").alias("fact_rows"),
        F.expr(
            "avg(int(saturdays = 0)) FILTER (WHERE in_fact) AS missing_saturday_rate"
        ),
    )


def validate_stock_counts(inventory: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add ``broken_rules``, listing the ``COUNT_RULES`` each row violates (empty if valid).

    ``duplicates`` is the result of ``duplicate_keys`` for the inventory table.
    """
    violation_exprs = [
        F.expr(f"if({predicate}, '{name}', NULL)")
        for name, predicate in COUNT_RULES.items()
    ]
    return lookup_join(inventory, duplicates, DAY_KEY).select(
        *inventory.columns, F.concat_ws(",", *violation_exprs).alias("broken_rules")
    )


def arrival_delays(df: DataFrame, date_col: str) -> DataFrame:
    """Summarize the delay in days from business date (``date_col``) to load date, per store.

    The percentile is exact, computed from a histogram with one row per distinct delay.
    """
    store_window = Window.partitionBy("store_key")
    histogram = (
        df.filter(filled(date_col))
        .groupBy("store_key", F.datediff("load_dt", date_col).alias("delay"))
        .agg(F.count("*").alias("arrivals"))
        .withColumns(
            {
                "arrived": F.sum("arrivals").over(store_window.orderBy("delay")),
                "expected": F.sum("arrivals").over(store_window),
            }
        )
    )
    return histogram.groupBy("store_key").agg(
        F.sum("arrivals").alias("row_count"),
        F.expr(f"sum(if(delay > {EXPECTED_DELAY_DAYS}, arrivals, 0)) AS late_rows"),
        F.expr("sum(if(delay < 0, arrivals, 0)) AS future_rows"),
        F.expr(
            "min(delay) FILTER (WHERE arrived * 100 >= expected * 99) AS p99_delay_days"
        ),
        F.max("delay").alias("max_delay_days"),
    )


def fact_restatements(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return fact rows added or restated by late-arriving data after their week was published.

    Rows are flagged as on time or late, so original and final revenue are computed in one pass.
    """
    week_end_date = F.max("cal_dt").over(Window.partitionBy("yr_wk_num"))
    week_lookup = calendar.filter(filled("yr_wk_num")).select(
        "cal_dt", "yr_wk_num", week_end_date.alias("week_end_dt")
    )
    is_on_time = f"datediff(load_dt, week_end_dt) <= {EXPECTED_DELAY_DAYS}"
    daily_df = (
        union_feeds(sales, inventory)
        .filter(filled(*PRODUCT_STORE_KEY))
        .join(week_lookup, "cal_dt")
        .groupBy("cal_dt", *FACT_KEY)
        .agg(
            F.count_if("is_count").alias("counts"),
            F.sum("sales_amt").alias("amount"),
            F.expr(f"count_if(is_count AND {is_on_time}) AS first_counts"),
            F.expr(f"sum(sales_amt) FILTER (WHERE {is_on_time}) AS first_amount"),
        )
        .filter("counts > 0")
    )
    first_amt = (
        "if(sum(first_counts) > 0, coalesce(sum(first_amount * first_counts), 0), NULL)"
    )
    return (
        daily_df.groupBy(FACT_KEY)
        .agg(
            as_money(first_amt).alias("first_amt"),
            money_sum("amount * counts").alias("final_amt"),
        )
        .filter("first_amt IS DISTINCT FROM final_amt")
        .selectExpr("*", "if(first_amt IS NULL, 'added', 'restated') AS change_type")
    )


def cleaning_impact(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compare weekly fact revenue before and after deduplicating sales lines and stock counts.

    Sales lines are duplicates if they match on every column other than the load date.
    """
    deduplicated_sales = (
        sales.groupBy(*FEED_COLUMNS["sales"])
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            *SALES_DAY_KEY, "sales_amt", "sales_amt * (copies - 1) AS resent_amt"
        )
    )
    daily_df = (
        union_feeds(deduplicated_sales.filter(filled(*SALES_DAY_KEY)), inventory)
        .groupBy(DAY_KEY)
        .agg(
            F.count_if("is_count").alias("counts"),
            sum_or_zero("sales_amt").alias("once"),
            sum_or_zero("resent_amt").alias("resent"),
        )
        .filter("counts > 0")
    )
    return (
        attach_calendar(daily_df, calendar)
        .groupBy("yr_wk_num")
        .agg(
            money_sum("(once + resent) * counts").alias("published_amt"),
            money_sum("resent").alias("resent_lines_amt"),
            money_sum("(once + resent) * (counts - 1)").alias("repeated_counts_amt"),
            money_sum("once").alias("clean_amt"),
        )
    )
