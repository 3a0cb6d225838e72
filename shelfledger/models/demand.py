"""Weekly demand per product and store: smoothing, forecasting and price elasticity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.functions.values import (
    filled,
    finite_or_null,
    is_positive,
    safe_divide,
    sum_or_zero,
    nan_to_null,
)
from shelfledger.models.fitting import fit_linear
from shelfledger.operators.calendar import filter_to_calendar_weeks, week_numbers
from shelfledger.operators.joins import with_attributes
from shelfledger.operators.ledger import union_feeds
from shelfledger.schemas import DAYS_PER_WEEK, FACT_KEY, PRODUCT_STORE_KEY, WEEK_END_DAY
from shelfledger.sources.workspace import materialize

# Lookback window sizes for forecast features, in weeks with an inventory count.
HORIZONS = {"last": 1, "month": 4, "quarter": 13}
# Demand classification thresholds (Syntetos, Boylan and Croston, 2005): the average demand
# interval in weeks, and the squared coefficient of variation of demand size.
REGULAR_INTERVAL = 1.32
STEADY_VARIATION = 0.49
# With less price variation than this, a slope would only fit rounding noise.
MIN_PRICE_VARIATION = 1e-6


def weekly_demand(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate units sold and inventory flags per product, store and week with an inventory count.

    Unlike the fact table, this includes each sale once, even if its day has no inventory count.
    """
    return (
        filter_to_calendar_weeks(
            union_feeds(sales, inventory).filter(filled(*PRODUCT_STORE_KEY)), calendar
        )
        .groupBy(FACT_KEY)
        .agg(
            sum_or_zero(nan_to_null("sales_qty")).alias("units"),
            F.expr("bool_or(out_of_stock_flg <=> 1) AS had_stockout"),
            F.expr("bool_or(promotion_flg <=> true) AS promoted"),
            F.expr("datediff(max(cal_dt), min(cal_dt)) + 1 AS trading_days"),
            F.max("day_of_wk_num").alias("last_weekday"),
            F.bool_or("is_count").alias("counted"),
        )
        .filter("counted")
        .drop("counted")
    )


def smoothed_demand(demand: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smooth ``weekly_demand`` without letting stock-out weeks lower the level.

    The recurrence is sequential, so it folds over an array of weeks per product-store pair. The
    array size is bounded by the calendar.
    """

    def append_level(levels, week):
        prev_level = F.try_element_at(levels, F.lit(-1))
        level = (
            F.when(prev_level.isNull(), week.units)
            .when(week.had_stockout & (week.units < prev_level), prev_level)
            .otherwise((1 - alpha) * prev_level + alpha * week.units)
        )
        return F.concat(levels, F.array(level))

    week = F.expr("struct(yr_wk_num, greatest(units, 0) AS units, had_stockout)")
    return (
        demand.groupBy(PRODUCT_STORE_KEY)
        .agg(F.sort_array(F.collect_list(week)).alias("week"))
        .withColumn(
            "demand_level",
            F.aggregate("week", F.array().cast("array<double>"), append_level),
        )
        .selectExpr(
            *PRODUCT_STORE_KEY,
            "inline(arrays_zip(week, demand_level)) AS (week, demand_level)",
        )
        .select(
            "week.yr_wk_num",
            *PRODUCT_STORE_KEY,
            "week.units",
            "week.had_stockout",
            "demand_level",
        )
    )


def demand_patterns(demand: DataFrame) -> DataFrame:
    """Classify each product-store pair by demand frequency and variability in in-stock weeks.

    Smooth demand can be forecast; intermittent and lumpy demand is better served by safety stock.
    Pairs without in-stock sales get the pattern ``none``, or ``unknown`` if every week had a
    stock-out.
    """
    return (
        demand.selectExpr(
            "*", "if(units > 0 AND NOT had_stockout, units, NULL) AS sold"
        )
        .groupBy(PRODUCT_STORE_KEY)
        .agg(
            F.expr("count_if(NOT had_stockout) AS weeks"),
            safe_divide("count_if(NOT had_stockout)", "count(sold)").alias(
                "weeks_per_sale"
            ),
            safe_divide("var_pop(sold)", "avg(sold) * avg(sold)").alias(
                "size_variation"
            ),
        )
        .selectExpr(
            "*",
            f"""CASE WHEN weeks = 0 THEN 'unknown' WHEN weeks_per_sale IS NULL THEN 'none'
                WHEN weeks_per_sale < {REGULAR_INTERVAL}
                  THEN if(size_variation < {STEADY_VARIATION}, 'smooth', 'erratic')
                ELSE if(size_variation < {STEADY_VARIATION}, 'intermittent', 'lumpy')
                END AS pattern""",
        )
    )


def backtest_forecast(
    demand: DataFrame, calendar: DataFrame, first_test_week: int
) -> DataFrame:
    """Forecast weekly units from ``first_test_week`` on, with the prior week as a naive baseline.

    A single regression is trained on earlier weeks across all product-store pairs. Its features
    are the sales, promotion and stock-out rates over three lookback windows, whether activity
    stopped early in the prior week, and whether the target week is promoted. A log transform
    limits the effect of bulk orders, and high-volume pairs get more weight because their errors
    matter more. Infinite unit values are treated as missing.
    """
    window = Window.partitionBy(PRODUCT_STORE_KEY).orderBy("week_no")
    lag_columns = {
        "naive_units": F.lag("units").over(window),
        "previous_week_no": F.lag("week_no").over(window),
        "fell_silent": F.lag("last_weekday").over(window) < WEEK_END_DAY - 1,
    }
    features = ["promoted", "fell_silent"]
    for name, weeks in HORIZONS.items():
        lookback = window.rowsBetween(-weeks, -1)
        units, days = (
            F.sum(column).over(lookback) for column in ("net_units", "trading_days")
        )
        lag_columns[f"{name}_rate"] = F.log1p(DAYS_PER_WEEK * units / days)
        lag_columns[f"{name}_promoted"] = F.avg(F.expr("int(promoted)")).over(lookback)
        lag_columns[f"{name}_out"] = F.avg(F.expr("int(had_stockout)")).over(lookback)
        features += [f"{name}_rate", f"{name}_promoted", f"{name}_out"]

    examples = materialize(
        demand.join(week_numbers(calendar), "yr_wk_num")
        .withColumn("net_units", finite_or_null("greatest(units, 0)"))
        .withColumns(lag_columns)
        .filter("previous_week_no = week_no - 1"),
        "forecast-examples",
    )
    is_test = F.col("yr_wk_num") >= first_test_week
    train_df = examples.filter(~is_test & filled("net_units"))
    if train_df.isEmpty():
        log_units = F.col("month_rate")
    else:
        volume_weight = "exp(coalesce(quarter_rate, 0))"
        log_units = fit_linear(
            train_df, "log1p(net_units)", features, weight=volume_weight
        )
    forecast = F.greatest(F.expm1(log_units), F.lit(0.0))
    return examples.filter(is_test).select(
        *FACT_KEY,
        F.col("units").alias("actual_units"),
        "naive_units",
        forecast.alias("forecast_units"),
    )


def price_elasticity(
    sales: DataFrame, calendar: DataFrame, product: DataFrame
) -> DataFrame:
    """Regress log weekly units on log price per category, with product-store fixed effects.

    Demeaning within each pair avoids mistaking cheap best sellers for a price effect. The slope
    only needs each pair's centred moments, so the regression reduces to three aggregations.
    """
    valid_sales = sales.filter(
        filled(*PRODUCT_STORE_KEY) & is_positive("sales_qty") & F.expr("sales_amt > 0")
    )
    pair_stats = (
        filter_to_calendar_weeks(valid_sales, calendar, "trans_dt")
        .groupBy(FACT_KEY)
        .agg(
            F.expr("ln(sum(sales_qty)) AS log_units"),
            F.expr("ln(double(sum(sales_amt)) / sum(sales_qty)) AS log_price"),
        )
        .groupBy(PRODUCT_STORE_KEY)
        .agg(
            F.count("*").alias("weeks"),
            F.regr_sxy("log_units", "log_price").alias("covariation"),
            F.regr_sxx("log_units", "log_price").alias("variation"),
        )
    )
    variation = F.sum("variation")
    slope = F.when(variation >= MIN_PRICE_VARIATION, F.sum("covariation") / variation)
    return (
        with_attributes(pair_stats, product, "prod_key", "category_name")
        .groupBy("category_name")
        .agg(
            F.sum("weeks").alias("observations"),
            F.count("*").alias("pair_count"),
            slope.alias("elasticity"),
        )
    )
