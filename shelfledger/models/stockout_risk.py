"""Model the probability that an in-stock product goes out of stock within a forecast horizon."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.functions.values import finite_or_null
from shelfledger.models.fitting import fit_probability
from shelfledger.operators.ledger import counted_days
from shelfledger.operators.stock import store_product_window
from shelfledger.schemas import DAY_KEY
from shelfledger.sources.workspace import materialize

RECENT_COUNTS = 7

# Near 1 with at most a day of supply at the average sales rate, near 0 with more than a week.
_LOW_STOCK_SCORE = "exp(-known_stock / (usual_rate + 0.1) / 3)"

FEATURES = [
    "log1p(known_stock)",
    "log1p(recent_rate)",
    "log1p(usual_rate)",
    _LOW_STOCK_SCORE,
    f"{_LOW_STOCK_SCORE} * int(days_to_delivery <= 1)",
    f"{_LOW_STOCK_SCORE} * int(days_to_delivery > 3)",
    "known_stock IS NULL",
    "out_share",
    "promoted",
    "on_order > 0",
    "days_to_delivery <= 0",
    "days_to_delivery = 1",
    "days_to_delivery = 2",
    "days_to_delivery = 3",
]


def build_stockout_features(
    sales: DataFrame, inventory: DataFrame, horizon_days: int
) -> DataFrame:
    """Build end-of-day point-in-time features and the ``went_out`` label for each in-stock day.

    The label is null if there is no stock count in the next ``horizon_days``.
    """
    window = store_product_window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    rolling_window = window.rowsBetween(1 - RECENT_COUNTS, 0)
    return (
        counted_days(sales, inventory)
        .select(
            *DAY_KEY,
            "is_out",
            "promoted",
            "on_order",
            F.datediff("next_delivery_dt", "cal_dt").alias("days_to_delivery"),
            F.last(finite_or_null("if(stock < 0, 0, stock)"), True)
            .over(cumulative_window)
            .alias("known_stock"),
            F.avg(finite_or_null("gross_units"))
            .over(rolling_window)
            .alias("recent_rate"),
            F.avg(finite_or_null("gross_units"))
            .over(cumulative_window)
            .alias("usual_rate"),
            F.avg(F.expr("int(is_out)")).over(cumulative_window).alias("out_share"),
            F.max("is_out")
            .over(window.rangeBetween(1, horizon_days))
            .alias("went_out"),
        )
        .filter("NOT is_out")
    )


def backtest_stockout_risk(
    sales: DataFrame, inventory: DataFrame, test_start_date: date, horizon_days: int = 3
) -> DataFrame:
    """Train on the days before ``test_start_date`` and score the days from that date onward.

    To avoid label leakage, a training day's entire horizon must end before ``test_start_date``.
    """
    labeled_df = build_stockout_features(sales, inventory, horizon_days).filter(
        "went_out IS NOT NULL"
    )
    examples_df = materialize(labeled_df, "risk-examples")
    train_df = examples_df.filter(
        F.col("cal_dt") < test_start_date - timedelta(days=horizon_days)
    )
    risk = fit_probability(train_df, "went_out", FEATURES)
    return examples_df.filter(F.col("cal_dt") >= test_start_date).select(
        *DAY_KEY, "went_out", risk.alias("risk")
    )
