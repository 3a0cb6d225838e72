"""Inventory replenishment: reorders, inter-store transfers and delivery performance."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.functions.values import filled, is_positive, month_start
from shelfledger.operators.calendar import filter_by_weekday
from shelfledger.operators.ledger import counted_days, product_days
from shelfledger.operators.stock import store_product_window
from shelfledger.schemas import DAY_KEY, DAYS_PER_WEEK, PRODUCT_STORE_KEY


def week_end_cover(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame, demand_weeks: int = 4
) -> DataFrame:
    """Return ``stock``, ``on_order`` and trailing ``weekly_demand`` per end-of-week count."""
    closing_counts = inventory.join(filter_by_weekday(calendar), "cal_dt", "left_semi")
    trailing_window = store_product_window().rangeBetween(
        1 - demand_weeks * DAYS_PER_WEEK, 0
    )
    weekly_demand = (
        F.greatest(F.sum("units").over(trailing_window), F.lit(0)) / demand_weeks
    )
    return (
        product_days(sales, closing_counts)
        .select(*DAY_KEY, "stock", "on_order", weekly_demand.alias("weekly_demand"))
        .filter(filled("stock"))
    )


def reorder_alerts(stock_cover: DataFrame) -> DataFrame:
    """Return ``week_end_cover`` rows where stock plus open orders is below one week of demand."""
    return stock_cover.filter(
        "weekly_demand > 0 AND weekly_demand > stock + on_order"
    ).selectExpr(
        "*",
        "weekly_demand - stock - on_order AS shortfall_qty",
        "stock / weekly_demand AS weeks_of_supply",
    )


def stock_transfer_plan(stock_cover: DataFrame, reserve_weeks: int = 2) -> DataFrame:
    """Allocate stock above ``reserve_weeks`` of demand to stores with less than a week's supply.

    Surpluses and shortfalls are each summed cumulatively, largest first. Every interval between
    consecutive cumulative totals maps to one source and one destination store, and its length is
    the transfer quantity. This needs only one row per store and avoids a self-join.
    """
    imbalances = stock_cover.selectExpr(
        *DAY_KEY,
        f"""stack(2, true, stock - {reserve_weeks} * weekly_demand, false, weekly_demand - stock)
            AS (gives, quantity)""",
    ).filter("quantity > 0")

    product_day_window = Window.partitionBy("cal_dt", "prod_key")
    priority_window = product_day_window.orderBy(F.desc("quantity"), "store_key")
    running_surplus = F.sum(F.expr("if(gives, quantity, 0)")).over(priority_window)
    running_shortfall = F.sum(F.expr("if(gives, 0, quantity)")).over(priority_window)

    reverse_window = product_day_window.orderBy(F.desc("line_end"), "gives")
    from_store = F.last(F.expr("if(gives, store_key, NULL)"), ignorenulls=True).over(
        reverse_window
    )
    to_store = F.last(F.expr("if(gives, NULL, store_key)"), ignorenulls=True).over(
        reverse_window
    )
    return (
        imbalances.withColumn(
            "line_end",
            F.when(F.col("gives"), running_surplus).otherwise(running_shortfall),
        )
        .select(
            "cal_dt",
            "prod_key",
            from_store.alias("from_store_key"),
            to_store.alias("to_store_key"),
            (F.col("line_end") - F.lead("line_end", 1, 0.0).over(reverse_window)).alias(
                "transfer_qty"
            ),
        )
        .filter(filled("from_store_key", "to_store_key") & F.expr("transfer_qty > 0"))
    )


def promised_deliveries(inventory: DataFrame) -> DataFrame:
    """Return observed ``open_days``, and ``delay`` if late, per product, store and due date."""
    return (
        inventory.filter(filled(*DAY_KEY, "next_delivery_dt"))
        .filter(is_positive("inventory_on_order_qty"))
        .groupBy(*PRODUCT_STORE_KEY, "next_delivery_dt")
        .agg(F.min("cal_dt").alias("first_open"), F.max("cal_dt").alias("last_open"))
        .selectExpr(
            *PRODUCT_STORE_KEY,
            "next_delivery_dt",
            "datediff(last_open, first_open) + 1 AS open_days",
            "nullif(greatest(datediff(last_open, next_delivery_dt) + 1, 0), 0) AS delay",
        )
    )


def delivery_reliability(inventory: DataFrame) -> DataFrame:
    """Aggregate promised deliveries and their delays per store and due month.

    A delivery is late if its order is still open on or after the due date.
    """
    return (
        promised_deliveries(inventory)
        .groupBy("store_key", month_start("next_delivery_dt"))
        .agg(
            F.count("*").alias("deliveries"),
            F.count("delay").alias("late_deliveries"),
            F.avg("delay").alias("mean_delay_days"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def reorder_points(
    sales: DataFrame, inventory: DataFrame, service_level_pct: int = 95
) -> DataFrame:
    """Compute the reorder point per product and store for the given cycle service level.

    Demand is measured on in-stock days only, since stock-outs censor it. Safety stock covers the
    variance of both demand and lead time, assuming their combined effect is normally distributed.

    Every product-store pair with an inventory count gets a row. ``lead_source`` identifies the
    orders used to estimate lead time: ``shelf`` (the pair's own), falling back to ``store`` and
    then ``chain``. Metrics are null when there are no in-stock days or no orders at all.
    """
    in_stock_units = F.expr("if(is_out, NULL, gross_units)")
    demand = (
        counted_days(sales, inventory)
        .groupBy(PRODUCT_STORE_KEY)
        .agg(
            F.avg(in_stock_units).alias("daily_units"),
            F.var_pop(in_stock_units).alias("units_var"),
        )
    )
    orders = promised_deliveries(inventory)

    def aggregate_lead_time(source: str) -> Column:
        return F.struct(
            F.lit(source).alias("lead_source"),
            F.avg("open_days").alias("lead_days"),
            F.var_pop("open_days").alias("lead_var"),
        )

    chain_lead_time = orders.agg(
        F.when(F.count("*") > 0, aggregate_lead_time("chain"))
    ).scalar()
    for source, keys in {"shelf": PRODUCT_STORE_KEY, "store": ["store_key"]}.items():
        lead_times = orders.groupBy(keys).agg(aggregate_lead_time(source).alias(source))
        demand = demand.join(lead_times, keys, "left")
    demand_stddev = F.expr(
        "sqrt(lead_days * units_var + daily_units * daily_units * lead_var)"
    )
    return (
        demand.withColumn("lead", F.coalesce("shelf", "store", chain_lead_time))
        .select(*PRODUCT_STORE_KEY, "daily_units", "units_var", "lead.*")
        .withColumn(
            "safety_stock",
            NormalDist().inv_cdf(service_level_pct / 100) * demand_stddev,
        )
        .selectExpr("*", "daily_units * lead_days + safety_stock AS reorder_point")
        .drop("units_var", "lead_var")
    )
