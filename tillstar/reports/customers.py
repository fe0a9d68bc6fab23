"""Customer reports: lifetime value, cohort retention, order value and shipping time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstar.functions.dates import month_start, calendar_month_diff
from tillstar.operators.ordering import add_running_sums
from tillstar.reports.measures import revenue_profit_order_aggs
from tillstar.schema import CUSTOMER
from tillstar.sources.scratch import stage
from tillstar.warehouse.star import Star


def order_value_stats(star: Star) -> DataFrame:
    """Compute the order count, mean lines per order and mean, median and maximum order value per segment.

    The exact median is derived from cumulative counts over a histogram of order values. This avoids
    Spark's ``median``, which collects all of a segment's values in one task.
    """
    histogram_df = (
        star.lines("segment")
        .where("order_id IS NOT NULL AND sales IS NOT NULL")
        .groupBy("segment", "order_id")
        .agg(expr("sum(sales) AS value"), expr("count(*) AS n_lines"))
        .groupBy("segment", "value")
        .agg(expr("count(*) AS n_orders"), expr("sum(n_lines) AS n_lines"))
    )
    lower_median = "min(value) FILTER (WHERE 2 * so_far >= total_so_far)"
    upper_median = "min(value) FILTER (WHERE 2 * so_far > total_so_far)"
    return (
        add_running_sums(histogram_df, ["value"], ["segment"], so_far="n_orders")
        .groupBy("segment")
        .agg(
            expr("sum(n_orders) AS orders"),
            expr("sum(n_lines) / sum(n_orders) AS avg_lines"),
            expr("double(sum(value * n_orders)) / sum(n_orders) AS avg_value"),
            expr(f"double({lower_median} + {upper_median}) / 2 AS median_value"),
            expr("double(max(value)) AS max_value"),
        )
    )


def shipping_time_stats(star: Star) -> DataFrame:
    """Compute the mean, exact median, 95th percentile and maximum shipping days per ship mode and region.

    Null and negative durations count as invalid. The windows run over one row per distinct duration.
    """
    partition_spec = "PARTITION BY ship_mode, region"
    return (
        star.totals("ship_mode", "region", "days_to_ship")
        .selectExpr(
            "ship_mode",
            "region",
            "n_lines",
            "IF(days_to_ship >= 0, days_to_ship, NULL) AS days",
        )
        .selectExpr("*", "IF(days IS NULL, 0, n_lines) AS n_valid")
        .selectExpr(
            "*", f"sum(n_valid) OVER ({partition_spec} ORDER BY days) AS so_far"
        )
        .selectExpr("*", f"sum(n_valid) OVER ({partition_spec}) AS whole")
        .groupBy("ship_mode", "region")
        .agg(
            expr("sum(n_lines) AS n_lines"),
            expr("sum(n_lines - n_valid) AS n_invalid"),
            expr("try_divide(sum(days * n_valid), sum(n_valid)) AS avg_days"),
            expr("min(days) FILTER (WHERE 100 * so_far >= 50 * whole) AS p50_days"),
            expr("min(days) FILTER (WHERE 100 * so_far >= 95 * whole) AS p95_days"),
            expr("max(days) AS max_days"),
        )
    )


def customer_lifetime_metrics(star: Star) -> DataFrame:
    """Compute each customer's order count, revenue, profit, first and last order dates, recency and longest gap.

    Gaps between orders are computed over distinct dates, so each customer has at most one row per calendar day.
    """
    totals_df = star.fact.groupBy("customer_key").agg(*revenue_profit_order_aggs())
    activity_df = (
        star.lines("order_date")
        .where("order_date IS NOT NULL")
        .select("customer_key", "order_date")
        .distinct()
        .selectExpr(
            "*",
            "lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS previous",
        )
        .groupBy("customer_key")
        .agg(
            expr("min(order_date) AS first_order"),
            expr("max(order_date) AS last_order"),
            expr("max(datediff(order_date, previous)) AS longest_gap_days"),
        )
    )
    customers_df = star[CUSTOMER.table].select("customer_key", "customer_id")
    metrics_df = stage(
        customers_df.join(totals_df, "customer_key", "left").join(
            activity_df, "customer_key", "left"
        )
    )
    return metrics_df.withColumn(
        "latest", metrics_df.selectExpr("max(last_order)").scalar()
    ).selectExpr(
        "customer_key",
        "customer_id",
        "coalesce(orders, 0) AS orders",
        "double(coalesce(revenue, 0)) AS revenue",
        "double(coalesce(profit, 0)) AS profit",
        "first_order",
        "last_order",
        "datediff(latest, last_order) AS recency_days",
        "longest_gap_days",
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    return (
        star.lines("customer_key", "order_date")
        .where("order_date IS NOT NULL")
        .selectExpr("customer_key", f"{month_start('order_date')} AS month")
        .distinct()
        .selectExpr(
            "month", "min(month) OVER (PARTITION BY customer_key) AS cohort_month"
        )
        .groupBy(
            "cohort_month",
            expr(f"{calendar_month_diff('month', 'cohort_month')} AS months_since"),
        )
        .agg(expr("count(*) AS active_customers"))
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr("*", "100 * active_customers / cohort_size AS retention_pct")
    )
