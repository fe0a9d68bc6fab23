"""Revenue time series. Windows run over aggregates, so the number of calendar periods bounds their size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from tillstar.functions.dates import month_start, calendar_month_diff
from tillstar.functions.numbers import as_doubles, rounded_pct
from tillstar.reports.measures import growth_pct
from tillstar.sources.scratch import stage
from tillstar.warehouse.star import Star

# A change of at most half a cent per month is classified as flat.
_FLAT_SLOPE_THRESHOLD = 0.005


def monthly_revenue(star: Star, *attributes: str) -> DataFrame:
    """Compute exact revenue by ``month_start`` and the given attributes, excluding null order dates."""
    return (
        star.totals("order_date", *attributes)
        .where("order_date IS NOT NULL")
        .groupBy(*attributes, expr(f"{month_start('order_date')} AS month_start"))
        .agg(expr("sum(revenue) AS revenue"))
    )


def quarterly_seasonality(star: Star) -> DataFrame:
    """Compute each calendar quarter's share of category revenue across all years."""
    return (
        star.totals("category", "order_quarter")
        .selectExpr("*", "sum(revenue) OVER (PARTITION BY category) AS whole")
        .selectExpr(
            "category",
            "order_quarter",
            *as_doubles("revenue"),
            f"{rounded_pct('revenue', 'whole')} AS share_pct",
        )
    )


def month_over_month(star: Star, attribute: str = "sub_category") -> DataFrame:
    """Compute monthly revenue and its growth relative to the previous month with sales."""
    window_spec = f"PARTITION BY {attribute} ORDER BY month_start"
    return (
        monthly_revenue(star, attribute)
        .selectExpr("*", f"lag(month_start) OVER ({window_spec}) AS previous_month")
        .selectExpr("*", f"lag(revenue) OVER ({window_spec}) AS previous")
        .selectExpr(
            attribute,
            "month_start",
            *as_doubles("revenue"),
            "previous_month",
            f"{growth_pct('revenue', 'previous')} AS growth_pct",
        )
    )


def region_ranks(star: Star) -> DataFrame:
    """Rank regions by yearly revenue, with the gap to the top region and the year-over-year rank change."""
    window_spec = "PARTITION BY region ORDER BY order_year"
    return (
        star.totals("order_year", "region")
        .where("order_year IS NOT NULL AND region IS NOT NULL AND revenue IS NOT NULL")
        .selectExpr(
            "order_year",
            "region",
            *as_doubles("revenue"),
            "rank() OVER (PARTITION BY order_year ORDER BY revenue DESC) AS revenue_rank",
            "double(max(revenue) OVER (PARTITION BY order_year) - revenue) AS gap_to_leader",
        )
        .selectExpr(
            "*",
            f"IF(lag(order_year) OVER ({window_spec}) + 1L = order_year,"
            f" lag(revenue_rank) OVER ({window_spec}) - revenue_rank, NULL) AS rank_change",
        )
    )


def daily_running_revenue(star: Star) -> DataFrame:
    """Compute zero-filled daily revenue per region, with a trailing 28-day average and year-to-date total."""
    daily_df = stage(
        star.totals("region", "order_date")
        .where("order_date IS NOT NULL")
        .drop("profit", "n_lines")
    )
    date_range = daily_df.selectExpr(
        "sequence(unix_date(min(order_date)), unix_date(max(order_date)))"
    ).scalar()
    date_spine_df = (
        daily_df.select("region")
        .distinct()
        .select("region", explode(date_range).alias("day"))
    )
    return (
        daily_df.union(
            date_spine_df.selectExpr("region", "date_from_unix_date(day)", "0")
        )
        .groupBy("region", "order_date")
        .agg(expr("sum(revenue) AS revenue"))
        .selectExpr(
            "region",
            "order_date",
            *as_doubles("revenue"),
            "double(sum(revenue) OVER (PARTITION BY region ORDER BY order_date ROWS 27 PRECEDING))"
            " / least(row_number() OVER (PARTITION BY region ORDER BY order_date), 28) AS avg_28_days",
            "double(sum(revenue) OVER (PARTITION BY region, year(order_date) ORDER BY order_date)) AS ytd_revenue",
        )
    )


def trend_direction(star: Star) -> DataFrame:
    """Compute the least-squares slope of monthly revenue for each region and category.

    Months without sales count as zero. They add nothing to the sums, so no gap filling is needed.
    Over months 0 to n - 1, the slope is (12 * sum(t * y) - 6 * (n - 1) * sum(y)) / (n**3 - n).
    """
    monthly_df = stage(monthly_revenue(star, "region", "category"))
    month_range = monthly_df.selectExpr(
        "struct(min(month_start) AS first, max(month_start) AS last)"
    ).scalar()
    return (
        monthly_df.withColumn("span", month_range)
        .groupBy("region", "category")
        .agg(
            expr(
                f"max({calendar_month_diff('span.last', 'span.first')}) + 1 AS n_months"
            ),
            expr("coalesce(sum(revenue), 0) AS total"),
            expr(
                f"coalesce(sum({calendar_month_diff('month_start', 'span.first')} * revenue), 0) AS moment"
            ),
        )
        .selectExpr(
            "region",
            "category",
            "n_months",
            "double(total) / n_months AS mean_revenue",
            "try_divide(double(12 * moment - 6 * (n_months - 1) * total), pow(n_months, 3) - n_months) AS slope",
        )
        .selectExpr(
            "*",
            f"CASE WHEN slope > {_FLAT_SLOPE_THRESHOLD} THEN 'up' WHEN slope < -{_FLAT_SLOPE_THRESHOLD} THEN 'down'"
            " WHEN slope IS NOT NULL THEN 'flat' END AS direction",
        )
    )
