"""Forecast a year of monthly revenue per category from growth and seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstar.functions.numbers import is_finite
from tillstar.reports.trends import monthly_revenue
from tillstar.sources.scratch import stage
from tillstar.warehouse.star import Star

# Shrinkage weight for a category's own growth and seasonality, which are noisy with only a few years
# of data. The remaining weight goes to the estimate pooled across all categories.
_CATEGORY_WEIGHT = 0.25


def forecast_latest_year(star: Star) -> DataFrame:
    """Forecast the latest year's monthly revenue from prior years, alongside actuals and a historical mean baseline.

    Growth is the median year-over-year ratio of monthly revenue, so a late-year peak is not mistaken
    for a trend. Each prior year is projected to the latest at that rate, and each month uses the median
    projection. Medians keep a single outlier month from distorting the forecast.
    """
    over_category = "OVER (PARTITION BY category)"
    over_month = "OVER (PARTITION BY month_start)"
    over_period = "OVER (PARTITION BY month_start, years_ago)"
    training_filter = "FILTER (WHERE years_ago > 0)"
    projection = "revenue * exp(growth * years_ago)"
    pooled_seasonality = (
        f"coalesce(try_divide(sum(projected) {over_month}, sum(level) {over_month}), 1)"
    )
    return (
        _zero_fill_monthly_revenue(star)
        .selectExpr(
            "*",
            "lag(revenue) OVER (PARTITION BY category, month_start ORDER BY years_ago DESC) AS earlier",
        )
        .selectExpr(
            "*",
            "IF(years_ago > 0 AND revenue > 0 AND earlier > 0, double(revenue) / earlier, NULL) AS ratio",
        )
        .selectExpr(
            "*",
            f"median(ln(ratio)) {over_category} AS own",
            f"count(ratio) {over_category} AS n_ratios",
        )
        .selectExpr(
            "*",
            f"coalesce(try_divide(sum(own * n_ratios) {over_period}, sum(n_ratios) {over_period}), 0) AS usual",
        )
        .selectExpr(
            "*", f"{_shrink_to_pooled('coalesce(own, usual)', 'usual')} AS growth"
        )
        .groupBy("category", "month_start")
        .agg(
            expr("double(sum(revenue) FILTER (WHERE years_ago = 0)) AS actual_revenue"),
            expr(f"sum(revenue) {training_filter} AS total"),
            expr(f"count(*) {training_filter} AS n_years"),
            expr(
                f"median({projection}) FILTER (WHERE years_ago > 0 AND {is_finite(projection)}) AS projected"
            ),
        )
        .selectExpr("*", f"avg(projected) {over_category} AS level")
        .selectExpr(
            "*",
            f"double(sum(total) {over_category}) / sum(n_years) {over_category} AS baseline_revenue",
        )
        .selectExpr(
            "category",
            "month_start",
            "actual_revenue",
            "baseline_revenue",
            f"round({_shrink_to_pooled('coalesce(projected, level)', f'level * {pooled_seasonality}')}, 2) AS forecast_revenue",
        )
    )


def _shrink_to_pooled(category_estimate: str, pooled_estimate: str) -> str:
    return f"{_CATEGORY_WEIGHT} * {category_estimate} + {1 - _CATEGORY_WEIGHT} * {pooled_estimate}"


def _zero_fill_monthly_revenue(star: Star) -> DataFrame:
    """Return the revenue ``years_ago`` years before each month of the latest year, with zero for months without sales.

    Categories that first appear in the latest year have no training data and are excluded.
    """
    revenue_by_month = stage(
        monthly_revenue(star, "category").where("category IS NOT NULL")
    )
    date_range = revenue_by_month.selectExpr(
        "struct(min(month_start) AS first, year(max(month_start)) AS latest)"
    ).scalar()
    month_sequence = (
        "sequence(span.first, make_date(span.latest, 12, 1), INTERVAL 1 MONTH)"
    )
    date_spine = (
        revenue_by_month.groupBy("category")
        .agg(expr("year(min(month_start)) AS first_year"))
        .withColumn("span", date_range)
        .where("first_year < span.latest")
        .selectExpr("*", f"explode({month_sequence}) AS month_start")
    )
    return date_spine.join(
        revenue_by_month, ["category", "month_start"], "left"
    ).selectExpr(
        "category",
        "make_date(span.latest, month(month_start), 1) AS month_start",
        "span.latest - year(month_start) AS years_ago",
        "coalesce(revenue, 0) AS revenue",
    )
