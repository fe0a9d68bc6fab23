"""Report queries over the star schema stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.reports import cubes, customers, drivers, estimates, products, trends
from tillstar.sources.scratch import scratch_path, stage_result
from tillstar.sources.tables import replace_table
from tillstar.warehouse.star import read_star


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue percentages for the category, region and segment pie charts."""
    return cubes.revenue_share(read_star(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall, region, state and city totals for map drill-downs."""
    return cubes.geography_rollup(read_star(spark, data_dir))


def dashboard_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute exact metrics for all combinations of the four filters, so filtering needs no fact table scan."""
    return cubes.build_filter_cube(read_star(spark, data_dir))


def quarterly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's share of category revenue across all years."""
    return trends.quarterly_seasonality(read_star(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sub-category's revenue growth relative to its previous month with sales."""
    return trends.month_over_month(read_star(spark, data_dir))


def region_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by yearly revenue, with the gap to the top region and the year-over-year rank change."""
    return trends.region_ranks(read_star(spark, data_dir))


def daily_revenue_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per region and calendar day, with a 28-day moving average and year-to-date total."""
    return trends.daily_running_revenue(read_star(spark, data_dir))


def revenue_trend_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slope and direction of the linear trend in monthly revenue per region and category."""
    return trends.trend_direction(read_star(spark, data_dir))


def loss_making_sub_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sub-categories with a negative profit margin."""
    return products.low_margin_sub_categories(read_star(spark, data_dir))


def discount_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin and share of loss-making lines per sub-category and discount level."""
    return products.discount_profitability(read_star(spark, data_dir))


def top_products_loose_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by profit, grouping names case- and accent-insensitively."""
    return products.top_products_loose_names(read_star(spark, data_dir))


def top_products_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by profit in each state, for inventory planning."""
    return products.top_products_per_state(read_star(spark, data_dir))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by descending revenue, with the cumulative share to identify the long tail."""
    return products.revenue_pareto(read_star(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift, as bundle candidates."""
    return stage_result(
        spark, lambda: products.co_purchase_pairs(read_star(spark, data_dir))
    )


def co_purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the co-purchase graph; high scores indicate cross-sell potential."""
    return stage_result(
        spark, lambda: products.co_purchase_rank(read_star(spark, data_dir))
    )


def order_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, exact median and maximum order value per segment."""
    return customers.order_value_stats(read_star(spark, data_dir))


def shipping_time_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median, 95th percentile and maximum shipping days per ship mode and region."""
    return customers.shipping_time_stats(read_star(spark, data_dir))


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime metrics per customer, for identifying high-value customers and churn risk."""
    return customers.customer_lifetime_metrics(read_star(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention by monthly cohort and months since first purchase."""
    return customers.cohort_retention(read_star(spark, data_dir))


def approx_distinct_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers from sketches over a cube of year, category and region."""
    return estimates.estimate_distinct_cube(read_star(spark, data_dir))


def approx_sales_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of line sales per sub-category from sketches."""
    return estimates.estimate_sales_percentiles(read_star(spark, data_dir))


def sample_whole_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of about 10% of orders with all their lines, for prototyping reports cheaply."""
    return estimates.sample_orders(read_star(spark, data_dir))


def mergeable_order_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sketches per day and category, then merge them to estimate quarterly order and customer counts."""
    sketches_df = estimates.daily_sketches(read_star(spark, data_dir))
    stored_df = replace_table(
        sketches_df, out_dir or scratch_path(spark, "sketches"), "daily_sketches"
    )
    return estimates.estimate_quarterly_counts(stored_df)


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's yearly revenue change into volume, mix, price and gained or lost products."""
    return drivers.revenue_change_drivers(read_star(spark, data_dir))
