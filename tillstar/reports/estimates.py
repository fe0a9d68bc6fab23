"""Approximate aggregations for interactive use. Bounded-size sketches are shuffled instead of rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillstar.functions.sketches import MERGE_GROUP, distinct_estimate, distinct_sketch
from tillstar.schema import FOREIGN_KEYS
from tillstar.warehouse.star import Star

_ESTIMATE_EXPRS = (
    "n_lines",
    f"{distinct_estimate('orders')} AS approx_orders",
    f"{distinct_estimate('customers')} AS approx_customers",
)

# At this size, a KLL sketch has a normalized rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4000


def estimate_distinct_cube(star: Star) -> DataFrame:
    """Estimate distinct orders and customers for every combination of year, category and region.

    ``totalled`` is a bitmask of rolled-up columns: 4 for year, 2 for category and 1 for region. Each line
    is sketched once, and the totals are computed by merging sketches.
    """
    attributes = ("order_year", "category", "region")
    return (
        _build_sketches(
            star.lines(optional=attributes).selectExpr("*", MERGE_GROUP),
            *attributes,
            "merge_group",
        )
        .cube(*attributes)
        .agg(expr("int(grouping_id()) AS totalled"), *_sketch_union_aggs())
        .selectExpr("totalled", *attributes, *_ESTIMATE_EXPRS)
    )


def daily_sketches(star: Star) -> DataFrame:
    """Build bounded-size sketches per order date and category, to be stored and merged later."""
    lines_df = star.lines("order_date", optional=["category"]).where(
        "order_date IS NOT NULL"
    )
    return _build_sketches(lines_df, "order_date", "category")


def estimate_distinct_counts(sketches_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count lines and estimate orders and customers for any subset of ``daily_sketches``, such as a date range."""
    return (
        sketches_df.groupBy(*group_cols)
        .agg(*_sketch_union_aggs())
        .selectExpr(*group_cols, *_ESTIMATE_EXPRS)
    )


def estimate_quarterly_counts(sketches_df: DataFrame) -> DataFrame:
    """Count lines and estimate orders, customers and customers to date per quarter using only ``daily_sketches``."""
    return (
        sketches_df.groupBy(expr("trunc(order_date, 'QUARTER') AS quarter_start"))
        .agg(*_sketch_union_aggs())
        .selectExpr(
            "*", "hll_union_agg(customers) OVER (ORDER BY quarter_start) AS ever"
        )
        .selectExpr(
            "quarter_start",
            *_ESTIMATE_EXPRS,
            f"{distinct_estimate('ever')} AS approx_customers_to_date",
        )
    )


def estimate_sales_percentiles(star: Star) -> DataFrame:
    """Compute the exact min and max and approximate p50, p90 and p99 of line sales per sub-category.

    The sketch is randomized, so estimates for large groups vary slightly between runs.
    """
    merged_sketch = f"kll_merge_agg_double(seen, {_QUANTILE_SKETCH_SIZE})"
    return (
        star.lines("sub_category")
        .where("sales IS NOT NULL")
        .selectExpr("sub_category", "double(sales) AS sales", MERGE_GROUP)
        .groupBy("sub_category", "merge_group")
        .agg(
            expr("count(*) AS n_lines"),
            expr("min(sales) AS min_sales"),
            expr("max(sales) AS max_sales"),
            expr(f"kll_sketch_agg_double(sales, {_QUANTILE_SKETCH_SIZE}) AS seen"),
        )
        .groupBy("sub_category")
        .agg(
            expr("sum(n_lines) AS n_lines"),
            expr("min(min_sales) AS min_sales"),
            expr("max(max_sales) AS max_sales"),
            expr(
                f"kll_sketch_get_quantile_double({merged_sketch}, array(0.5D, 0.9D, 0.99D)) AS at"
            ),
        )
        .selectExpr(
            "* EXCEPT (at)",
            "at[0] AS p50_sales",
            "at[1] AS p90_sales",
            "at[2] AS p99_sales",
        )
    )


def sample_orders(star: Star, one_in: int = 10, seed: int = 1) -> DataFrame:
    """Sample about ``1 / one_in`` of the orders, returning all their lines with a sampling weight.

    Sampling is based on a hash of the order id, so it needs no shuffle and is stable as the fact table grows.
    """
    hash_expr = f"shiftrightunsigned(xxhash64({seed}, order_id), 1)"
    output_cols = ("fact_id", "order_id", *FOREIGN_KEYS, "sales", "profit")
    return star.fact.where(
        f"order_id IS NOT NULL AND {hash_expr} <= {(2**63 - 1) // one_in}"
    ).selectExpr(
        *[column for column in star.fact.columns if column in output_cols],
        f"{one_in} AS weight",
    )


def _build_sketches(lines_df: DataFrame, *group_cols: str) -> DataFrame:
    return lines_df.groupBy(*group_cols).agg(
        expr("count(*) AS n_lines"),
        expr(f"{distinct_sketch('order_id')} AS orders"),
        expr(f"{distinct_sketch('customer_key')} AS customers"),
    )


def _sketch_union_aggs() -> list[Column]:
    return [
        expr("sum(n_lines) AS n_lines"),
        expr("hll_union_agg(orders) AS orders"),
        expr("hll_union_agg(customers) AS customers"),
    ]
