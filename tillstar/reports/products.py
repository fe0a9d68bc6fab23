"""Product profitability and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tillstar.functions.numbers import as_doubles, rounded_pct
from tillstar.functions.text import fold_case_and_accents
from tillstar.operators.baskets import (
    Baskets,
    find_frequent_pairs,
    page_rank,
    count_co_occurring_items,
)
from tillstar.operators.ordering import add_running_sums
from tillstar.operators.rows import top_per_key
from tillstar.reports.measures import REVENUE_PROFIT_MARGIN
from tillstar.warehouse.star import Star

_PRODUCT_TOTALS = ("double(profit) AS total_profit", "double(revenue) AS total_revenue")


def low_margin_sub_categories(star: Star, threshold_pct: float = 0) -> DataFrame:
    """Return the sub-categories whose unrounded margin is strictly below ``threshold_pct``."""
    return (
        star.totals("sub_category", "category")
        # Compare without dividing so that rounding cannot move a margin across the threshold.
        .where(
            f"sign(100 * profit - {threshold_pct} * revenue) * sign(revenue) < 0"
        ).selectExpr("sub_category", "category", *REVENUE_PROFIT_MARGIN)
    )


def discount_profitability(star: Star) -> DataFrame:
    """Compute the margin and share of loss-making lines per sub-category and discount."""
    return star.totals(
        "sub_category", "discount", loss_lines="IF(profit < 0, 1, 0)"
    ).selectExpr(
        "sub_category",
        "discount",
        "n_lines",
        "loss_lines",
        f"{rounded_pct('loss_lines', 'n_lines')} AS loss_pct",
        *REVENUE_PROFIT_MARGIN,
    )


def top_products_loose_names(star: Star, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by profit, grouping names case- and accent-insensitively as MySQL does.

    Names are normalized after aggregation, once per product rather than once per line.
    """
    return (
        star.totals("product_key", "product_name", "category")
        .groupBy(
            *[
                expr(f"{fold_case_and_accents(name)} AS loose_{name}")
                for name in ("product_name", "category")
            ]
        )
        .agg(
            expr("min(product_name) AS product_name"),
            expr("min(category) AS category"),
            expr("count(*) AS n_products"),
            expr("sum(profit) AS profit"),
            expr("sum(revenue) AS revenue"),
        )
        .orderBy(desc("profit"), "product_name", "category")
        .limit(k)
        .selectExpr("product_name", "category", "n_products", *_PRODUCT_TOTALS)
    )


def top_products_per_state(star: Star, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by profit in each state, grouped by name and category."""
    agg_df = star.totals("state", "product_name", "category")
    return top_per_key(
        agg_df,
        ["state"],
        [desc("profit"), "product_name", "category"],
        k,
        "profit_rank",
    ).selectExpr("state", "profit_rank", "product_name", "category", *_PRODUCT_TOTALS)


def revenue_pareto(star: Star) -> DataFrame:
    """Rank products with positive revenue and compute the cumulative share of their total revenue."""
    agg_df = (
        star.totals("product_key", "product_id")
        .where("revenue > 0")
        .drop("profit", "n_lines")
    )
    ranked_df = add_running_sums(
        agg_df,
        [desc("revenue"), "product_key"],
        revenue_rank="1",
        cumulative_revenue="revenue",
    )
    return ranked_df.selectExpr(
        "product_key",
        "product_id",
        *as_doubles("revenue"),
        "revenue_rank",
        *as_doubles("cumulative_revenue"),
        "100 * (double(cumulative_revenue) / double(total_cumulative_revenue)) AS cumulative_pct",
    )


def co_purchase_pairs(star: Star, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    baskets = Baskets.of(star.fact, "order_id", "product_key")
    return find_frequent_pairs(baskets, min_orders).selectExpr(
        "item AS product_a",
        "partner AS product_b",
        "n_shared AS pair_orders",
        "n_item AS orders_a",
        "n_partner AS orders_b",
        f"double(n_shared) * {baskets.n_baskets} / (double(n_item) * n_partner) AS lift",
    )


def co_purchase_rank(
    star: Star, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank and neighbour count in the co-purchase graph."""
    baskets = Baskets.of(star.fact, "order_id", "product_key")
    return (
        count_co_occurring_items(baskets)
        .join(page_rank(baskets, iterations, damping), "item")
        .selectExpr("item AS product_key", "n_partners AS n_neighbours", "score")
    )
