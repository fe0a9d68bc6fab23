"""Recommend products a customer has not bought yet, without cross joining customers and products.

A product's score is its buyer count, boosted by the customer's affinity for its sub-category. The ranking
within a sub-category is therefore the same for all customers, and the top ``k`` new products for a customer
who bought ``n`` there are among its ``n + k`` most popular. The same holds for the overall ranking, which
covers sub-categories new to the customer. These candidate lists therefore contain the exact top ``k``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tillstar.models.training import get_holdout_year
from tillstar.operators.lookup import lookup_join
from tillstar.operators.ordering import add_running_sums
from tillstar.operators.rows import top_per_key
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import stage
from tillstar.warehouse.star import Star

# Upper bound on the relative score boost, approached when a customer buys from only one sub-category.
_AFFINITY_BOOST = 2

# Candidate ranks are generated in buckets so that a long list is spread across tasks.
_RANK_BUCKET_SIZE = 1000

# Each product appears in two rankings: its sub-category's and the overall ranking, whose key is ''.
_SUB_CATEGORY_KEY_EXPR = "concat('/', coalesce(sub_category, ''))"
_RANKING_KEYS_EXPR = "explode(array('', shelf)) AS chart"


def recommend(star: Star, k: int = 5) -> DataFrame:
    """Return the top ``k`` products per customer in the training years, flagging those bought in the holdout year."""
    customer_products = stage(
        star.lines("order_date", "customer_key", "sub_category")
        .where("order_date IS NOT NULL")
        .groupBy(
            "customer_key", "product_key", expr(f"{_SUB_CATEGORY_KEY_EXPR} AS shelf")
        )
        .agg(
            expr("min(order_date) AS first_bought"),
            expr("max(order_date) AS last_bought"),
        )
    )
    holdout_year = get_holdout_year(customer_products, "last_bought")
    purchases = customer_products.where(f"year(first_bought) < {holdout_year}")

    popularity = purchases.groupBy("product_key", "shelf").agg(
        expr("count(*) AS buyers")
    )
    rankings = add_running_sums(
        popularity.selectExpr("*", _RANKING_KEYS_EXPR),
        [desc("buyers"), "product_key"],
        ["chart"],
        place="1",
    )
    candidate_ranks = stage(_generate_candidate_ranks(purchases, k))
    candidates = (
        lookup_join(
            candidate_ranks,
            stage(rankings.select("chart", "place", "product_key", "buyers")),
            ["chart", "place"],
        )
        .groupBy("customer_key", "product_key")
        .agg(expr("max(buyers * (breadth + boost) / breadth) AS score"))
        .join(customer_products, ["customer_key", "product_key"], "left")
        .where(f"first_bought IS NULL OR year(first_bought) = {holdout_year}")
    )
    return top_per_key(
        candidates, ["customer_key"], [desc("score"), "product_key"], k, "pick_no"
    ).selectExpr(
        "customer_key",
        "pick_no",
        "product_key",
        "score",
        "first_bought IS NOT NULL AS bought_later",
    )


def _generate_candidate_ranks(purchases: DataFrame, k: int) -> DataFrame:
    """Generate ranks 1 to ``n + k`` for each ranking from which a customer bought ``n`` products.

    Affinity is ``boost / breadth``. Both are kept as integers so that tied scores compare exactly equal.
    """
    return (
        purchases.selectExpr("customer_key", _RANKING_KEYS_EXPR)
        .groupBy("customer_key", "chart")
        .agg(expr("count(*) AS n"))
        # The window holds one row per sub-category; the largest count belongs to the overall ranking.
        .selectExpr("*", "max(n) OVER (PARTITION BY customer_key) + 1 AS breadth")
        .selectExpr("*", f"IF(chart = '', 0, {_AFFINITY_BOOST} * n) AS boost")
        .selectExpr("*", f"explode(sequence(1L, n + {k}, {_RANK_BUCKET_SIZE})) AS page")
        .repartition(
            get_shuffle_partitions(purchases.sparkSession),
            "customer_key",
            "chart",
            "page",
        )
        .selectExpr(
            "* EXCEPT (n, page)",
            f"explode(sequence(page, least(page + {_RANK_BUCKET_SIZE - 1}, n + {k}))) AS place",
        )
    )
