"""Customer groups learned from behaviour rather than declared."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr

from tillstar.models.training import repartition_deterministically
from tillstar.schema import CUSTOMER
from tillstar.sources.scratch import stage
from tillstar.warehouse.star import Star

_RFM_FEATURES = ("recency_days", "orders", "revenue")


def cluster_by_rfm(
    star: Star, k: int = 4, seed: int = 1, partitions: int = 16
) -> DataFrame:
    """K-means over each customer's recency, orders and revenue, on a standardized log scale.

    Clusters are numbered by their centre's revenue, from 0 for the lowest. The fit runs in ``partitions`` tasks
    at every size; raise it for a large cluster. The same seed and partitions give the same clusters.
    """
    customers = _compute_rfm_features(star)
    logs = [f"ln(1 + greatest({trait}, 0))" for trait in _RFM_FEATURES]
    n_customers, *moments = customers.selectExpr(
        "count(*)",
        *[f"struct(round(avg({log}), 9), round(stddev_pop({log}), 9))" for log in logs],
    ).first()
    if not n_customers:
        return customers.selectExpr("*", "0 AS cluster_no")

    scaled = [
        f"({log} - {mean!r}D) / {spread!r}D" if spread else "0D"
        for log, (mean, spread) in zip(logs, moments)
    ]
    points = customers.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(scaled)})"))
    )
    # The default block solver fails on fewer distinct points than clusters.
    model = KMeans(k=k, seed=seed, tol=0.01, solver="row").fit(
        repartition_deterministically(points, partitions, "customer_key")
    )
    centres = [tuple(reversed(centre)) for centre in model.clusterCenters()]
    numbers = ", ".join(str(sorted(centres).index(centre)) for centre in centres)
    return model.transform(points).selectExpr(
        "customer_key", *_RFM_FEATURES, f"array({numbers})[prediction] AS cluster_no"
    )


def _compute_rfm_features(star: Star) -> DataFrame:
    customers = stage(
        star.lines("order_date")
        .where("order_date IS NOT NULL")
        .groupBy("customer_key")
        .agg(
            expr("max(order_date) AS last_order"),
            expr("count(DISTINCT order_id) AS orders"),
            expr("double(coalesce(sum(sales), 0)) AS revenue"),
        )
        .join(star[CUSTOMER.table].select("customer_key"), "customer_key")
    )
    recency = datediff(customers.selectExpr("max(last_order)").scalar(), "last_order")
    return customers.select(
        "customer_key", recency.alias("recency_days"), "orders", "revenue"
    )
