"""Models of margin against discount and of the probability that an order line makes a loss."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.models.training import repartition_deterministically, get_holdout_year
from tillstar.sources.scratch import stage
from tillstar.warehouse.star import Star

# In margin points per unit of discount. A break-even discount is reported only for slopes below this value.
_FLAT_SLOPE_THRESHOLD = -0.001

_LOSS_FEATURES = {
    "sub_category": "sub_category",
    "discount_rate": "double(least(greatest(coalesce(discount, 0), 0), 1))",
    "discount_unknown": "discount IS NULL",
    "sales_sign": "string(sign(sales))",
}


def fit_margin_regressions(star: Star) -> DataFrame:
    """Fit the sales-weighted regression ``margin = intercept + slope * discount`` for each sub-category.

    An order line's margin weighted by sales equals its profit, so the fit needs only the exact totals
    per discount level. Discounts are centred before squaring to avoid catastrophic cancellation.
    """
    is_valid = "sales > 0 AND profit IS NOT NULL"
    discount_totals = star.totals(
        "sub_category",
        "discount",
        n_lines=f"IF({is_valid}, 1, 0)",
        revenue=f"IF({is_valid}, sales, NULL)",
        profit=f"IF({is_valid}, profit, NULL)",
    ).where("discount IS NOT NULL AND n_lines > 0")
    window = "OVER (PARTITION BY sub_category)"
    return (
        discount_totals.selectExpr(
            "*",
            f"double(sum(revenue * discount) {window}) / double(sum(revenue) {window}) AS centre",
        )
        .groupBy("sub_category")
        .agg(
            F.expr("sum(n_lines) AS n_lines"),
            F.expr("max(centre) AS centre"),
            F.expr("100 * double(sum(profit)) / double(sum(revenue)) AS mean_margin"),
            F.expr(
                "IF(count(*) > 1, try_divide(100 * sum((discount - centre) * profit),"
                " sum(pow(discount - centre, 2) * revenue)), NULL) AS slope"
            ),
        )
        .selectExpr(
            "sub_category",
            "n_lines",
            "mean_margin - slope * centre AS intercept",
            "slope",
        )
        .selectExpr(
            "*",
            f"IF(slope < {_FLAT_SLOPE_THRESHOLD}, -intercept / slope, NULL) AS break_even_discount",
        )
    )


def predict_loss_probabilities(star: Star, partitions: int = 4) -> DataFrame:
    """Score the latest year's order lines with a logistic regression trained on the earlier years.

    The features are sub-category, discount and the sign of sales (sale, gift or return). Lines with identical
    features are aggregated into weighted rows, so training, in ``partitions`` tasks, never rescans the fact table.
    """
    lines = (
        star.numbered()
        .lines("order_date", optional=["sub_category"])
        .where("order_date IS NOT NULL AND profit IS NOT NULL")
        .selectExpr(
            "fact_id",
            "trunc(order_date, 'YEAR') AS year_start",
            "profit < 0 AS is_loss",
            *[f"{expr} AS {name}" for name, expr in _LOSS_FEATURES.items()],
        )
    )
    group_cols = ["year_start", "is_loss", *_LOSS_FEATURES]
    line_counts = stage(lines.groupBy(*group_cols).count())
    holdout_year = get_holdout_year(line_counts, "year_start")
    train_df = line_counts.where(f"year(year_start) < {holdout_year}").selectExpr(
        "*", "double(is_loss) AS label"
    )
    test_df = lines.where(f"year(year_start) = {holdout_year}")

    if train_df.isEmpty():
        return test_df.selectExpr("fact_id", "is_loss", "0.5D AS loss_probability")
    hasher = FeatureHasher(
        inputCols=list(_LOSS_FEATURES), outputCol="features", numFeatures=1 << 14
    )
    estimator = LogisticRegression(
        weightCol="count", family="binomial", regParam=1e-3, tol=1e-4
    )
    model = estimator.fit(
        hasher.transform(
            repartition_deterministically(train_df, partitions, *group_cols)
        )
    )
    probability = F.round(vector_to_array("probability")[1], 9).alias(
        "loss_probability"
    )
    return model.transform(hasher.transform(test_df)).select(
        "fact_id", "is_loss", probability
    )
