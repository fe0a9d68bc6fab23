"""Model queries over the star schema stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.models import assortment, forecast, margins, recommendations, segmentation
from tillstar.schema import PRODUCT
from tillstar.sources.scratch import stage_result
from tillstar.warehouse.star import read_star


def forecast_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's latest twelve months of revenue from the earlier years, alongside the actuals."""
    return forecast.forecast_latest_year(read_star(spark, data_dir))


def fit_discount_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress margin on discount and compute the break-even discount for each sub-category."""
    return margins.fit_margin_regressions(read_star(spark, data_dir))


def predict_loss_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the loss probability of each order line in the latest year, training on the earlier years."""
    return margins.predict_loss_probabilities(read_star(spark, data_dir))


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value (RFM)."""
    return segmentation.cluster_by_rfm(read_star(spark, data_dir))


def frequent_sub_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of sub-categories with a minimum support of 0.5% of orders."""
    return assortment.find_frequent_itemsets(read_star(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per customer and flag those the customer bought in the latest year."""
    return stage_result(
        spark, lambda: recommendations.recommend(read_star(spark, data_dir))
    )


def suggest_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's sub-category from its name; a mismatch suggests the product is misclassified."""
    return assortment.suggest_sub_categories(read_star(spark, data_dir)[PRODUCT.table])
