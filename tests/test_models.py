"""Test models against holdout data, simple baselines and brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import assert_same_rows, records, collect_rows, run_sql
from tests.tables import make_dim_date_row, write_tables
from tillstar.models import queries
from tillstar.models.assortment import suggest_sub_categories
from tillstar.models.forecast import forecast_latest_year
from tillstar.models.margins import predict_loss_probabilities
from tillstar.models.segmentation import cluster_by_rfm
from tillstar.warehouse.star import read_star

DATED_FACTS_SQL = "(FROM wh_fact_orders JOIN wh_dim_date USING (date_key) WHERE order_date IS NOT NULL)"


def with_latest_year_negated(star, column: str):
    """Return the star schema with `column` negated in the holdout year and the fact rows reordered."""
    negated_col = expr(f"IF(year(order_date) = 2022, -{column}, {column})")
    lines_df = star.lines(optional=["order_date"]).withColumn(column, negated_col)
    return star.with_fact(lines_df.drop("order_date").repartition(3))


def compute_roc_auc(labels, scores) -> float:
    n_positives = labels.sum()
    return (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~labels).sum()
    )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, large_sample_dir):
    star = read_star(spark, large_sample_dir)
    forecast_df = forecast_latest_year(star)
    forecast_pdf = forecast_df.toPandas()
    errors = (
        forecast_pdf[["forecast_revenue", "baseline_revenue"]]
        .sub(forecast_pdf.actual_revenue, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_revenue < 0.4 * errors.baseline_revenue
    perturbed_forecast_df = forecast_latest_year(
        with_latest_year_negated(star, "sales")
    )
    assert_same_rows(
        perturbed_forecast_df.drop("actual_revenue"), forecast_df.drop("actual_revenue")
    )


@pytest.mark.parametrize("growth", [1.1, 3])
def test_forecast_trend_and_seasonality_are_robust_to_outlier_month(
    spark, tmp_path, growth
):
    months = [
        date(year, month, 1) for year in range(2019, 2023) for month in range(1, 13)
    ]
    facts = [
        {
            "fact_id": key,
            "date_key": key,
            "product_key": 1,
            "sales": 1000 * day.month * growth ** (day.year - 2019),
        }
        for key, day in enumerate(months)
    ]
    data_dir = write_tables(
        tmp_path,
        wh_fact_orders=[*facts, {**facts[15], "fact_id": 99, "sales": 9_000_000}],
        wh_dim_date=[make_dim_date_row(key, day) for key, day in enumerate(months)],
        wh_dim_product=[{"product_key": 1, "category": "Gadgets"}],
    )
    forecast = records(queries.forecast_monthly_revenue(spark, data_dir))
    assert [
        month["forecast_revenue"] - month["actual_revenue"] for month in forecast
    ] == [0] * 12


def test_forecast_treats_empty_months_as_zero(spark, awkward_dir):
    expected_sql = f"""
        WITH lines AS (FROM {DATED_FACTS_SQL} JOIN wh_dim_product USING (product_key) WHERE category IS NOT NULL)
        SELECT category, make_date(2022, m, 1),
               coalesce(sum(sales) FILTER (year(order_date) = 2022 AND month(order_date) = m), 0)::DOUBLE,
               sum(sales) FILTER (year(order_date) < 2022)
                   / (SELECT date_diff('month', min(order_date), DATE '2022-01-01') FROM lines)
        FROM lines, range(1, 13) months (m) GROUP BY category, m"""
    forecast = queries.forecast_monthly_revenue(spark, awkward_dir).toArrow()
    assert_same_rows(
        forecast.drop_columns("forecast_revenue"),
        collect_rows(run_sql(awkward_dir, expected_sql)),
    )
    assert np.isfinite(forecast["forecast_revenue"].to_numpy()).all()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_loss_model_scores_every_line_in_latest_year(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    predictions = queries.predict_loss_lines(spark, data_dir).toArrow()
    expected_sql = f"SELECT fact_id, profit < 0 FROM {DATED_FACTS_SQL} WHERE year(order_date) = 2022 AND profit IS NOT NULL"
    assert_same_rows(
        predictions.drop_columns("loss_probability"),
        collect_rows(run_sql(data_dir, expected_sql)),
    )
    assert all(0 <= line["loss_probability"] <= 1 for line in records(predictions))


def test_loss_model_beats_discount_baseline_without_label_leakage(spark, sample_dir):
    star = read_star(spark, sample_dir)
    predictions_df = predict_loss_probabilities(star)
    lines_pdf = predictions_df.join(
        star.fact.selectExpr("fact_id", "double(coalesce(discount, 0)) discount"),
        "fact_id",
    ).toPandas()
    baseline_auc = compute_roc_auc(lines_pdf.is_loss, lines_pdf.discount)
    assert (
        compute_roc_auc(lines_pdf.is_loss, lines_pdf.loss_probability)
        > baseline_auc + 0.05
    )
    perturbed_predictions_df = predict_loss_probabilities(
        with_latest_year_negated(star, "profit")
    )
    assert_same_rows(
        perturbed_predictions_df.drop("is_loss"), predictions_df.drop("is_loss")
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_four_rfm_clusters_are_deterministic_and_explain_half_the_variance(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    star = read_star(spark, data_dir)
    clustered = cluster_by_rfm(star).toArrow()
    rfm_sql = f"""SELECT customer_key, max(max(order_date)) OVER () - max(order_date), count(DISTINCT order_id),
                        coalesce(sum(sales), 0)::DOUBLE
                 FROM {DATED_FACTS_SQL} JOIN wh_dim_customer USING (customer_key) GROUP BY customer_key"""
    assert_same_rows(
        clustered.drop_columns("cluster_no"), collect_rows(run_sql(data_dir, rfm_sql))
    )

    customers_pdf = clustered.to_pandas()
    log_features = np.log1p(
        customers_pdf[["recency_days", "orders", "revenue"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(
        customers_pdf.cluster_no
    ).transform("mean")
    assert set(customers_pdf.cluster_no) == {0, 1, 2, 3}
    assert (residuals**2).sum().sum() <= (scaled_features**2).sum().sum() / 2
    assert_same_rows(
        cluster_by_rfm(star.with_fact(star.fact.repartition(5))), clustered
    )


def test_models_handle_single_customer_product_and_label(spark, tmp_path):
    line = {
        "order_id": "O1",
        "customer_key": 1,
        "product_key": 1,
        "sales": 5,
        "profit": 1,
    }
    data_dir = write_tables(
        tmp_path,
        wh_fact_orders=[{"fact_id": key, "date_key": key, **line} for key in (1, 2)],
        wh_dim_date=[
            make_dim_date_row(1, date(2021, 12, 31)),
            make_dim_date_row(2, date(2022, 1, 1)),
        ],
        wh_dim_customer=[(1, "C1")],
        wh_dim_product=[(1, "P1", "Speaker", "Gadgets", "Audio")],
    )
    assert_same_rows(queries.cluster_customers(spark, data_dir), [(1, 0, 1, 10.0, 0)])
    assert_same_rows(queries.predict_loss_lines(spark, data_dir), [(2, False, 0.0)])
    assert_same_rows(queries.recommend_products(spark, data_dir), [])
    assert_same_rows(
        queries.suggest_sub_category(spark, data_dir), [(1, "Audio", None, None)]
    )
    assert_same_rows(
        queries.forecast_monthly_revenue(spark, data_dir).select("forecast_revenue"),
        [(5.0,)] * 12,
    )


def load_purchase_history(data_dir: str):
    """Return each customer's products in the training period and holdout year, and each product's sub-category."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    sub_categories = {}
    purchases_sql = f"""SELECT DISTINCT customer_key, product_key, coalesce(sub_category, ''), year(order_date) = 2022
                    FROM {DATED_FACTS_SQL} JOIN wh_dim_customer USING (customer_key) JOIN wh_dim_product USING (product_key)"""
    for customer, product, sub_category, is_holdout in collect_rows(
        run_sql(data_dir, purchases_sql)
    ):
        (holdout if is_holdout else train)[customer].add(product)
        sub_categories[product] = sub_category
    return train, holdout, sub_categories


def test_recommendations_match_brute_force_scoring(spark, awkward_dir, as_if_large):
    train, holdout, sub_categories = load_purchase_history(awkward_dir)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    expected = []
    for customer, purchased in train.items():
        sub_category_counts = Counter(sub_categories[product] for product in purchased)
        scores = {
            p: buyer_counts[p]
            * (
                1
                + Fraction(
                    2 * sub_category_counts[sub_categories[p]], len(purchased) + 1
                )
            )
            for p in buyer_counts.keys() - purchased
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :5
        ]
        expected += [
            (customer, rank, p, float(scores[p]), p in holdout[customer])
            for rank, p in enumerate(top_products, 1)
        ]
    assert_same_rows(queries.recommend_products(spark, awkward_dir), expected)


def test_recommendation_hit_rate_is_comparable_to_best_seller_baseline(
    spark, large_sample_dir
):
    train, holdout, _ = load_purchase_history(large_sample_dir)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    best_seller_hits = sum(
        len(
            holdout[customer].intersection(
                [p for p in best_sellers[: len(purchased) + 5] if p not in purchased][
                    :5
                ]
            )
        )
        for customer, purchased in train.items()
    )
    assert (
        queries.recommend_products(spark, large_sample_dir)
        .where("bought_later")
        .count()
        > 0.9 * best_seller_hits
    )


def test_sub_categories_are_learned_from_names(spark, sample_dir):
    assert (
        queries.suggest_sub_category(spark, sample_dir)
        .selectExpr("avg(int(agrees))")
        .first()[0]
        > 0.85
    )


def test_sub_category_suggestion_excludes_own_label_from_training(spark):
    products = [
        (1, "Oak Desk", "Desks"),
        (2, "PINE DESK", "Desks"),
        (3, "Tall Désk", "Desks"),
        (4, "Misfiled Desk", "Lamps"),
        (5, "Brass Lamp", "Lamps"),
        (6, "Tin lamp", None),
        (7, "", "Oddments"),
        (8, None, "Lamps"),
    ]
    products_df = spark.createDataFrame(
        products, "product_key bigint, product_name string, sub_category string"
    )
    suggested = dict(
        collect_rows(
            suggest_sub_categories(products_df).select("product_key", "suggested")
        )
    )
    assert suggested == {
        1: "Desks",
        2: "Desks",
        3: "Desks",
        4: "Desks",
        5: "Desks",
        6: "Lamps",
        7: "Desks",
        8: None,
    }
