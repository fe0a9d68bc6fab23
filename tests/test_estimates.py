"""Tests that approximate results match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.support import assert_same_rows, records, collect_rows, run_sql
from tillstar.functions.text import MISSING_MARKERS
from tillstar.quality.queries import approx_column_cardinality, approx_heavy_hitters
from tillstar.reports import estimates, queries
from tillstar.warehouse.star import read_star

ORDER_LINES_SQL = "wh_fact_orders LEFT JOIN wh_dim_date USING (date_key)"
EXACT_COUNTS_SQL = "count(*), count(DISTINCT order_id), count(DISTINCT customer_key)"
RAW_CELLS_SQL = f"""(UNPIVOT raw_order_lines ON COLUMNS(* EXCLUDE (src_pos, uploaded_at, source_label)))
                WHERE value NOT IN {MISSING_MARKERS}"""


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_estimates(result, exact_rows, n_exact: int) -> None:
    """Assert the first ``n_exact`` columns match exactly and the rest are within 5% or an absolute error of 3."""
    estimated, exact = (
        {row[:n_exact]: row[n_exact:] for row in collect_rows(rows)}
        for rows in (result, exact_rows)
    )
    assert estimated == {
        key: pytest.approx(counts, rel=0.05, abs=3) for key, counts in exact.items()
    }


def test_distinct_cube(spark, data_dir):
    exact_sql = f"""SELECT grouping(order_year, category, region), order_year, category, region, {EXACT_COUNTS_SQL}
                FROM {ORDER_LINES_SQL} LEFT JOIN wh_dim_product USING (product_key) LEFT JOIN wh_dim_location USING (location_key)
                GROUP BY CUBE (order_year, category, region)"""
    assert_estimates(
        queries.approx_distinct_cube(spark, data_dir), run_sql(data_dir, exact_sql), 5
    )


def test_estimates_ignore_duplicates_and_row_order(spark, sample_dir):
    star = read_star(spark, sample_dir)
    duplicated_star = star.with_fact(star.fact.union(star.fact).repartition(5))
    assert_same_rows(
        estimates.estimate_distinct_cube(duplicated_star).drop("n_lines"),
        estimates.estimate_distinct_cube(star).drop("n_lines"),
    )


def test_quarterly_counts_from_stored_sketches(spark, data_dir):
    exact_sql = f"""WITH lines AS (SELECT date_trunc('quarter', order_date)::DATE AS quarter, * FROM {ORDER_LINES_SQL})
                SELECT quarter, {EXACT_COUNTS_SQL}, (SELECT count(DISTINCT customer_key) FROM lines WHERE quarter <= l.quarter)
                FROM lines l WHERE quarter IS NOT NULL GROUP BY quarter"""
    assert_estimates(
        queries.mergeable_order_counts(spark, data_dir), run_sql(data_dir, exact_sql), 2
    )


def test_daily_sketches_support_arbitrary_date_ranges(spark, sample_dir):
    date_filter = "order_date BETWEEN '2021-03-20' AND '2021-06-20'"
    counts_df = estimates.estimate_distinct_counts(
        estimates.daily_sketches(read_star(spark, sample_dir)).where(date_filter)
    )
    assert_estimates(
        counts_df,
        run_sql(
            sample_dir,
            f"SELECT {EXACT_COUNTS_SQL} FROM {ORDER_LINES_SQL} WHERE {date_filter}",
        ),
        1,
    )


def test_column_cardinality(spark, data_dir):
    exact_sql = f"SELECT name, count(*), max(length(value)), count(DISTINCT value) FROM {RAW_CELLS_SQL} GROUP BY name"
    assert_estimates(
        approx_column_cardinality(spark, data_dir), run_sql(data_dir, exact_sql), 3
    )


def test_heavy_hitters(spark, data_dir):
    heavy_hitters = {
        row[:2]: row[2:] for row in collect_rows(approx_heavy_hitters(spark, data_dir))
    }
    exact_sql = f"""SELECT name, value, count(*), (sum(count(*)) OVER (PARTITION BY name))::BIGINT
                FROM {RAW_CELLS_SQL} AND name IN ('product_id', 'customer_id') GROUP BY name, value"""
    for column, value, count, total in collect_rows(run_sql(data_dir, exact_sql)):
        if (column, value) in heavy_hitters:
            assert count >= 0.0025 * total
            assert heavy_hitters.pop((column, value)) == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
        else:
            assert count < 0.005 * total
    assert not heavy_hitters


def test_sales_percentiles(spark, data_dir):
    exact_sql = """SELECT sub_category, list(sales::DOUBLE ORDER BY sales)
               FROM wh_fact_orders JOIN wh_dim_product USING (product_key) WHERE sales IS NOT NULL GROUP BY ALL"""
    sales_by_sub_category = dict(collect_rows(run_sql(data_dir, exact_sql)))
    for sub_category, n_lines, min_sales, max_sales, *quantiles in collect_rows(
        queries.approx_sales_percentiles(spark, data_dir)
    ):
        sales = sales_by_sub_category.pop(sub_category)
        rank_tolerance = 0.002 * n_lines + 1
        assert (n_lines, min_sales, max_sales) == (len(sales), sales[0], sales[-1])
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in sales
            assert (
                bisect_left(sales, value) + 1 - rank_tolerance
                <= q * n_lines
                <= bisect_right(sales, value) + rank_tolerance
            )
    assert not sales_by_sub_category


def test_samples_ten_percent_of_orders_with_all_their_lines(spark, data_dir):
    sample_df = queries.sample_whole_orders(spark, data_dir)
    facts = records(
        run_sql(
            data_dir,
            f"SELECT {', '.join(sample_df.columns[:-1])}, 10 AS weight FROM wh_fact_orders",
        )
    )
    order_ids = {fact["order_id"] for fact in facts} - {None}
    sampled_ids = {line["order_id"] for line in records(sample_df)}
    assert (
        sampled_ids <= order_ids
        and abs(len(sampled_ids) - len(order_ids) / 10)
        <= 1.5 * math.sqrt(len(order_ids)) + 1
    )
    assert_same_rows(
        sample_df,
        [tuple(fact.values()) for fact in facts if fact["order_id"] in sampled_ids],
    )

    star = read_star(spark, data_dir)
    assert_same_rows(
        estimates.sample_orders(star.with_fact(star.fact.where("sales > 99"))),
        sample_df.where("sales > 99"),
    )
