"""Tests of reports against hand-calculated results on synthetic rows: nulls, ties, orphan keys and division by zero."""

from datetime import date, datetime, timezone

import pytest

from tests.support import assert_same_rows
from tests.tables import make_dim_date_row, make_raw_line, write_tables
from tillstar.registry import discover_queries

NOV_30 = date(2021, 11, 30)
JAN_1 = date(2022, 1, 1)
JAN_2 = date(2022, 1, 2)
NOVEMBER = date(2021, 11, 1)
JANUARY = JAN_1
MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)

FACT_FIELDS = (
    "order_id",
    "date_key",
    "customer_key",
    "product_key",
    "location_key",
    "ship_mode",
    "sales",
    "profit",
    "days_to_ship",
)

# Date key 4 has a null date, and key 9 has no matching dimension row.
FACTS = [
    ("O1", 1, 1, 1, 1, "Air", 100, 10, 1),
    ("O1", 1, 1, 2, 1, "Air", 0, -5, 3),
    ("O2", 1, 2, 1, 2, "Air", 100, 20, -1),
    ("O3", 2, 1, 1, 1, "Air", 60, None, 8),
    (None, 3, 1, 1, 2, None, 240, 30, None),
    ("O4", 3, 9, 2, 2, "Air", None, None, 2),
    ("O5", 4, 2, 1, 9, "Air", 300, 5, 2),
]

# Defaults: customer C1, Household segment, product P1, sales of 100, ordered 5 March 2024, uploaded January 2025.
RAW_LINES = [
    make_raw_line(1, uploaded_at=datetime(2024, 3, 6, tzinfo=timezone.utc)),
    make_raw_line(2, order_id="O1"),
    make_raw_line(3, order_id="O1", order_date="5/4/2024", sales="7"),
    make_raw_line(4, segment="Public", region="Saltcoast", sales="50"),
    make_raw_line(5, segment="N/A", order_date="1/4/2024", sales="N/A"),
    make_raw_line(6, order_date="9/4/2024", sales=None),
    make_raw_line(7, order_date="soon", customer_id=None, city="Burke", sales="10"),
]

NORTH = (160.0, 5.0, 3.13, 2)
WEST = (340.0, 50.0, 14.71, 2)

EXPECTED = {
    "revenue_share": [
        ("category", "A", 800.0, 100.0),
        ("category", None, 0.0, 0.0),
        ("region", "North", 160.0, 32.0),
        ("region", "West", 340.0, 68.0),
        ("segment", "Home", 400.0, 50.0),
        ("segment", None, 400.0, 50.0),
    ],
    "geography_rollup": [
        (0, None, None, None, 500.0, 55.0, 11.0, 4),
        (1, "North", None, None, *NORTH),
        (2, "North", "Orvon", None, *NORTH),
        (3, "North", "Orvon", "Alton", *NORTH),
        (1, "West", None, None, *WEST),
        (2, "West", "Pel", None, *WEST),
        (3, "West", "Pel", None, *WEST),
    ],
    "dashboard_filter_cube": [
        (15, None, None, None, None, 800.0, 60.0, 7.5, 5),
        (11, None, "A", None, None, 800.0, 65.0, 8.13, 4),
        (11, None, None, None, None, 0.0, -5.0, None, 2),
        (13, None, None, "North", None, *NORTH),
        (13, None, None, "West", None, *WEST),
        (13, None, None, None, None, 300.0, 5.0, 1.67, 1),
    ],
    "quarterly_seasonality": [
        ("A", 4, 200.0, 25.0),
        ("A", 1, 300.0, 37.5),
        ("A", None, 300.0, 37.5),
        (None, 4, 0.0, None),
        (None, 1, None, None),
    ],
    "month_over_month_growth": [
        ("a", NOVEMBER, 200.0, None, None),
        ("a", JANUARY, 300.0, NOVEMBER, 50.0),
        (None, NOVEMBER, 0.0, None, None),
        (None, JANUARY, None, NOVEMBER, None),
    ],
    "region_rank_by_year": [
        (2021, "North", 100.0, 1, 0.0, None),
        (2021, "West", 100.0, 1, 0.0, None),
        (2022, "North", 60.0, 2, 180.0, -1),
        (2022, "West", 240.0, 1, 0.0, 0),
    ],
    "daily_revenue_running": [
        ("North", NOV_30, 100.0, 100.0, 100.0),
        ("North", date(2021, 12, 1), 0.0, 50.0, 100.0),
        ("North", date(2021, 12, 27), 0.0, 100 / 28, 100.0),
        ("North", date(2021, 12, 28), 0.0, 0.0, 100.0),
        ("North", date(2021, 12, 30), 0.0, 0.0, 100.0),
        ("North", JAN_1, 60.0, 60 / 28, 60.0),
    ],
    "revenue_trend_direction": [
        ("North", "A", 3, 160 / 3, -20.0, "down"),
        ("North", None, 3, 0.0, 0.0, "flat"),
        ("West", "A", 3, 340 / 3, 70.0, "up"),
        ("West", None, 3, 0.0, 0.0, "flat"),
    ],
    "revenue_change_drivers": [("A", 2022, 200.0, 300.0, 50.0, 0.0, 50.0, 0.0, 0.0)],
    "order_value_by_segment": [
        ("Home", 2, 1.5, 80.0, 80.0, 100.0),
        (None, 2, 1.0, 200.0, 200.0, 300.0),
    ],
    "shipping_time_by_mode": [
        ("Air", "North", 3, 0, 4.0, 3, 8, 8),
        ("Air", "West", 2, 1, 2.0, 2, 2, 2),
        (None, "West", 1, 1, None, None, None, None),
    ],
    "customer_value_summary": [
        (1, "C1", 2, 400.0, 35.0, NOV_30, JAN_2, 0, 32),
        (2, "C2", 2, 400.0, 25.0, NOV_30, NOV_30, 33, None),
        (3, "C1", 0, 0.0, 0.0, None, None, None, None),
    ],
    "customer_cohort_retention": [
        (NOVEMBER, 0, 2, 2, 100.0),
        (NOVEMBER, 2, 1, 2, 50.0),
    ],
    "customer_segment_history": [
        ("C1", 1, "Public", date(2024, 3, 5), date(2024, 4, 9), 3, 150.0),
        ("C1", 2, "Household", date(2024, 4, 9), None, 1, None),
    ],
    "late_line_restatement": [
        (MARCH, 0, 1, 100.0, 100.0, 200 / 3),
        (MARCH, 10, 1, 50.0, 150.0, 100.0),
        (APRIL, 9, 2, 0.0, 0.0, None),
    ],
    "stage_row_counts": [
        ("raw", 7),
        ("duplicates_removed", 2),
        ("clean", 5),
        ("dim_customer", 2),
        ("dim_product", 1),
        ("dim_date", 4),
        ("dim_location", 3),
        ("fact_orders", 9),
    ],
    "dropped_duplicate_lines": [(2, "O1", "P1", 1, True), (3, "O1", "P1", 1, False)],
    "dimension_attribute_conflicts": [("segment", "C1", "Household", 3, 4, 2)],
    "location_fanout_audit": [("Alton", "Orvon", "01040", 2, 4, 4, 150.0)],
    "reconcile_raw_to_fact": [
        (MARCH, 3, 250.0, 1, 100.0, 2, 150.0, 4, 300.0),
        (APRIL, 3, 7.0, 1, 7.0, 2, 0.0, 4, 0.0),
        (None, 1, 10.0, 0, 0.0, 0, 0.0, 1, 10.0),
    ],
}

# For the two long reports, EXPECTED lists only the rows matching these filters.
RESULT_FILTERS = {
    "dashboard_filter_cube": "totalled IN (11, 13, 15)",
    "daily_revenue_running": "region = 'North' AND day(order_date) IN (1, 27, 28, 30)",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        wh_fact_orders=[
            {
                "fact_id": n,
                "quantity": [2, 1, 2, 1, 4, 1, 1][n],
                **dict(zip(FACT_FIELDS, row)),
            }
            for n, row in enumerate(FACTS)
        ],
        wh_dim_date=[
            make_dim_date_row(1, NOV_30),
            make_dim_date_row(2, JAN_1),
            make_dim_date_row(3, JAN_2),
            (4,),
        ],
        wh_dim_product=[(1, "P1", "Lamp", "A", "a"), (2,)],
        wh_dim_location=[
            (1, "Velmarra", "Alton", "Orvon", "1", "North"),
            (2, "Velmarra", None, "Pel", "2", "West"),
        ],
        wh_dim_customer=[(1, "C1", "Ann", "Home"), (2, "C2"), (3, "C1", "Ann", "Home")],
        raw_order_lines=RAW_LINES,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_results(spark, data_dir, name):
    assert_same_rows(
        discover_queries()[name](spark, data_dir).where(
            RESULT_FILTERS.get(name, "true")
        ),
        EXPECTED[name],
    )


def test_revenue_change_decomposes_into_all_five_effects(spark, tmp_path):
    sales_rows = [
        (1, 1, 100, 10),
        (2, 1, 240, 20),
        (1, 2, 300, 10),
        (2, 2, 280, 10),
        (1, 3, 50, 1),
        (2, 4, 70, 1),
        (2, 3, 9, 0),
    ]
    data_dir = write_tables(
        tmp_path,
        wh_fact_orders=[
            dict(
                zip(
                    ("fact_id", "date_key", "product_key", "sales", "quantity"),
                    (n, *row),
                )
            )
            for n, row in enumerate(sales_rows)
        ],
        wh_dim_date=[make_dim_date_row(1, NOV_30), make_dim_date_row(2, JAN_1)],
        wh_dim_product=[(key,) for key in range(1, 5)],
    )
    expected = [(None, 2022, 450.0, 590.0, 200.0, -100.0, 20.0, 70.0, -50.0)]
    assert_same_rows(
        discover_queries()["revenue_change_drivers"](spark, data_dir), expected
    )
