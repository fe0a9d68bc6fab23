"""Tests for the output of write jobs and their behaviour when rerun or interrupted."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, list_data_files, records, collect_rows
from tests.tables import BASE_TIMESTAMP, make_dim_date_row, make_raw_line, write_tables
from tillstar.plans import incremental
from tillstar.quality.reconciliation import count_rows_by_stage
from tillstar.registry import discover_queries
from tillstar.schema import DIMENSIONS, FACT, STAR_TABLES
from tillstar.sources.tables import FACT_CHANGES, read_raw_zone, read_table
from tillstar.warehouse.cleaning import clean_lines
from tillstar.warehouse.merging import apply_changes, merge_customers
from tillstar.warehouse.star import read_star


def stop() -> None:
    raise InterruptedError


def test_incremental_load_assigns_unused_keys_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    existing_star = read_star(spark, awkward_dir)
    raw_df = read_raw_zone(spark, awkward_dir)
    first_load = incremental.load_increment(existing_star, raw_df, tmp_path / "once")
    old_facts = records(existing_star[FACT])
    new_facts = records(first_load[FACT])

    for dimension in DIMENSIONS:
        old_rows, new_rows = set(collect_rows(existing_star[dimension.table])), set(
            collect_rows(first_load[dimension.table])
        )
        assert old_rows < new_rows and len({row[0] for row in new_rows}) == len(
            new_rows
        )
        assert not {row[0] for row in new_rows - old_rows} & {
            fact[dimension.key] for fact in old_facts
        }
    loaded_ids = [fact["fact_id"] for fact in new_facts if fact["src_pos"] is not None]
    assert len(set(loaded_ids) - {fact["fact_id"] for fact in old_facts}) == len(
        loaded_ids
    )

    second_load = incremental.load_increment(first_load, raw_df, tmp_path / "twice")
    for table in STAR_TABLES:
        assert_same_rows(second_load[table], first_load[table])


def test_cleaned_revenue_sums_include_amounts_that_overflow_decimal(spark, tmp_path):
    lines = [
        make_raw_line(1, sales="2e26"),
        make_raw_line(2, sales="5", region="Saltcoast"),
    ]
    data_dir = write_tables(tmp_path, raw_order_lines=lines)
    for query, column in {
        "reconcile_raw_to_fact": "raw_revenue",
        "location_fanout_audit": "extra_revenue",
        "customer_segment_history": "revenue",
        "late_line_restatement": "known_revenue",
        "stream_rolling_week_revenue": "revenue",
    }.items():
        assert discover_queries()[query](spark, data_dir).first()[
            column
        ] == pytest.approx(2e26)


def test_merge_customers_and_apply_changes_are_idempotent(spark, awkward_dir):
    star = read_star(spark, awkward_dir)
    lines_df = clean_lines(read_raw_zone(spark, awkward_dir))
    customers_df = merge_customers(star["dim_customer"], lines_df).drop("outcome")
    assert_same_rows(
        merge_customers(customers_df, lines_df),
        customers_df.selectExpr("*", "'unchanged' AS outcome"),
    )

    changes_df = read_table(spark, awkward_dir, FACT_CHANGES)
    fact_df = apply_changes(star[FACT], changes_df)
    assert_same_rows(apply_changes(fact_df, changes_df), fact_df)


def test_summary_update_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, tmp_path
):
    def make_fact_row(fact_id: int, month: int | None) -> dict:
        return {"fact_id": fact_id, "order_id": "O1", "date_key": month, "sales": 10}

    data_dir = write_tables(
        tmp_path,
        wh_dim_date=[
            make_dim_date_row(month, date(2022, month, 9)) for month in (1, 2, 3)
        ],
        wh_fact_orders=[
            make_fact_row(1, 1),
            make_fact_row(2, 2),
            make_fact_row(3, None),
        ],
        fact_order_changes=[
            {
                "change_id": 1,
                "changed_at": BASE_TIMESTAMP,
                "change_kind": "update",
                **make_fact_row(2, 3),
            },
            {
                "change_id": 2,
                "changed_at": BASE_TIMESTAMP,
                "change_kind": "delete",
                "fact_id": 3,
            },
        ],
    )
    star = read_star(spark, data_dir)
    summary_dir = tmp_path / "monthly_summary.parquet"
    incremental.write_monthly_summary(star, data_dir)
    files_before = list_data_files(summary_dir)
    incremental.update_monthly_summary(
        star, read_table(spark, data_dir, FACT_CHANGES), data_dir
    )

    assert {
        file.parent.name for file in files_before & list_data_files(summary_dir)
    } == {"month_start=2022-01-01"}
    summary_df = incremental.read_monthly_summary(spark, data_dir).select(
        "month_start", "n_lines", "touched"
    )
    assert_same_rows(
        summary_df, [(date(2022, 1, 1), 1, False), (date(2022, 3, 1), 1, True)]
    )
