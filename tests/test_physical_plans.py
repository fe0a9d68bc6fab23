"""Tests for the physical plan properties that performance on large inputs depends on."""

import re
from datetime import date

import pytest

from tests.support import list_data_files, get_query_plan, settings, written_plans
from tillstar.ingest.landing import inspect_exports
from tillstar.plans import incremental
from tillstar.registry import discover_queries
from tillstar.sources.exports import read_exports, unpack_to_scratch_inbox
from tillstar.sources.scratch import get_shared_folder
from tillstar.sources.tables import read_table
from tillstar.warehouse.star import read_star

# The JVM never JIT-compiles methods larger than this, so they always run interpreted.
JIT_LIMIT_BYTES = 8000


def get_scanned_columns(df) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df))
    ]


def get_shuffle_keys(df) -> list[str]:
    return [
        re.sub(r"#\d+L?|, \d+$", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*?)\), ", get_query_plan(df))
    ]


def test_cleaning_prunes_columns_unused_downstream(spark, sample_dir):
    [columns] = get_scanned_columns(
        discover_queries()["late_line_restatement"](spark, sample_dir)
    )
    assert columns == {
        "src_pos",
        "order_id",
        "product_id",
        "order_date",
        "sales",
        "uploaded_at",
    }


def test_cleaning_uses_single_shuffle(spark, sample_dir):
    assert (
        len(
            get_shuffle_keys(discover_queries()["clean_order_lines"](spark, sample_dir))
        )
        == 1
    )


def test_fact_is_aggregated_before_joining_large_dimension(
    spark, sample_dir, as_if_large
):
    totals_df = read_star(spark, sample_dir).totals("segment")
    operators = re.findall(r"^\(\d+\) (\w+)", get_query_plan(totals_df), re.M)
    assert (
        operators.index("HashAggregate") < operators.index("Exchange")
        and "BroadcastExchange" not in operators
    )
    assert get_shuffle_keys(totals_df) == ["customer_key", "customer_key", "segment"]


@pytest.mark.parametrize(
    "name",
    [
        "clean_order_lines",
        "read_export_csv",
        "unreadable_values",
        "repair_ambiguous_dates",
    ],
)
def test_wide_projections_stay_within_jit_limit(spark, awkward_dir, capsys, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        discover_queries()[name](spark, awkward_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_LIMIT_BYTES
    )


def test_export_inspection_shuffles_no_text_and_ingestion_shuffles_it_once(
    spark, awkward_dir, as_if_large
):
    def count_text_shuffles(df) -> int:
        return len(
            re.findall(r"\) Exchange\nInput .*\b(?:line|fields)#", get_query_plan(df))
        )

    exports = read_exports(spark, unpack_to_scratch_inbox(spark, awkward_dir))
    assert (
        count_text_shuffles(inspect_exports(exports)),
        count_text_shuffles(exports.rows()),
    ) == (0, 1)


def test_single_change_pushes_id_and_month_filters_down_to_fact_scan(
    spark, sample_dir, tmp_path
):
    star = read_star(spark, sample_dir)
    line = star.lines("order_date").where("order_date = DATE'2020-06-15'").first()
    june_dates_df = star["dim_date"].where("trunc(order_date, 'MM') = DATE'2020-06-01'")
    change_df = read_table(spark, sample_dir, "wh_fact_orders").where(
        f"fact_id = {line.fact_id}"
    )
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), written_plans() as plans:
        incremental.update_monthly_summary(
            star,
            change_df.selectExpr("*", "1L change_id", "'delete' change_kind"),
            tmp_path,
        )
    _, lookup_filters, recompute_filters = [
        re.findall(r"wh_fact_orders.*PushedFilters: (.*), ReadSchema", plan)
        for plan in plans
    ]
    assert f"GreaterThanOrEqual(fact_id,{line.fact_id})" in lookup_filters[0]
    min_key, max_key = june_dates_df.selectExpr(
        "min(date_key)", "max(date_key)"
    ).first()
    assert (
        f"GreaterThan(date_key,{min_key - 1})" in recompute_filters[0]
        and f"LessThan(date_key,{max_key + 1})" in recompute_filters[0]
    )


def test_only_result_table_remains_in_scratch(spark, awkward_dir):
    files_before = list_data_files(get_shared_folder(spark))
    discover_queries()["products_bought_together"](spark, awkward_dir)
    assert (
        len(
            {
                file.parent
                for file in list_data_files(get_shared_folder(spark)) - files_before
            }
        )
        == 1
    )
