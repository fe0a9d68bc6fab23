"""Reconcile raw lines with a full refresh: dropped duplicates, attribute conflicts and join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstar.functions.dates import month_start
from tillstar.functions.numbers import sum_money_parts, combine_money_sums
from tillstar.functions.text import missing_to_null
from tillstar.operators.lookup import lookup_join
from tillstar.operators.rows import build_unpivot_expr
from tillstar.schema import (
    CUSTOMER,
    DIMENSIONS,
    FACT,
    LINE_COLUMNS,
    LINE_KEY,
    LOCATION,
    LOCATION_JOIN_KEY,
    PRODUCT,
)
from tillstar.sources.scratch import stage
from tillstar.warehouse.cleaning import clean_lines, clean_values, normalize_nulls


def count_rows_by_stage(raw_df: DataFrame) -> DataFrame:
    """Count the raw, duplicate, clean and per-table rows of a full refresh without building the tables."""
    grouping_sets = [list(dimension.identity) for dimension in DIMENSIONS]
    cases = " ".join(
        f"WHEN grouping({dimension.identity[0]}) = 0 THEN '{dimension.table}'"
        for dimension in DIMENSIONS
    )
    members_df = (
        clean_lines(raw_df)
        .groupingSets(
            grouping_sets,
            *[column for grouping_set in grouping_sets for column in grouping_set],
        )
        .agg(expr(f"CASE {cases} END AS dimension"), expr("count(*) AS n_lines"))
    )
    # The location join key is null for the other dimensions, so each of them collapses into one group.
    key_counts_df = members_df.groupBy("dimension", *LOCATION_JOIN_KEY).agg(
        expr("count(*) AS n_members"), expr("sum(n_lines) AS n_lines")
    )

    def sum_expr(value: str, table: str) -> str:
        return f"coalesce(sum({value}) FILTER (WHERE dimension = '{table}'), 0)"

    counts_df = (
        key_counts_df.selectExpr(
            f"{sum_expr('n_lines', LOCATION.table)} AS clean",
            *[
                f"{sum_expr('n_members', dimension.table)} AS {dimension.table}"
                for dimension in DIMENSIONS
            ],
            f"{sum_expr('n_lines * n_members', LOCATION.table)} AS {FACT}",
        )
        .select(raw_df.groupBy().count().scalar().alias("raw"), "*")
        .selectExpr("raw", "raw - clean AS duplicates_removed", "* EXCEPT (raw)")
    )
    return counts_df.selectExpr(
        build_unpivot_expr(counts_df.columns, n_rows="{column}")
    ).toDF("stage", "n_rows")


def find_dropped_duplicates(raw_df: DataFrame) -> DataFrame:
    """Return each dropped duplicate with the retained row's position and whether it is an exact copy.

    Duplicate keys are detected using just three columns; only the few matching rows are compared in full.
    """
    lines_df = normalize_nulls(raw_df, *LINE_KEY)
    keys_df = lines_df.groupBy(*LINE_KEY).agg(
        expr("min(src_pos) AS kept_src_pos"), expr("count(*) AS n_versions")
    )
    content_expr = (
        f"array({', '.join(missing_to_null(column) for column in LINE_COLUMNS)})"
    )
    versions_df = stage(
        lookup_join(
            lines_df, stage(keys_df.where("n_versions > 1")), LINE_KEY, null_safe=True
        ).selectExpr("src_pos", *LINE_KEY, "kept_src_pos", f"{content_expr} AS content")
    )
    retained_df = versions_df.where("src_pos = kept_src_pos").selectExpr(
        "kept_src_pos", "content AS kept_content"
    )
    return lookup_join(
        versions_df.where("src_pos != kept_src_pos"), retained_df, ["kept_src_pos"]
    ).selectExpr(
        "src_pos", *LINE_KEY, "kept_src_pos", "content <=> kept_content AS exact_copy"
    )


def find_attribute_conflicts(lines_df: DataFrame) -> DataFrame:
    """Find conflicting customer and product attributes in the clean lines and count the overridden lines."""
    dimensions = (CUSTOMER, PRODUCT)
    variants_df = lines_df.groupingSets(
        [list(dimension.attributes) for dimension in dimensions],
        *CUSTOMER.attributes,
        *PRODUCT.attributes,
    ).agg(expr("min(src_pos) AS first_seen"), expr("count(*) AS n_lines"))
    # In each grouping set the other dimension's id is null, so the filter below drops its unpivoted attributes.
    attribute_structs = ", ".join(
        f"struct('{attribute}' AS attribute, {dimension.identity[0]} AS natural_id, {attribute} AS value)"
        for dimension in dimensions
        for attribute in dimension.attributes
        if attribute not in dimension.identity
    )
    return (
        variants_df.selectExpr(
            "first_seen", "n_lines", f"inline(array({attribute_structs}))"
        )
        .where("natural_id IS NOT NULL")
        .groupBy("attribute", "natural_id", "value")
        .agg(expr("min(first_seen) AS first_seen"), expr("sum(n_lines) AS n_lines"))
        .groupBy("attribute", "natural_id")
        .agg(
            expr("min_by(value, first_seen) AS kept_value"),
            expr("count(*) AS n_values"),
            expr("sum(n_lines) AS n_lines"),
            expr("sum(n_lines) - min_by(n_lines, first_seen) AS n_overruled"),
        )
        .where("n_values > 1")
    )


def measure_location_fanout(lines_df: DataFrame) -> DataFrame:
    """Measure the extra fact rows and revenue from location join keys that match multiple countries or regions."""
    return (
        lines_df.groupBy(*LOCATION.identity)
        .agg(expr("count(*) AS n_lines"), *sum_money_parts("revenue", "sales"))
        .groupBy(*LOCATION_JOIN_KEY)
        .agg(
            expr("count(*) AS n_locations"),
            expr("sum(n_lines) AS n_lines"),
            expr("sum(n_lines) * (count(*) - 1) AS extra_rows"),
            expr(combine_money_sums("revenue", "sum({}) * (count(*) - 1)")).alias(
                "extra_revenue"
            ),
        )
        .where("n_locations > 1")
    )


def reconcile_revenue(raw_df: DataFrame) -> DataFrame:
    """Reconcile line counts and revenue per order month: raw - duplicates + location fan-out = fact."""
    month = expr(f"{month_start('order_date')} AS month_start")
    measures = [expr("count(*) AS lines"), *sum_money_parts("revenue", "sales")]
    raw_totals_df = clean_values(raw_df).groupBy(month).agg(*measures)
    clean_df = stage(
        clean_lines(raw_df).groupBy(month, *LOCATION.identity).agg(*measures)
    )
    keys_df = clean_df.groupBy(*LOCATION_JOIN_KEY).agg(
        expr("count(DISTINCT struct(country, region)) AS n_locations")
    )

    # Weight each row of the two aggregates by its contribution to each reconciliation step.
    weighted_df = raw_totals_df.selectExpr(
        "*", "1 AS raw", "1 AS dropped", "0 AS added", "0 AS fact"
    ).union(
        lookup_join(clean_df, keys_df, LOCATION_JOIN_KEY, null_safe=True).selectExpr(
            *raw_totals_df.columns, "0", "-1", "n_locations - 1", "n_locations"
        )
    )
    aggs = []
    for step in ("raw", "dropped", "added", "fact"):
        aggs.append(expr(f"sum({step} * lines) AS {step}_lines"))
        revenue_expr = combine_money_sums("revenue", f"sum({step} * {{}})")
        aggs.append(expr(f"coalesce({revenue_expr}, 0) AS {step}_revenue"))
    return weighted_df.groupBy("month_start").agg(*aggs)
