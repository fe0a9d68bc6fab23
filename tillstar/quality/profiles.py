"""Data profiling for raw lines. Each profile takes a single scan and covers all rows, including duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from tillstar.functions.dates import parse_date
from tillstar.functions.numbers import is_finite, parse_number, to_exact_int
from tillstar.functions.sketches import MERGE_GROUP, distinct_estimate, distinct_sketch
from tillstar.functions.text import is_missing, normalize_label
from tillstar.ingest.validation import DEFAULT_RULES, ValidationRules
from tillstar.operators.rows import build_unpivot_expr
from tillstar.operators.sizing import repartition_if_small
from tillstar.schema import AMOUNT_COLUMNS, DATE_COLUMNS, LABEL_COLUMNS, LINE_COLUMNS
from tillstar.warehouse.cleaning import normalize_nulls


def count_missing_values(raw: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``n_rows`` per group, plus each line column's missing-value count under that column's name."""
    missing_flags = raw.selectExpr(
        *group_cols,
        *[f"int({is_missing(column)}) AS {column}" for column in LINE_COLUMNS],
    )
    missing_counts = [expr(f"sum({column}) AS {column}") for column in LINE_COLUMNS]
    return missing_flags.groupBy(*group_cols).agg(
        expr("count(*) AS n_rows"), *missing_counts
    )


def compute_null_rates(
    raw: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the percentage of missing values per source and column, flagged ``high`` above the warning threshold."""
    return (
        count_missing_values(raw, "source_label")
        .selectExpr(
            "source_label",
            build_unpivot_expr(LINE_COLUMNS, n_rows="n_rows", n_missing="{column}"),
        )
        .selectExpr("*", "100 * n_missing / n_rows AS null_pct")
        .selectExpr("*", f"{rules.mostly_missing('n_missing', 'n_rows')} AS high")
    )


def unreadable_values(raw: DataFrame) -> DataFrame:
    """Return the non-missing dates and numbers that cleaning would convert to null, with the reason."""
    numeric_cols = (*AMOUNT_COLUMNS, "quantity")
    parsed = repartition_if_small(raw, "src_pos").selectExpr(
        "src_pos",
        *DATE_COLUMNS,
        *numeric_cols,
        *[
            f"double(unix_date({parse_date(column)})) AS {column}_read"
            for column in DATE_COLUMNS
        ],
        *[f"{parse_number(column)} AS {column}_read" for column in numeric_cols],
    )
    unpivoted = parsed.selectExpr(
        "src_pos",
        build_unpivot_expr(
            (*DATE_COLUMNS, *numeric_cols), raw_value="{column}", value="{column}_read"
        ),
    )
    is_valid = f"IF(column_name = 'quantity', {to_exact_int('value')} IS NOT NULL, {is_finite('value')})"
    return unpivoted.where(
        f"{is_valid} IS NOT TRUE AND NOT {is_missing('raw_value')}"
    ).selectExpr(
        "src_pos",
        "column_name",
        "raw_value",
        f"CASE WHEN column_name NOT IN {DATE_COLUMNS} THEN 'bad_number'"
        f" WHEN {parse_date('raw_value', day_first=False)} IS NULL THEN 'bad_date' ELSE 'month_first' END AS reason",
    )


def count_label_variants(raw: DataFrame) -> DataFrame:
    """Return each distinct raw value of the label columns with its normalized form and row count."""
    return (
        raw.selectExpr(build_unpivot_expr(LABEL_COLUMNS, raw_value="{column}"))
        .where("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .count()
        .selectExpr(
            "column_name",
            "raw_value",
            f"{normalize_label('raw_value')} AS clean_value",
            "count AS n_rows",
        )
    )


def profile_cardinality(raw: DataFrame) -> DataFrame:
    """Return the non-missing count, maximum length and approximate distinct count for each column."""
    normalized = normalize_nulls(repartition_if_small(raw, "src_pos"), *LINE_COLUMNS)
    agg_exprs = [
        expr(
            f"struct(count({name}) AS n, max(length({name})) AS longest, {distinct_sketch(name)} AS seen) AS {name}"
        )
        for name in LINE_COLUMNS
    ]
    return (
        _group_for_sketching(normalized, LINE_COLUMNS)
        .agg(*agg_exprs)
        .selectExpr(build_unpivot_expr(LINE_COLUMNS, summary="{column}"))
        .groupBy("column_name")
        .agg(
            expr("sum(summary.n) AS n_values"),
            expr("max(summary.longest) AS max_length"),
            expr(
                f"{distinct_estimate('hll_union_agg(summary.seen)')} AS approx_distinct"
            ),
        )
    )


def find_heavy_hitters(raw: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the product and customer ids found on roughly ``min_share`` of the lines or more, with estimated counts.

    A frequent-items sketch per task avoids shuffling all ids. Its error is under 10% of ``min_share``, so a
    threshold at 75% of ``min_share`` includes every id above ``min_share`` and none below half of it.
    """
    columns = ("product_id", "customer_id")
    top_k = round(2 / min_share)
    max_tracked = round(40 / min_share)
    agg_exprs = [
        expr(
            f"struct(count({name}) AS n,"
            f" approx_top_k_accumulate({name}, {max_tracked}) FILTER (WHERE {name} IS NOT NULL) AS seen) AS {name}"
        )
        for name in columns
    ]
    return (
        _group_for_sketching(normalize_nulls(raw, *columns), columns)
        .agg(*agg_exprs)
        .selectExpr(build_unpivot_expr(columns, summary="{column}"))
        .groupBy("column_name")
        .agg(
            expr("sum(summary.n) AS total_lines"),
            expr(f"approx_top_k_combine(summary.seen, {max_tracked}) AS seen"),
        )
        .selectExpr(
            "column_name",
            f"inline(approx_top_k_estimate(seen, {top_k})) AS (id_value, approx_lines)",
            "total_lines",
        )
        .where(f"approx_lines >= {0.75 * min_share} * total_lines")
    )


def _group_for_sketching(df: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group ``columns`` for sketch aggregation, adding a row of nulls so that empty input still yields a group."""
    null_row = df.sparkSession.sql(f"SELECT 0, {', '.join('NULL' for _ in columns)}")
    return df.selectExpr(MERGE_GROUP, *columns).union(null_row).groupBy("merge_group")
