"""Convert raw text lines to typed, deduplicated order lines.

Unparseable values become null and their rows are retained; only duplicates are dropped.
"""

from pyspark.sql import DataFrame

from tillstar.functions.dates import calendar_columns, parse_date
from tillstar.functions.numbers import (
    is_finite,
    parse_number,
    profit_margin,
    round_measure,
    to_exact_int,
)
from tillstar.functions.text import missing_to_null, normalize_label
from tillstar.operators.bloom import deduplicate_wide_rows
from tillstar.schema import (
    AMOUNT_COLUMNS,
    DATE_COLUMNS,
    LABEL_COLUMNS,
    LINE_COLUMNS,
    LINE_KEY,
)

CLEAN_COLUMNS = (
    "src_pos",
    *LINE_COLUMNS,
    "days_to_ship",
    "order_year",
    "order_month",
    "order_month_name",
    "order_quarter",
    "profit_margin",
)


def clean_lines(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned first version of each order line. Audit and other columns pass through."""
    return clean_values(first_versions(raw_df))


def normalize_nulls(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Replace missing-value markers in ``columns`` with null so that they are all treated as equal."""
    return _apply_column_rules(
        raw_df, {column: missing_to_null(column) for column in columns}
    )


def first_versions(raw_df: DataFrame) -> DataFrame:
    """Deduplicate by order and product, keeping the earliest raw row. Duplicates are dropped, not summed."""
    return deduplicate_wide_rows(
        normalize_nulls(raw_df, *LINE_KEY), LINE_KEY, "src_pos"
    )


def clean_values(raw_df: DataFrame) -> DataFrame:
    """Apply ``parse_values`` and add days to ship, calendar columns and profit margin."""
    return parse_values(raw_df).selectExpr(
        "*",
        "datediff(ship_date, order_date) AS days_to_ship",
        *calendar_columns("order_date"),
        f"{profit_margin('profit', 'sales')} AS profit_margin",
    )


def parse_values(raw_df: DataFrame) -> DataFrame:
    """Parse, standardize and round the ``LINE_COLUMNS`` present in ``raw_df``."""
    parsed_df = _apply_column_rules(
        raw_df,
        {
            **{column: missing_to_null(column) for column in LINE_COLUMNS},
            **{column: normalize_label(column) for column in LABEL_COLUMNS},
            **{column: parse_date(column) for column in DATE_COLUMNS},
            **{
                column: parse_number(column) for column in (*AMOUNT_COLUMNS, "quantity")
            },
        },
    )
    return _apply_column_rules(
        parsed_df,
        {
            **{
                column: f"IF({is_finite(column)}, {round_measure(column)}, NULL)"
                for column in AMOUNT_COLUMNS
            },
            "quantity": to_exact_int("quantity"),
        },
    )


def _apply_column_rules(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    return df.selectExpr(
        *[
            f"{rules[name]} AS {name}" if name in rules else f"`{name}`"
            for name in df.columns
        ]
    )
