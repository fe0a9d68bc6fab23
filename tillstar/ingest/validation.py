"""File-level validation that an export must pass before any of its rows are landed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstar.functions.text import to_sql_literals
from tillstar.schema import EXPORT_HEADERS, LINE_COLUMNS

PASSED = "passed"

# Headers required in every export, matched exactly.
REQUIRED_HEADERS = (
    "Order ID",
    "Order Date",
    "Ship Date",
    "Customer Name",
    "Segment",
    "Region",
    "Category",
    "Sub-Category",
    "Sales",
    "Quantity",
    "Discount",
    "Profit",
)


@dataclass(frozen=True)
class ValidationRules:
    """An export must satisfy ``required_headers`` and ``min_rows``; exceeding ``max_missing_pct`` only warns."""

    required_headers: tuple[str, ...] = REQUIRED_HEADERS
    min_rows: int = 1000
    max_missing_pct: float = 20

    def mostly_missing(self, n_missing: str, n_rows: str) -> str:
        """Return a SQL predicate that is true when the missing percentage strictly exceeds ``max_missing_pct``."""
        return f"({n_missing} * 100 > {n_rows} * {self.max_missing_pct})"


DEFAULT_RULES = ValidationRules()


def validate_files(
    files: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Validate each export in ``files``, adding n_cols, missing_headers, absent_columns and status.

    ``absent_columns`` lists which of the twenty columns are missing after header normalization. They do
    not prevent the file from landing, but a star schema cannot be built from it.
    """
    return files.selectExpr(
        "*",
        "size(header) AS n_cols",
        f"array_join(array_except(array({to_sql_literals(rules.required_headers)}), header), ',') AS missing_headers",
        f"array_join(array_except(array({to_sql_literals(LINE_COLUMNS)}), names), ',') AS absent_columns",
    ).selectExpr(
        "*",
        "CASE WHEN missing_headers != '' THEN 'missing_columns'"
        f" WHEN n_rows < {rules.min_rows} THEN 'too_few_rows' ELSE '{PASSED}' END AS status",
    )


def add_missing_value_warnings(
    validated_files: DataFrame,
    missing_patterns: DataFrame,
    rules: ValidationRules = DEFAULT_RULES,
) -> DataFrame:
    """Add high_null_headers to ``validate_files`` output: each valid file's headers with too many missing values.

    ``missing_patterns`` is the output of ``count_missing_patterns`` for the files' data lines.
    """
    absent_positions = "IF(n_fields < n_cols, sequence(n_fields, n_cols - 1), array())"
    missing_counts = (
        missing_patterns.join(
            validated_files.where(f"status = '{PASSED}'").select("file_id", "n_cols"),
            "file_id",
        )
        .selectExpr("*", f"explode(concat(missing, {absent_positions})) AS position")
        .where("position < n_cols")
        .groupBy("file_id", "position")
        .agg(expr("sum(n_lines) AS count"))
        .groupBy("file_id")
        .agg(expr("sort_array(collect_list(struct(position, count))) AS gaps"))
    )
    above_threshold = (
        f"filter(gaps, gap -> {rules.mostly_missing('gap.count', 'n_rows')})"
    )
    high_null_headers = (
        f"concat_ws(',', transform({above_threshold}, gap -> header[gap.position]))"
    )
    return validated_files.join(missing_counts, "file_id", "left").selectExpr(
        "* EXCEPT (gaps)",
        f"IF(status = '{PASSED}', {high_null_headers}, NULL) AS high_null_headers",
    )


def inspect_header_fields(files: DataFrame) -> DataFrame:
    """Return each header field with its normalized name, flagging known columns, standard spellings and collisions."""
    return files.selectExpr(
        "file_id", "names", "posexplode(header) AS (position, raw_header)"
    ).selectExpr(
        "file_id",
        "position + 1 AS field_no",
        "raw_header",
        "names[position] AS column_name",
        f"names[position] IN ({to_sql_literals(LINE_COLUMNS)}) AS is_known",
        f"raw_header IN ({to_sql_literals(EXPORT_HEADERS)}) AS is_standard",
        "size(array_remove(names, names[position])) < size(names) - 1 AS clashes",
    )
