"""Ingest queries over a data directory whose exports are archived line by line in ``export_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstar.functions.dates import utc_date
from tillstar.functions.text import decode_latin1
from tillstar.ingest.archive import archive_exports
from tillstar.ingest.compaction import compact_months, land_by_day
from tillstar.ingest.landing import (
    ingest_exports,
    inspect_exports,
    land_by_month,
    list_month_partitions,
)
from tillstar.ingest.records import quarantine_records
from tillstar.ingest.validation import (
    inspect_header_fields,
    validate_files,
    add_missing_value_warnings,
)
from tillstar.sources.exports import (
    summarize_archived_files,
    count_archived_missing_patterns,
    read_exports,
    unpack_to_scratch_inbox,
)
from tillstar.sources.scratch import resolve_output_folder, scratch_path, stage
from tillstar.sources.tables import EXPORT_LINES, RAW_LINES, read_raw_zone, read_table


def read_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all export rows, aligning each branch's layout to the standard twenty-column schema."""
    return read_exports(spark, unpack_to_scratch_inbox(spark, data_dir)).rows()


def preview_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ingest and return each export's shape, validation status, missing columns and first three lines."""
    report = inspect_exports(
        read_exports(spark, unpack_to_scratch_inbox(spark, data_dir))
    )
    return report.select(
        "file_id", "n_rows", "n_cols", "status", "absent_columns", "first_rows"
    )


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's validation status, rejection reasons and warnings without ingesting it."""
    archive = read_table(spark, data_dir, EXPORT_LINES)
    validated_files = stage(validate_files(summarize_archived_files(archive)))
    report = add_missing_value_warnings(
        validated_files, count_archived_missing_patterns(archive, validated_files)
    )
    return report.select(
        "file_id", "n_rows", "n_cols", "missing_headers", "status", "high_null_headers"
    )


def normalize_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header field to its normalized column name, to catch schema drift in branch exports early."""
    return inspect_header_fields(
        summarize_archived_files(read_table(spark, data_dir, EXPORT_LINES))
    )


def ingest_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the exports that pass validation into the raw zone, then verify and return it."""
    inbox = unpack_to_scratch_inbox(spark, data_dir)
    return ingest_exports(
        spark, inbox, resolve_output_folder(spark, data_dir, out_dir), allow_empty=True
    ).raw_zone


def landing_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw zone partitioned by upload month and report each partition's row count, file count and size in KB."""
    return land_by_month(
        read_raw_zone(spark, data_dir), resolve_output_folder(spark, data_dir, out_dir)
    )


def archive_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive an inbox line by line with audit columns, verify a byte-for-byte restore, and return the lines."""
    archive = archive_exports(
        spark,
        unpack_to_scratch_inbox(spark, data_dir),
        resolve_output_folder(spark, data_dir, out_dir),
    )
    line_expr = f"{decode_latin1('content')} AS line"
    return archive.selectExpr(
        "file_id", "line_no", "byte_offset", line_expr, "source_label", "uploaded_at"
    )


def quarantine_malformed_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the exports into CSV records and quarantine those with a wrong field count or an unclosed quote."""
    return quarantine_records(
        read_table(spark, data_dir, EXPORT_LINES),
        out_dir or scratch_path(spark, "records"),
    )


def compact_raw_zone(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw zone as daily files, compact its closed months, and report row and file counts per month."""
    out_dir = resolve_output_folder(spark, data_dir, out_dir)
    schema = land_by_day(read_raw_zone(spark, data_dir), out_dir).schema
    files_before = stage(
        list_month_partitions(spark, out_dir).selectExpr(
            "upload_month", "n_files AS files_before"
        )
    )
    compact_months(spark, out_dir)
    files_after = list_month_partitions(spark, out_dir).selectExpr(
        "upload_month", "n_files AS files_after"
    )
    return (
        read_table(spark, out_dir, RAW_LINES, schema)
        .groupBy("upload_month")
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"int(count(DISTINCT {utc_date('uploaded_at')})) AS n_days"),
        )
        .selectExpr(
            "upload_month",
            "upload_month = max(upload_month) OVER () AS is_latest",
            "n_rows",
            "n_days",
        )
        .join(files_before, "upload_month")
        .join(files_after, "upload_month")
    )
