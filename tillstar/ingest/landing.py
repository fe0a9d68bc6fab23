"""Land uncleaned order lines in the raw zone with audit columns, and verify the write."""

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillstar.functions.dates import utc_date
from tillstar.ingest.validation import (
    DEFAULT_RULES,
    PASSED,
    ValidationRules,
    validate_files,
    add_missing_value_warnings,
)
from tillstar.operators.lookup import lookup_join
from tillstar.operators.sizing import repartition_if_small
from tillstar.sources.exports import Exports, read_exports
from tillstar.sources.files import exists
from tillstar.sources.scratch import scratch_scope, stage
from tillstar.sources.tables import (
    RAW_LINES,
    as_raw_lines,
    read_table,
    replace_table,
    table_path,
)

log = logging.getLogger(__name__)

INGEST_REPORT = "ingest_report"
DEFAULT_SOURCE = "branch-export"

# Maximum number of files logged individually. Totals are also logged, and the report table lists every file.
_FILES_LOGGED = 50


@dataclass(frozen=True)
class IngestResult:
    """The result of an ingest run: the raw zone and the per-file report, both as stored."""

    raw_zone: DataFrame
    report: DataFrame
    n_rows: int
    size_kb: float


def ingest_exports(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    source_label: str = DEFAULT_SOURCE,
    rules: ValidationRules = DEFAULT_RULES,
    allow_empty: bool = False,
) -> IngestResult:
    """Overwrite the raw zone in ``data_dir`` with the exports in ``inbox`` that pass validation.

    Rejected files are skipped without blocking the others. If no file passes, the ingest fails and leaves
    the raw zone unchanged, unless ``allow_empty`` is set. Each file's shape, first rows, validation status
    and warnings are written to the ``ingest_report`` table.
    """
    with scratch_scope(spark):
        exports = read_exports(spark, inbox)
        valid_files = validate_files(exports.files, rules).where(f"status = '{PASSED}'")
        n_expected = valid_files.selectExpr("coalesce(sum(n_rows), 0)").first()[0]
        failed = not n_expected and not allow_empty
        # A failed ingest keeps the existing raw zone, so it must not overwrite the report that describes it.
        report_name = f"failed_{INGEST_REPORT}" if failed else INGEST_REPORT
        report = replace_table(inspect_exports(exports, rules), data_dir, report_name)
        _log_report(report, table_path(data_dir, report_name))
        if failed:
            raise ValueError(
                f"no export in {inbox} passed validation; see {table_path(data_dir, report_name)}"
            )
        raw_zone = replace_table(
            get_accepted_rows(exports, report, source_label), data_dir, RAW_LINES
        )

    stored_kb = list_landed_files(spark, data_dir).selectExpr("sum(size_kb)").scalar()
    n_rows, size_kb = raw_zone.groupBy().count().select("count", stored_kb).first()
    if n_rows != n_expected or not size_kb:
        raise RuntimeError(
            f"the raw zone in {data_dir} holds {n_rows} rows instead of {n_expected}"
        )
    log.info("landed %d rows, %.1f KB, in %s", n_rows, size_kb, data_dir)
    return IngestResult(raw_zone, report, n_rows, size_kb)


def inspect_exports(
    exports: Exports, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per export with its shape, validation status, warnings and first three lines."""
    return add_missing_value_warnings(
        validate_files(exports.files, rules), exports.gaps, rules
    ).drop("header", "names")


def get_accepted_rows(
    exports: Exports, report: DataFrame, source_label: str
) -> DataFrame:
    """Return the rows of files that passed validation, tagged with their source and the current timestamp."""
    valid_file_ids = report.where(f"status = '{PASSED}'").select("file_id")
    audit_columns = {
        "source_label": lit(source_label),
        "uploaded_at": lit(datetime.now(timezone.utc)),
    }
    return exports.only(valid_file_ids).rows().withColumns(audit_columns)


def read_complete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw zone, excluding files that the ingest report lists as missing any of the twenty columns.

    Such files can pass validation and be landed, but loads must exclude them. Without product IDs,
    for example, the lines of an order would be treated as duplicates.
    """
    raw_zone = read_table(spark, data_dir, RAW_LINES)
    if "file_id" in raw_zone.columns and exists(
        spark, table_path(data_dir, INGEST_REPORT)
    ):
        incomplete_files = read_table(spark, data_dir, INGEST_REPORT).where(
            f"status = '{PASSED}' AND absent_columns != ''"
        )
        files_to_log = incomplete_files.orderBy("file_id").take(_FILES_LOGGED)
        for file in files_to_log:
            log.warning("%s set aside, it lacks: %s", file.path, file.absent_columns)
        if len(files_to_log) == _FILES_LOGGED:
            log.warning(
                "%d files are set aside in all; see %s",
                incomplete_files.count(),
                table_path(data_dir, INGEST_REPORT),
            )
        raw_zone = lookup_join(
            raw_zone, incomplete_files.select("file_id"), ["file_id"], "anti"
        )
    return as_raw_lines(raw_zone)


def list_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (path, size_kb) for every data file in the raw zone, using only the file listing."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(table_path(data_dir, RAW_LINES)).selectExpr(
        "path", "length / 1024 AS size_kb"
    )


def list_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (upload_month, n_files, size_kb) for a raw zone partitioned by month, using only the file listing."""
    return (
        list_landed_files(spark, data_dir)
        .groupBy(
            expr(
                "regexp_extract(path, 'upload_month=([^/]+)/[^/]+$', 1) AS upload_month"
            )
        )
        .agg(expr("count(*) AS n_files"), expr("sum(size_kb) AS size_kb"))
    )


def with_upload_month(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.withColumn(
        "upload_month", expr(f"date_format({utc_date('uploaded_at')}, 'yyyy-MM')")
    )


def land_by_month(raw_lines: DataFrame, data_dir: str) -> DataFrame:
    """Overwrite the raw zone in ``data_dir``, partitioned by UTC upload month, and return its manifest.

    Lines arrive roughly in upload order, so a large raw zone needs no shuffle: each task writes to few partitions.
    """
    lines_with_month = with_upload_month(raw_lines)
    raw_zone = replace_table(
        repartition_if_small(lines_with_month, "upload_month"),
        data_dir,
        RAW_LINES,
        partition_by=["upload_month"],
    )

    expected_counts = lines_with_month.groupBy("upload_month").agg(
        expr("count(*) AS n_expected")
    )
    row_stats = raw_zone.groupBy("upload_month").agg(
        expr("count(*) AS n_rows"),
        expr("min(src_pos) AS min_src_pos"),
        expr("max(src_pos) AS max_src_pos"),
    )
    file_stats = list_month_partitions(raw_lines.sparkSession, data_dir)
    manifest = stage(
        expected_counts.join(row_stats, "upload_month", "full").join(
            file_stats, "upload_month", "full"
        )
    )
    mismatch = manifest.where("NOT n_rows <=> n_expected OR size_kb IS NULL").first()
    if mismatch:
        raise RuntimeError(
            f"the raw zone in {data_dir} does not hold what was written: {mismatch}"
        )
    return manifest.drop("n_expected")


def _log_report(report: DataFrame, report_path: str) -> None:
    """Log individual files, most severe issues first, followed by file counts per validation status."""
    severity_order = [
        expr(f"status = '{PASSED}'"),
        expr("high_null_headers = '' AND n_unbalanced = 0"),
        "file_id",
    ]
    for file in report.orderBy(*severity_order).take(_FILES_LOGGED):
        log.info(
            "%s: %d rows, %d columns\n%s",
            file.path,
            file.n_rows,
            file.n_cols,
            file.first_rows or "",
        )
        if file.status != PASSED:
            log.warning(
                "%s rejected: %s %s", file.path, file.status, file.missing_headers
            )
        elif file.high_null_headers:
            log.warning(
                "%s lacks many values in: %s", file.path, file.high_null_headers
            )
        if file.n_unbalanced:
            log.warning(
                "%s has %d lines with unbalanced quotes; do records span lines?",
                file.path,
                file.n_unbalanced,
            )
    totals = ", ".join(
        f"{n_files} {status}"
        for status, n_files in sorted(report.groupBy("status").count().collect())
    )
    log.info(
        "files by verdict: %s; all are listed in %s", totals or "none", report_path
    )
