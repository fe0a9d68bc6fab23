"""Read Latin-1 CSV exports with per-file headers from an inbox or the archive.

Spark's CSV reader applies one header to all files, so exports are read as text and fields are mapped to columns
using each file's own header. Inbox and archive lines are parsed the same way: every byte is decoded as Latin-1,
including a byte-order mark (BOM), one trailing carriage return is stripped, and empty lines are skipped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstar.functions.text import (
    parse_csv_fields,
    decode_latin1,
    is_missing,
    to_sql_literals,
    normalize_header,
    strip_carriage_return,
)
from tillstar.operators.sizing import repartition_if_small
from tillstar.schema import LINE_COLUMNS
from tillstar.sources.inbox import (
    BYTE_ORDER_MARK,
    EXPORT_WINDOW_SPEC,
    scan_inbox,
    summarize_splits,
    with_file_ids,
)
from tillstar.sources.scratch import scratch_path, stage
from tillstar.sources.tables import EXPORT_LINES, read_table

PREVIEW_ROWS = 3

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_LATIN1_BOM = decode_latin1(BYTE_ORDER_MARK)


@dataclass(frozen=True)
class Exports:
    """A set of exports: ``text`` holds their lines, and ``splits`` each split's file, header and first row number."""

    text: DataFrame
    splits: DataFrame

    @property
    def files(self) -> DataFrame:
        """One row per export: file_id, path, header (raw fields), names (normalized fields), n_rows and first_rows.

        ``n_unbalanced`` counts lines with an odd number of quotes, a sign of line breaks inside quoted fields.
        """
        previews = "sort_array(collect_list(IF(size(preview) > 0, struct(first_row, preview), NULL))).preview"
        return self.splits.groupBy(
            "file_id", expr("export AS path"), "header", "names"
        ).agg(
            expr("greatest(sum(n_lines) - 1, 0) AS n_rows"),
            expr("sum(n_unbalanced) AS n_unbalanced"),
            expr(rf"nullif(array_join(flatten({previews}), '\n'), '') AS first_rows"),
        )

    @property
    def gaps(self) -> DataFrame:
        """``count_missing_patterns`` for the data lines, with file_id. Aggregates before joining to file metadata."""
        counts = count_missing_patterns(
            self.text.where("serial IS NOT NULL"), "path", "split_start"
        )
        split_metadata = self.splits.selectExpr(
            "path", "split_start", "file_id", "-shift AS header_serial"
        )
        return _exclude_header_from_counts(
            counts.join(split_metadata, ["path", "split_start"])
        )

    def only(self, files: DataFrame) -> "Exports":
        """Filter to the exports whose file_id appears in ``files``."""
        return Exports(self.text, self.splits.join(files, "file_id", "semi"))

    def rows(self) -> DataFrame:
        """Return file_id, row_no and ``LINE_COLUMNS`` as raw strings. Empty and missing fields are null."""
        positions = f"transform(array({to_sql_literals(LINE_COLUMNS)}), name -> int(array_position(names, name)) - 1)"
        split_metadata = self.splits.selectExpr(
            "path",
            "split_start",
            "file_id",
            "shift",
            "first_row",
            "marked",
            f"{positions} AS positions",
        )
        # This join has no hot keys: split size is bounded by spark.sql.files.maxPartitionBytes.
        lines = self.text.join(split_metadata, ["path", "split_start"]).selectExpr(
            "file_id",
            "IF(position = marked, first_row, serial + shift) AS row_no",
            f"IF(position = marked, concat({_LATIN1_BOM}, line), line) AS line",
            "positions",
        )
        return (
            lines.where("row_no > 0")
            .selectExpr(
                "file_id",
                "row_no",
                "positions",
                f"{parse_csv_fields('line')} AS fields",
            )
            .selectExpr(
                "file_id",
                "row_no",
                "transform(positions, at -> nullif(get(fields, at), '')) AS picked",
            )
            .selectExpr(
                "file_id",
                "row_no",
                *[
                    f"picked[{index}] AS {name}"
                    for index, name in enumerate(LINE_COLUMNS)
                ],
            )
        )


def decode_export_line(content: str) -> str:
    """Return a SQL expression that decodes a raw line as Latin-1 and strips its trailing carriage return."""
    return strip_carriage_return(decode_latin1(content))


def read_exports(spark: SparkSession, folder: str) -> Exports:
    """Read all exports under ``folder`` recursively. ``folder`` may also be a single file."""
    return index_exports(scan_inbox(spark, folder))


def index_exports(
    raw_lines: DataFrame, existing_ids: DataFrame | None = None
) -> Exports:
    """Determine each export's file id and header, and each line's row number within its export.

    Lines are counted per split, and only the split summaries (counts and first lines) are sorted, so a large
    export is never sorted or moved to one partition. Staging the scan keeps the counts stable and ensures that the
    landed data is the validated data, even if the folder changes. ``existing_ids`` lists file ids already in use.
    """
    decoded = raw_lines.selectExpr(
        "* EXCEPT (value)",
        "octet_length(value) AS size",
        f"{decode_export_line('value')} AS line",
    )
    lines = stage(
        decoded.selectExpr(
            "*",
            "IF(line IS NOT NULL, monotonically_increasing_id(), NULL) AS position",
            "IF(line != '', monotonically_increasing_id(), NULL) AS serial",
        )
    )
    # Serials are consecutive within a split, so taking the minimum per modulo bucket gives its first lines.
    first_line_exprs = [
        f"min(IF(serial % {PREVIEW_ROWS + 1} = {n}, struct(serial, line), NULL))"
        for n in range(PREVIEW_ROWS + 1)
    ]
    summaries = summarize_splits(
        lines,
        "count(serial) AS n_lines",
        "min(serial) AS serial",
        "min_by(serial IS NULL, position) IS TRUE AS starts_empty",
        f"sort_array(array_compact(array({', '.join(first_line_exprs)}))).line AS opening",
        """count_if((octet_length(line) - octet_length(replace(line, '"'))) % 2 = 1) AS n_unbalanced""",
    )
    # Restore a stripped BOM on the first line. That line then counts even if it is otherwise empty.
    without_bom = "IF(starts_empty, array('') || opening, opening)"
    with_bom = f"transform({without_bom}, (line, at) -> IF(at = 0, {_LATIN1_BOM} || line, line))"
    splits = (
        summaries.withColumn("gained", expr("int(has_mark AND starts_empty)"))
        .withColumns(
            {
                "opening": expr(f"IF(has_mark, {with_bom}, opening)"),
                "n_lines": expr("n_lines + gained"),
            }
        )
        .withColumn(
            "first_row", expr(f"sum(n_lines) OVER ({EXPORT_WINDOW_SPEC}) - n_lines")
        )
        .selectExpr(
            "export",
            "path",
            "split_start",
            "n_lines",
            "n_unbalanced",
            "first_row",
            "first_row + gained - serial AS shift",
            "IF(has_mark, position, NULL) AS marked",
            f"filter(opening, (line, at) -> first_row + at BETWEEN 1 AND {PREVIEW_ROWS}) AS preview",
            f"first(get(opening, 0), true) OVER ({EXPORT_WINDOW_SPEC} {_UNBOUNDED_FRAME}) AS header_line",
        )
    )
    return Exports(lines, with_file_ids(stage(_with_header(splits)), existing_ids))


def count_missing_patterns(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count lines by field count and missing-value positions. These patterns have low cardinality."""
    return (
        lines.selectExpr(*group_cols, "serial", f"{parse_csv_fields('line')} AS fields")
        .groupBy(
            *group_cols,
            expr("size(fields) AS n_fields"),
            expr(
                f"array_compact(transform(fields, (field, at) -> IF({is_missing('field')}, at, NULL))) AS missing"
            ),
        )
        .agg(expr("count(*) AS n_lines"), expr("min(serial) AS serial"))
    )


def summarize_archived_files(archive: DataFrame) -> DataFrame:
    """Aggregate (line_id, file_id, content) archive rows into file_id, n_rows, header, names and header_serial."""
    return _with_header(
        _archived_lines(archive)
        .groupBy("file_id")
        .agg(
            expr("greatest(count(serial) - 1, 0) AS n_rows"),
            expr("min(serial) AS header_serial"),
            expr("min_by(line, serial) AS header_line"),
        )
    )


def count_archived_missing_patterns(archive: DataFrame, files: DataFrame) -> DataFrame:
    """Count missing-value patterns in archived data lines per file_id. ``files`` is from ``summarize_archived_files``."""
    counts = count_missing_patterns(
        _archived_lines(repartition_if_small(archive, "line_id")).where(
            "serial IS NOT NULL"
        ),
        "file_id",
    )
    return _exclude_header_from_counts(
        counts.join(files.select("file_id", "header_serial"), "file_id")
    )


def unpack_archive(archive: DataFrame, out_dir: str, *partition_cols: str) -> None:
    """Write archived exports to a new folder, preserving their bytes. Large exports span multiple part files.

    ``partition_cols`` are additional partition columns that group whole exports into subfolders.
    """
    sort_cols = [*partition_cols, "file_id", "line_id"]
    sorted_lines = archive.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    text_df = sorted_lines.selectExpr(
        *partition_cols, "file_id", "CAST(content AS STRING) AS value"
    )
    text_df.write.partitionBy(*partition_cols, "file_id").text(str(out_dir))


def unpack_to_scratch_inbox(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived exports in ``data_dir`` to a scratch folder and return its path."""
    inbox = scratch_path(spark, "inbox")
    unpack_archive(read_table(spark, data_dir, EXPORT_LINES), inbox)
    return inbox


def _with_header(df: DataFrame) -> DataFrame:
    """Replace ``header_line`` with the ``header`` and ``names`` arrays. Both are empty if there is no header."""
    return df.selectExpr(
        "* EXCEPT (header_line)",
        f"coalesce({parse_csv_fields('header_line')}, array()) AS header",
    ).selectExpr(
        "*", f"transform(header, field -> {normalize_header('field')}) AS names"
    )


def _archived_lines(archive: DataFrame) -> DataFrame:
    lines = archive.selectExpr(
        "file_id", "line_id", f"{decode_export_line('content')} AS line"
    )
    return lines.selectExpr(
        "file_id", "line", "IF(line != '', line_id, NULL) AS serial"
    )


def _exclude_header_from_counts(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "file_id",
        "n_fields",
        "missing",
        "n_lines - int(serial <=> header_serial) AS n_lines",
    )
