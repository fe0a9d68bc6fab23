"""Scan inbox files as text in input splits and map each file to its export.

An export is either a single file or a ``file_id=<n>`` folder of part files ordered by name. A numbered
export (``12.csv``, ``file_id=12``) uses that number as its ``file_id``. Unnumbered exports, and those whose
number is already in use, are assigned the next ids in path order. Paths are relative to the inbox, so moving
the inbox does not affect the results.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    nullif,
    regexp_replace,
    replace,
    substring,
    substring_index,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from tillstar.operators.ordering import add_row_numbers
from tillstar.sources.files import hadoop_path
from tillstar.sources.scratch import stage
from tillstar.sources.tables import INBOX_OPTIONS

BYTE_ORDER_MARK = "X'EFBBBF'"
EXPORT_WINDOW_SPEC = "PARTITION BY export ORDER BY length(path), path, split_start"
IS_COMPRESSED = r"path RLIKE r'\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$'"

_EXPORT_PATH = r"regexp_replace(path, r'((?:^|/)file_id=-?[0-9]+)/[^/]+$', '$1')"
_EXPORT_NUMBER = r"try_cast(regexp_extract(export, r'(?:^|/)(?:file_id=)?(-?[0-9]+)(?:\.[^/0-9][^/]*)?$') AS BIGINT)"


def scan_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read undecoded lines under ``folder`` as a batch or stream with value, path, split_start and file_size."""
    text_df = reader.options(**INBOX_OPTIONS).text(str(folder), lineSep="\n")
    return text_df.select(
        "value",
        relative_path(text_df.sparkSession, folder, "_metadata.file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        "_metadata.file_size",
    )


def scan_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``scan_lines`` plus a null-valued placeholder row per file, so that zero-byte files are included."""
    lines = scan_lines(spark.read, folder)
    return lines.unionByName(_listed_files(lines, folder), allowMissingColumns=True)


def scan_empty_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``scan_inbox`` placeholder rows for zero-byte exports, which produce no rows in a text stream."""
    non_empty_files = (
        spark.read.format("binaryFile").options(**INBOX_OPTIONS).load(str(folder))
    )
    non_empty_paths = non_empty_files.select(
        relative_path(spark, folder, "_metadata.file_path")
    )
    return (
        _listed_files(non_empty_files, folder)
        .where(f"path = {_EXPORT_PATH}")
        .join(non_empty_paths, "path", "anti")
    )


def relative_path(spark: SparkSession, folder: str, uri_col: str) -> Column:
    """Return a ``path`` column with the file URI relative to ``folder``, or the file name if ``folder`` is a file."""
    filesystem, fs_path = hadoop_path(spark, folder)
    root = filesystem.makeQualified(fs_path).toUri().getRawPath().rstrip("/")
    relative_uri = substring(
        regexp_replace(uri_col, "^[^/]*(//[^/]*)?", ""), len(root) + 2, 1 << 20
    )
    encoded_path = coalesce(
        nullif(relative_uri, lit("")), substring_index(uri_col, "/", -1)
    )
    return url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias("path")


def summarize_splits(lines: DataFrame, *extra_aggs: str) -> DataFrame:
    """Aggregate staged lines to one row per split. Requires an increasing ``position`` and a ``size`` in bytes.

    Returns ``extra_aggs``, the export, the first position, and two flags that Hadoop's line reader does not expose:
    ``has_mark`` (a byte-order mark was stripped at the start of this split) and ``lacks_feed`` (the file has no
    trailing newline). Both are inferred from the file size, so they only work for uncompressed files.
    """
    base_aggs = (
        "max(file_size) AS file_size",
        "min(position) AS position",
        "coalesce(sum(size + 1L), 0) AS n_bytes",
    )
    size_diff = f"IF({IS_COMPRESSED}, 0, file_size - sum(n_bytes) OVER (PARTITION BY export, path))"
    return (
        lines.groupBy("path", "split_start")
        .agg(*map(expr, base_aggs + extra_aggs))
        .selectExpr("*", f"{_EXPORT_PATH} AS export")
        .repartition("export")
        .selectExpr("*", f"{size_diff} AS unexplained")
        .selectExpr(
            "* EXCEPT (unexplained)",
            "split_start = 0 AND unexplained >= 2 AS has_mark",
            "unexplained IN (-1, 2) AS lacks_feed",
        )
    )


def with_file_ids(
    splits: DataFrame, existing_ids: DataFrame | None = None
) -> DataFrame:
    """Assign a ``file_id`` to each ``export`` in the staged splits, avoiding collisions with ``existing_ids``."""
    candidates = splits.selectExpr("*", f"{_EXPORT_NUMBER} AS file_id")
    assigned = (
        candidates.where("file_id IS NOT NULL")
        .groupBy("file_id")
        .agg(expr("min(export) AS export"))
    )
    used_ids = candidates.select("file_id")
    if existing_ids is not None:
        assigned = assigned.join(existing_ids, "file_id", "anti")
        used_ids = used_ids.union(existing_ids.select("file_id"))
    unassigned = splits.select("export").join(assigned, "export", "anti")
    if unassigned.isEmpty():
        return candidates
    max_id = used_ids.selectExpr("coalesce(max(file_id), 0)").first()[0]
    return stage(
        splits.join(
            assigned.union(
                add_row_numbers(unassigned.distinct(), "file_id", ["export"], max_id)
            ),
            "export",
        )
    )


def _listed_files(df: DataFrame, folder: str) -> DataFrame:
    """Return one placeholder row per input file of ``df``, representing an empty first split."""
    input_files = df.sparkSession.createDataFrame(
        pa.table({"uri": pa.array(df.inputFiles(), pa.string())})
    )
    paths = input_files.coalesce(1).select(
        relative_path(df.sparkSession, folder, "uri")
    )
    return paths.selectExpr("path", "0L AS split_start", "0L AS file_size")
