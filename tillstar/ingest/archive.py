"""Archive inbox files line by line and restore them byte for byte.

The raw zone drops unknown columns, extra fields and rejected files. The archive is lossless and is stored
in the ``export_lines`` table, which validation and the other ingest queries read.
"""

import logging
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length, lit

from tillstar.ingest.landing import DEFAULT_SOURCE
from tillstar.operators.ordering import add_running_sums
from tillstar.session import distribute_package, get_shuffle_partitions
from tillstar.sources import inbox as inboxes
from tillstar.sources.blobs import create_blob, open_blob
from tillstar.sources.files import qualify_path, exists
from tillstar.sources.scratch import scratch_path, scratch_scope, stage
from tillstar.sources.tables import (
    EXPORT_LINES,
    INBOX_OPTIONS,
    read_table,
    replace_table,
)

log = logging.getLogger(__name__)

ARCHIVE_MANIFEST = "archive_manifest"

_BLOCK_BYTES = 1 << 20


def archive_exports(
    spark: SparkSession,
    inbox: str,
    archive_dir: str,
    source_label: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Overwrite the archive in ``archive_dir`` with every file in ``inbox``, valid or not, and return its lines.

    ``archive_manifest`` records each file's line and byte counts. The job verifies the archive by restoring every
    file from it and comparing with the originals. Compressed files raise an error and must be decompressed first.
    """
    with scratch_scope(spark):
        lines, splits = _scan_inbox(spark, inbox)
        audit_columns = {
            "source_label": lit(source_label),
            "uploaded_at": lit(datetime.now(timezone.utc)),
        }
        archive = replace_table(
            _build_archive_lines(lines, splits).withColumns(audit_columns),
            archive_dir,
            EXPORT_LINES,
        )
        size_aggs = [expr("sum(n_lines) AS n_lines"), expr("max(file_size) AS n_bytes")]
        manifest = replace_table(
            splits.groupBy("file_id", "path").agg(*size_aggs),
            archive_dir,
            ARCHIVE_MANIFEST,
        )

        restore_dir = scratch_path(spark, "restored")
        restore_exports(spark, archive_dir, restore_dir)
        find_mismatches = partial(
            _find_mismatched_files,
            qualify_path(spark, inbox),
            qualify_path(spark, restore_dir),
        )
        paths = manifest.select("path").repartition(get_shuffle_partitions(spark))
        n_mismatched, example_path = (
            paths.mapInArrow(find_mismatches, "path string")
            .selectExpr("count(*)", "min(path)")
            .first()
        )
    if n_mismatched:
        raise RuntimeError(
            f"{n_mismatched} files, such as {example_path}, differ from what {archive_dir} restores"
        )
    n_files, n_bytes = manifest.selectExpr(
        "count(*)", "coalesce(sum(n_bytes), 0)"
    ).first()
    log.info(
        "archived and verified %d files of %d bytes in %s",
        n_files,
        n_bytes,
        archive_dir,
    )
    return archive


def restore_exports(spark: SparkSession, archive_dir: str, folder: str) -> None:
    """Restore archived files to their original paths under a new folder. Each file is streamed by a single task."""
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    distribute_package(spark)
    chunks = read_table(spark, archive_dir, EXPORT_LINES).selectExpr(
        "path", "line_id", "IF(has_feed, concat(content, X'0A'), content) AS chunk"
    )
    chunks = chunks.union(
        read_table(spark, archive_dir, ARCHIVE_MANIFEST).selectExpr(
            "path", "NULL", "X''"
        )
    )
    sorted_chunks = chunks.repartition(
        get_shuffle_partitions(spark), "path"
    ).sortWithinPartitions("path", "line_id")
    written_paths = sorted_chunks.mapInArrow(
        partial(_write_files, qualify_path(spark, folder)), "path string"
    )
    written_paths.write.format("noop").mode("overwrite").save()


def _scan_inbox(spark: SparkSession, inbox: str) -> tuple[DataFrame, DataFrame]:
    """Return an inbox's staged lines, and its input splits with their file IDs and actual sizes."""
    # A file containing only a byte-order mark (BOM) yields no lines, so its size must be read separately.
    bom_candidates = (
        spark.read.format("binaryFile")
        .options(**INBOX_OPTIONS)
        .load(str(inbox))
        .where("length = 3")
    )
    bom_candidates = bom_candidates.select(
        lit(None),
        inboxes.relative_path(spark, inbox, "_metadata.file_path"),
        lit(0),
        "length",
    )
    lines = stage(
        inboxes.scan_inbox(spark, inbox)
        .union(bom_candidates)
        .selectExpr(
            "* EXCEPT (value)",
            "binary(value) AS content",
            "octet_length(value) AS size",
            "IF(value IS NULL, NULL, monotonically_increasing_id()) AS position",
        )
    )
    splits = stage(
        inboxes.summarize_splits(lines, "count(position) AS n_lines")
        .withColumn(
            "lacks_feed",
            expr(
                "lacks_feed AND split_start = max(split_start) OVER (PARTITION BY path)"
            ),
        )
        .withColumn("n_bytes", expr("n_bytes + IF(has_mark, 3, 0) - int(lacks_feed)"))
        .selectExpr(
            "*",
            f"sum(n_lines) OVER ({inboxes.EXPORT_WINDOW_SPEC}) - n_lines AS lines_before",
            f"sum(n_bytes) OVER ({inboxes.EXPORT_WINDOW_SPEC}) - n_bytes AS bytes_before",
        )
    )
    compressed_split = splits.where(inboxes.IS_COMPRESSED).first()
    if compressed_split:
        raise ValueError(
            f"{compressed_split.path} is compressed and could not be restored byte for byte"
        )
    return lines.where("position IS NOT NULL"), inboxes.with_file_ids(splits)


def _build_archive_lines(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Number the lines and recover the BOMs and line feeds the reader dropped. Windows span at most one split."""
    sort_keys = ["file_id", length("path"), "path", "split_start"]
    splits = add_running_sums(
        splits.withColumnRenamed("position", "first"),
        sort_keys,
        last_id="greatest(n_lines, 1)",
    )
    preceding_window = "PARTITION BY path, split_start ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    indexed_lines = (
        splits.where("n_lines > 0 OR has_mark")
        .join(
            lines.select("path", "split_start", "position", "content"),
            ["path", "split_start"],
            "left",
        )
        .withColumn("index", expr("coalesce(position - first, 0)"))
        .withColumn(
            "mark", expr(f"IF(has_mark AND index = 0, {inboxes.BYTE_ORDER_MARK}, X'')")
        )
        .withColumn("content", expr("concat(mark, coalesce(content, X''))"))
    )
    return indexed_lines.selectExpr(
        "last_id - greatest(n_lines, 1) + index + 1 AS line_id",
        "file_id",
        "content",
        "lines_before + index + 1 AS line_no",
        f"bytes_before + coalesce(sum(length(content) + 1L) OVER ({preceding_window}), 0) AS byte_offset",
        "path",
        "index < n_lines - int(lacks_feed) AS has_feed",
    )


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["path"].to_pylist(), batch["chunk"].to_pylist())
    )
    for path, chunks in groupby(rows, itemgetter(0)):
        with create_blob(f"{folder}/{path}") as file:
            file.writelines(map(itemgetter(1), chunks))
        yield pa.record_batch({"path": [path]})


def _find_mismatched_files(
    one: str, other: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def contents_differ(path: str) -> bool:
        with open_blob(f"{one}/{path}") as original, open_blob(
            f"{other}/{path}"
        ) as restored:
            block_offsets = range(
                0, max(original.size(), restored.size()), _BLOCK_BYTES
            )
            return any(
                original.read(_BLOCK_BYTES) != restored.read(_BLOCK_BYTES)
                for _ in block_offsets
            )

    for batch in batches:
        yield batch.filter(
            [contents_differ(path) for path in batch["path"].to_pylist()]
        )
