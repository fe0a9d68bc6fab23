"""Compact the small files that nightly loads leave in the raw zone's monthly partitions.

Partition overwrite is not atomic: a job can fail after Spark deletes the old folder but before it moves the new
one in. Rows are therefore backed up next to the raw zone and verified first, and a state file records the backup
path until the partitions have been overwritten from it. A run that finds a pending backup finishes that overwrite first.
"""

import json
import logging
from collections.abc import Callable
from contextlib import suppress
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, lit, pmod

from tillstar.functions.dates import utc_date
from tillstar.ingest.landing import list_month_partitions, with_upload_month
from tillstar.sources.files import read_text_file, write_text_file
from tillstar.sources.scratch import recovery_folder
from tillstar.sources.tables import (
    RAW_LINES,
    read_table,
    replace_partitions,
    replace_table,
    unsorted_writes,
)

log = logging.getLogger(__name__)

# Spark streams shuffle writes for up to this many partitions. Above that, each task first buffers its whole split.
_STREAMED_PARTITIONS = 200


def land_by_day(
    raw_lines: DataFrame, data_dir: str, rows_per_file: int = 2_000_000
) -> DataFrame:
    """Overwrite the raw zone using the nightly load layout: partitioned by UTC month, with separate files per day."""
    day_expr = f"unix_date({utc_date('uploaded_at')})"
    # Safe to collect: there is only one row per calendar day.
    rows_per_day = dict(
        raw_lines.groupBy(expr(f"{day_expr} AS day")).count().orderBy("day").collect()
    )
    files_per_day = {
        day: ceil(count / rows_per_file) for day, count in rows_per_day.items()
    }
    # Allow a task per file in any 31-day window, so no task receives two files of the same month and merges them.
    daily_file_counts = list(files_per_day.values())
    rolling_file_counts = [
        sum(daily_file_counts[start : start + 31])
        for start in range(len(daily_file_counts))
    ]
    n_tasks = max(
        _STREAMED_PARTITIONS,
        ceil(sum(rows_per_day.values()) / rows_per_file),
        *rolling_file_counts,
    )
    repartitioned = _repartition_for_write(
        with_upload_month(raw_lines), day_expr, files_per_day, n_tasks
    )
    with unsorted_writes(raw_lines.sparkSession):
        return replace_table(repartitioned, data_dir, RAW_LINES, ["upload_month"])


def compact_months(
    spark: SparkSession,
    data_dir: str,
    target_bytes: int = 128 << 20,
    before_swap: Callable[[], None] = lambda: None,
) -> list[str]:
    """Compact every month except the latest into files of about ``target_bytes``; return the months rewritten.

    Months that already have few enough files or are unchanged since their last compaction are skipped. Rerun to
    recover from an interruption. ``before_swap`` is called once the backup is verified and may abort the run.
    """
    state_path = f"{data_dir}/_compaction"
    state = {"finished": {}, "copy": None, "n_files": {}}
    # The state file is only written while the raw zone is consistent, so a partial write is safe to ignore.
    with suppress(json.JSONDecodeError):
        state = json.loads(read_text_file(spark, state_path) or "")

    def get_partition_stats() -> dict[str, list]:
        return {
            month: [n_files, size_kb]
            for month, n_files, size_kb in list_month_partitions(
                spark, data_dir
            ).collect()
        }

    def swap_partitions() -> None:
        backup = spark.read.parquet(state["copy"])
        repartitioned = _repartition_for_write(backup, "upload_month", state["n_files"])
        with unsorted_writes(spark):
            replace_partitions(repartitioned, data_dir, RAW_LINES, ["upload_month"])
        _require_same_rows(backup, _read_months(spark, data_dir, state["n_files"]))
        state["finished"].update(
            {
                month: stats
                for month, stats in get_partition_stats().items()
                if month in state["n_files"]
            }
        )
        write_text_file(spark, state_path, json.dumps({**state, "copy": None}))

    recovered_months = []
    if state["copy"]:
        swap_partitions()
        recovered_months = list(state["n_files"])
        log.warning(
            "finished an interrupted compaction; its copy in %s is no longer needed",
            state["copy"],
        )

    closed_month_stats = dict(sorted(get_partition_stats().items())[:-1])
    target_file_counts = {
        month: ceil(size_kb * 1024 / target_bytes)
        for month, (_, size_kb) in closed_month_stats.items()
    }
    months_to_compact = {
        month: n
        for month, n in target_file_counts.items()
        if n < closed_month_stats[month][0]
        and state["finished"].get(month) != closed_month_stats[month]
    }
    if months_to_compact:
        with recovery_folder(spark, data_dir) as backup_dir:
            source_rows = _read_months(spark, data_dir, months_to_compact)
            source_rows.write.parquet(backup_dir)
            _require_same_rows(source_rows, spark.read.parquet(backup_dir))
            state.update(copy=backup_dir, n_files=months_to_compact)
            write_text_file(spark, state_path, json.dumps(state))
            before_swap()
            swap_partitions()
    return sorted([*recovered_months, *months_to_compact])


def _read_months(spark: SparkSession, data_dir: str, months: dict) -> DataFrame:
    raw_zone = read_table(spark, data_dir, RAW_LINES)
    return raw_zone.where(col("upload_month").isin(list(months)))


def _repartition_for_write(
    df: DataFrame, group_expr: str, files_per_group: dict, max_tasks: int | None = None
) -> DataFrame:
    """Repartition ``df`` so that each ``group_expr`` value is written to at most its allotted number of files.

    Each file gets its own task, up to ``max_tasks``; beyond that, files are assigned round-robin.
    """
    if not files_per_group:
        return df
    *offsets, total_files = accumulate(files_per_group.values(), initial=0)
    # A literal map from each group to its partition offset and count. The leading columns identify a line.
    layout_json = json.dumps(
        dict(zip(files_per_group, zip(offsets, files_per_group.values())))
    )
    partition_range = from_json(lit(layout_json), "map<string, array<int>>")[
        expr(f"string({group_expr})")
    ]
    n_tasks = min(total_files, max_tasks or total_files)
    return df.repartitionById(
        n_tasks,
        (partition_range[0] + pmod(F.hash(*df.columns[:2]), partition_range[1]))
        % n_tasks,
    )


def _require_same_rows(expected: DataFrame, actual: DataFrame) -> None:
    def compute_checksums(df: DataFrame) -> set:
        hash_inputs = ", ".join(
            f"`{column}`, isnull(`{column}`)" for column in expected.columns
        )
        checksum = expr(f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(20, 0)))")
        return set(df.groupBy("upload_month").agg(F.count("*"), checksum).collect())

    mismatched_months = sorted(
        {month for month, *_ in compute_checksums(expected) ^ compute_checksums(actual)}
    )
    if mismatched_months:
        raise RuntimeError(
            f"compaction would change the rows of {', '.join(mismatched_months)}"
        )
