"""Tests for shuffle volume, write volume and memory usage when loading tables with wide rows."""

import random
from datetime import timedelta

import pytest

from tests.support import (
    assert_same_rows,
    list_data_files,
    records,
    settings,
    stage_metrics,
)
from tests.tables import BASE_TIMESTAMP, make_raw_line, write_tables
from tillstar.ingest.compaction import land_by_day
from tillstar.operators import sizing
from tillstar.operators.bloom import deduplicate_wide_rows
from tillstar.operators.rows import first_per_key
from tillstar.registry import discover_queries
from tillstar.sources.tables import read_raw_zone

N_LINES = 2000
N_REPEATS = 40
N_DAYS = 210
NAME_BYTES = 2000
TABLE_BYTES = N_LINES * NAME_BYTES


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory) -> str:
    """Write raw lines with a few duplicate order IDs. Product names are random so they do not compress."""
    rng = random.Random(1)
    lines = [
        make_raw_line(
            n,
            order_id=f"O{n % (N_LINES - N_REPEATS)}",
            product_name=rng.randbytes(NAME_BYTES // 2).hex(),
            uploaded_at=BASE_TIMESTAMP + timedelta(days=n % N_DAYS),
        )
        for n in range(N_LINES)
    ]
    return write_tables(tmp_path_factory.mktemp("wide"), raw_order_lines=lines)


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory) -> str:
    """Write raw lines with no dimension key skew. Long random order IDs make the fact table as large as the input."""
    rng = random.Random(1)
    lines = [
        make_raw_line(
            n,
            order_id=rng.randbytes(NAME_BYTES // 2).hex(),
            order_date=f"{BASE_TIMESTAMP + timedelta(days=n % N_DAYS):%d/%m/%Y}",
            customer_id=f"C{n}",
            product_id=f"P{n}",
            city=f"Town {n}",
        )
        for n in range(N_LINES)
    ]
    return write_tables(tmp_path_factory.mktemp("varied"), raw_order_lines=lines)


def run_with_metrics(
    spark, query_name: str, data_dir: str, broadcast: str = "64k"
) -> tuple[list[dict], list[dict]]:
    """Return a query's rows and stage metrics, with the broadcast threshold and split size below the table size."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast,
        "spark.sql.files.maxPartitionBytes": "2m",
    }
    with settings(spark, conf), stage_metrics(spark) as stages:
        rows = records(discover_queries()[query_name](spark, data_dir))
    return rows, stages


def sum_stage_metric(stages: list[dict], metric: str) -> int:
    return sum(stage[metric] for stage in stages)


def test_deduplicate_wide_rows_matches_first_per_key(spark, as_if_large):
    df = spark.range(0, 6000, numPartitions=4).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id % 5500) AS a", "IF(id % 4 = 0, NULL, 'x') AS b"
    )
    df = df.union(df.where("id % 7 = 0"))
    assert_same_rows(
        deduplicate_wide_rows(df, ["a", "b"], "id"), first_per_key(df, ["a", "b"], "id")
    )


def test_clean_stream_shuffles_only_duplicate_lines(spark, wide_dir):
    rows, stages = run_with_metrics(
        spark, "stream_clean_lines", wide_dir, broadcast="-1"
    )
    assert sorted(row["src_pos"] for row in rows) == list(range(N_LINES - N_REPEATS))
    assert sum_stage_metric(stages, "shuffled_bytes") < TABLE_BYTES / 2


def test_star_stream_shuffles_only_duplicate_lines(spark, wide_dir):
    rows, stages = run_with_metrics(spark, "stream_star_load", wide_dir)
    assert sorted(row["src_pos"] for row in rows) == list(range(N_LINES - N_REPEATS))
    assert sum_stage_metric(stages, "shuffled_bytes") < TABLE_BYTES / 2


def test_replay_splits_input_into_batches_without_buffering(spark, wide_dir):
    rows, stages = run_with_metrics(spark, "stream_upload_quality", wide_dir)
    assert (len(rows), sum(row["n_rows"] for row in rows)) == (N_DAYS, N_LINES)
    assert [
        stage["memory_bytes"]
        for stage in stages
        if stage["written_bytes"] > TABLE_BYTES / 2
    ] == [0]


def test_compaction_rewrites_lines_without_buffering(spark, wide_dir):
    rows, stages = run_with_metrics(spark, "compact_raw_zone", wide_dir)
    assert (
        sum_stage_metric(rows, "n_rows"),
        sum_stage_metric(rows, "files_before"),
    ) == (N_LINES, N_DAYS)
    high_io_stages = [
        stage
        for stage in stages
        if stage["shuffled_bytes"] + stage["written_bytes"] > TABLE_BYTES / 2
    ]
    assert {stage["memory_bytes"] for stage in high_io_stages} == {0}


def test_days_in_same_task_are_written_to_separate_files(spark, wide_dir, tmp_path):
    landed_df = land_by_day(read_raw_zone(spark, wide_dir), tmp_path, rows_per_file=6)
    file_days_df = landed_df.selectExpr("_metadata.file_path", "uploaded_at").distinct()
    assert N_DAYS < file_days_df.count() == len(list_data_files(tmp_path))


@pytest.mark.parametrize(
    "name",
    [
        "clean_order_lines",
        "incremental_star_load",
    ],
)
def test_only_duplicate_lines_are_sorted_and_shuffled(spark, wide_dir, name):
    rows, stages = run_with_metrics(spark, name, wide_dir)
    assert len(rows) == len({row["order_id"] for row in rows}) == N_LINES - N_REPEATS
    assert sum_stage_metric(stages, "shuffled_bytes") < TABLE_BYTES / 2


def test_bounded_tasks_respects_overrides_and_restores_session_conf(
    spark, wide_dir, monkeypatch
):
    def get_partition_conf() -> list[str | None]:
        names = (
            "files.maxPartitionBytes",
            "adaptive.advisoryPartitionSizeInBytes",
            "shuffle.partitions",
        )
        return [spark.conf.get(f"spark.sql.{name}", None) for name in names]

    raw_df = read_raw_zone(spark, wide_dir)
    original_conf = get_partition_conf()
    task_bytes = raw_df.selectExpr("_metadata.file_size").first()[0] // 20 + 1
    monkeypatch.setattr(sizing, "_TASK_BYTES", task_bytes)
    with pytest.raises(InterruptedError), sizing.bounded_tasks(
        raw_df
    ), sizing.bounded_tasks(raw_df):
        assert get_partition_conf() == [str(task_bytes), str(task_bytes), "20"]
        raise InterruptedError
    assert get_partition_conf() == original_conf

    overrides = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.shuffle.partitions": "50",
    }
    with settings(spark, overrides), sizing.bounded_tasks(raw_df):
        assert get_partition_conf() == ["1m", str(task_bytes), "50"]


@pytest.mark.parametrize(
    "name",
    [
        "clean_order_lines",
        "incremental_star_load",
    ],
)
def test_shuffle_preserves_parallelism_for_table_with_many_splits(
    spark, varied_dir, as_if_large, name
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "128k"}), stage_metrics(
        spark
    ) as stages:
        rows = records(discover_queries()[name](spark, varied_dir))
    assert len(rows) == len({row["order_id"] for row in rows}) == N_LINES
    assert max(stage["task_rows"] for stage in stages) < N_LINES / 8
