"""Streaming tests for late-arriving rows, restarts, and batches that fail after writing their tables."""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, list_data_files, records, collect_rows
from tests.tables import (
    BASE_TIMESTAMP,
    make_dim_date_row,
    export,
    make_raw_line,
    write_tables,
)
from tillstar.ingest.validation import ValidationRules
from tillstar.schema import DIMENSIONS, FOREIGN_KEYS
from tillstar.sources.tables import stream_folder
from tillstar.streaming.job import ON_DISK_STATE
from tillstar.streaming.loads import CleanLineStream, IngestStream, StarStream
from tillstar.streaming.monitors import CategoryTotalsStream, MonthlyTrendStream
from tillstar.streaming.queries import stream_star_load
from tillstar.warehouse.queries import clean_order_lines
from tillstar.warehouse.star import read_star


def run(job, source, crash: bool = False):
    """Run a job to completion. With ``crash``, first fail it between writing a batch and checkpointing it."""
    if crash:

        def commit_then_fail(batch_df, batch_id):
            type(job).commit(job, batch_df, batch_id)
            raise InterruptedError("planned crash")

        job.commit = commit_then_fail
        with pytest.raises(StreamingQueryException, match="planned crash"):
            job.start(source).awaitTermination()
        del job.commit
    job.start(source).awaitTermination()
    return job


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that writes rows to a new inbox file and returns a streaming DataFrame over the inbox."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def add_input_file(table: str, *rows):
        staged_file = Path(
            write_tables(tmp_path / "outbox", **{table: rows}), f"{table}.parquet"
        )
        staged_file.rename(inbox / f"{len(list(inbox.iterdir()))}.parquet")
        return stream_folder(spark, inbox)

    return add_input_file


def test_late_arriving_earlier_version_replaces_stored_line(spark, tmp_path, arrive):
    def load_and_get_positions(*positions: int, crash: bool = False) -> list[int]:
        lines = [
            make_raw_line(position, order_id=["N/A", None, "O1"][position % 3])
            for position in positions
        ]
        run(CleanLineStream(spark, tmp_path), arrive("raw_order_lines", *lines), crash)
        return sorted(
            line["src_pos"]
            for line in records(
                spark.read.parquet(f"{tmp_path}/clean_order_lines.parquet")
            )
        )

    assert load_and_get_positions(30, 32, 35) == [30, 32]
    assert load_and_get_positions(10, 38, crash=True) == [10, 32]
    assert load_and_get_positions(10, 10, 21, 2) == [2, 10]
    assert all(spark.conf.get(key, None) is None for key in ON_DISK_STATE)


def test_rewrites_only_files_with_superseded_rows_even_after_crash(
    spark, tmp_path, arrive, monkeypatch
):
    table_path = tmp_path / "clean_order_lines.parquet"
    for lines in ([make_raw_line(5), make_raw_line(6)], [make_raw_line(7)]):
        job = run(CleanLineStream(spark, tmp_path), arrive("raw_order_lines", *lines))
    unaffected_files = list_data_files(table_path / "batch_id=1")
    source = arrive("raw_order_lines", make_raw_line(1, order_id="O5"))

    def truncate_partition_then_fail(df, *_):
        df.drop("batch_id", "part").limit(0).write.parquet(
            f"{table_path}/batch_id=0/part=0", mode="overwrite"
        )
        raise InterruptedError("planned crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned crash"
    ):
        patch.setattr(
            "tillstar.streaming.job.replace_partitions", truncate_partition_then_fail
        )
        run(job, source)
    run(CleanLineStream(spark, tmp_path), source)
    assert_same_rows(
        spark.read.parquet(str(table_path)).select("src_pos"), [(1,), (6,), (7,)]
    )
    assert list_data_files(table_path / "batch_id=1") == unaffected_files


def test_surrogate_keys_are_stable_across_batches(spark, tmp_path, arrive):
    def load_and_get_customers(*lines: dict, crash: bool = False) -> list[tuple]:
        run(StarStream(spark, tmp_path), arrive("raw_order_lines", *lines), crash)
        star = read_star(spark, tmp_path)
        return sorted(
            collect_rows(
                star.lines("customer_id").select(
                    "src_pos", "customer_id", "customer_key"
                )
            )
        )

    assert load_and_get_customers(
        make_raw_line(5, customer_id="B"), make_raw_line(6, customer_id=None)
    ) == [(5, "B", 1), (6, None, 2)]
    late_lines = [
        make_raw_line(1, customer_id="A"),
        make_raw_line(2, customer_id="NA"),
        make_raw_line(3, customer_id="B", order_id="O6"),
    ]
    assert load_and_get_customers(*late_lines, crash=True) == [
        (1, "A", 3),
        (2, None, 2),
        (3, "B", 1),
        (5, "B", 1),
    ]


def test_streamed_star_matches_batch_clean_lines(spark, awkward_dir):
    streamed = stream_star_load(spark, awkward_dir).toArrow()
    without_keys = streamed.drop_columns(list(FOREIGN_KEYS))
    assert_same_rows(
        without_keys,
        clean_order_lines(spark, awkward_dir).select(*without_keys.column_names),
    )
    for dimension in DIMENSIONS:
        key_pairs = set(
            collect_rows(streamed.select([dimension.key, *dimension.identity]))
        )
        assert (
            len(key_pairs)
            == len({pair[0] for pair in key_pairs} - {None})
            == len({pair[1:] for pair in key_pairs})
        )


def test_ingests_each_export_exactly_once_regardless_of_file_age(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "9.csv").touch()
    job = IngestStream(spark, tmp_path, inbox, rules=ValidationRules(min_rows=2))
    for file_id, n_rows, crash in ((1, 3, True), (2, 1, False), (3, 2, False)):
        (inbox / f"{file_id}.csv").write_bytes(
            b"\n".join(export(make_raw_line(n // 2) for n in range(n_rows)))
        )
        if file_id == 3:
            os.utime(inbox / "3.csv", (1e9, 1e9))
        run(job, job.source(), crash)
    expected = [
        (1, "passed", 3, 3, 2),
        (2, "too_few_rows", 1, 0, 0),
        (3, "passed", 2, 2, 1),
    ]
    assert_same_rows(job.verdicts(), [*expected, (9, "missing_columns", 0, 0, 0)])


def test_later_export_with_colliding_file_id_gets_new_id(spark, tmp_path):
    for branch in ("north", "south"):
        (tmp_path / "inbox" / branch).mkdir(parents=True)
        (tmp_path / "inbox" / branch / "7.csv").write_bytes(
            b"\n".join(export([make_raw_line(1)]))
        )
        job = IngestStream(
            spark, tmp_path, tmp_path / "inbox", rules=ValidationRules(min_rows=1)
        )
        run(job, job.source())
    assert_same_rows(job.verdicts(), [(7, "passed", 1, 1, 1), (8, "passed", 1, 1, 1)])


def test_order_split_across_batches_is_counted_once(spark, tmp_path, arrive):
    data_dir = write_tables(
        tmp_path / "star", wh_dim_date=[make_dim_date_row(1, date(2022, 5, 9))]
    )
    dim_date_df = read_star(spark, data_dir)["dim_date"]
    for fact_id, order_id, crash in (
        (1, "O1", False),
        (90_000, "O1", True),
        (3, None, False),
    ):
        row = {"fact_id": fact_id, "order_id": order_id, "date_key": 1, "sales": 2.5}
        job = run(
            MonthlyTrendStream(spark, tmp_path, dim_date_df),
            arrive("wh_fact_orders", row),
            crash,
        )
    assert_same_rows(job.report(), [(2022, 5, "May", 7.5, None, 1)])


def test_category_totals_apply_cdc_events_and_ignore_stale_ones(
    spark, tmp_path, arrive
):
    data_dir = write_tables(
        tmp_path / "star",
        wh_dim_product=[
            {"product_key": 1, "category": "Old"},
            {"product_key": 2, "category": "New"},
        ],
        wh_fact_orders=[
            {"fact_id": 1, "product_key": 1, "sales": 10, "profit": 1},
            {"fact_id": 2, "product_key": 1},
        ],
    )

    def apply_change_and_get_totals(
        change_id: int, change_kind: str, crash: bool = False, **row
    ) -> list[tuple]:
        change = {
            "change_id": change_id,
            "changed_at": BASE_TIMESTAMP,
            "change_kind": change_kind,
            **row,
        }
        job = CategoryTotalsStream(spark, tmp_path, read_star(spark, data_dir))
        return sorted(
            collect_rows(
                run(job, arrive("fact_order_changes", change, change), crash).report()
            )
        )

    updated_totals = apply_change_and_get_totals(
        5, "update", fact_id=1, product_key=2, sales=7
    )
    assert updated_totals == [("New", 1, 7, None), ("Old", 1, None, None)]
    # Later batches rely only on streaming state: neither the stored fact table nor its copy is read again.
    for file in [
        Path(data_dir, "wh_fact_orders.parquet"),
        *list_data_files(tmp_path / "stored_versions"),
    ]:
        pq.write_table(pq.read_table(file)[:0], file)
        file.with_name(f".{file.name}.crc").write_bytes(b"")
    assert apply_change_and_get_totals(9, "delete", crash=True, fact_id=2) == [
        ("New", 1, 7, None)
    ]
    assert apply_change_and_get_totals(
        8, "insert", fact_id=2, product_key=1, sales=99
    ) == [("New", 1, 7, None)]
