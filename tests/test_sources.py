"""Tests for the export and CSV readers and the shared scratch space. All file contents are synthetic."""

import gzip
import os
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, list_data_files, collect_rows, settings
from tests.tables import HEADER, archive, export, make_raw_line, write_tables
from tillstar.session import run_in_parallel
from tillstar.sources.exports import read_exports, unpack_to_scratch_inbox
from tillstar.sources.scratch import (
    resolve_output_folder,
    scratch_scope,
    get_shared_folder,
    stage,
)
from tillstar.sources.tables import read_raw_csv, read_table

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "20000",
    "spark.sql.files.openCostInBytes": "0",
}

# Stub for a cluster session with no shared folder configured.
FAKE_CLUSTER_SESSION = SimpleNamespace(
    conf={}, sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
)


def test_row_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    lines = export(make_raw_line(n) for n in range(1, 2001))
    (tmp_path / "7.csv").write_bytes(b"\n" * 30_000 + b"\n\n".join(lines))
    (tmp_path / "8.csv").write_bytes(b"\r\n".join(lines[:501]) + b"\r\n")
    (tmp_path / "9.csv.gz").write_bytes(gzip.compress(b"\n".join(lines[:4])))
    with settings(spark, SMALL_SPLITS_CONF):
        df = (
            read_exports(spark, tmp_path)
            .rows()
            .select("file_id", "row_no", "order_id", "profit")
        )
    row_counts = {7: 2000, 8: 500, 9: 3}
    assert_same_rows(
        df,
        [
            (file_id, n, f"O{n}", "25")
            for file_id, n_rows in row_counts.items()
            for n in range(1, n_rows + 1)
        ],
    )


def test_similarly_named_files_are_read_as_separate_exports(spark, tmp_path):
    for index, name in enumerate(
        ["north/sales.csv", "south/sales.csv", "branch 7-2024.csv", "branch 8-2024.csv"]
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(b"\n".join(export([make_raw_line(index)])))
    assert_same_rows(read_exports(spark, tmp_path).files.select("n_rows"), [(1,)] * 4)


def test_fallback_file_ids_follow_path_order_regardless_of_inbox_location(
    spark, tmp_path
):
    names = [
        "north/20240101.csv",
        "sales 2024+01.csv",
        "sales-2024-02.csv",
        "sales-2024-03.csv",
        "south/20240101.csv",
    ]
    for inbox in (tmp_path / "inbox", tmp_path / "moved elsewhere" / "é"):
        for index, name in enumerate(names):
            (inbox / name).parent.mkdir(parents=True, exist_ok=True)
            (inbox / name).write_bytes(b"\n".join(export([make_raw_line(index)])))
        exports = read_exports(spark, inbox)
        assert_same_rows(
            exports.files.select("file_id", "path"),
            list(enumerate(names, start=20240101)),
        )
        assert collect_rows(exports.rows().orderBy("file_id").select("order_id")) == [
            (f"O{n}",) for n in range(5)
        ]
    assert collect_rows(
        read_exports(spark, inbox / names[1]).files.select("path", "n_rows")
    ) == [(names[1], 1)]


def test_unpacking_large_export_preserves_bytes_across_part_files(
    spark, tmp_path, as_if_large
):
    exports = {
        1: [bytes([byte]) * 3 for byte in range(256) if byte != 10],
        2: [b"", b" a "],
    }
    inbox = Path(
        unpack_to_scratch_inbox(
            spark, write_tables(tmp_path, export_lines=archive(exports))
        )
    )
    parts = {
        file_id: sorted(inbox.glob(f"file_id={file_id}/part-*")) for file_id in exports
    }
    assert len(parts[1]) > 1
    for file_id, lines in exports.items():
        assert (
            b"".join(part.read_bytes() for part in parts[file_id])
            == b"\n".join(lines) + b"\n"
        )


def test_raw_csv_preserves_row_order_and_values(spark, tmp_path):
    name = 'Désk 48", oak'
    (tmp_path / "sales.csv").write_bytes(
        b"\n".join(
            export(
                [make_raw_line(n, product_name=name) for n in range(900)],
                ["Row ID", *HEADER],
            )
        )
    )
    with settings(spark, SMALL_SPLITS_CONF):
        raw_df = (
            read_raw_csv(spark, tmp_path)
            .orderBy("src_pos")
            .select("order_id", "product_name", "postal_code")
        )
        assert collect_rows(raw_df) == [(f"O{n}", name, "01040") for n in range(900)]


def test_raw_csv_supports_quoted_multiline_values(spark, tmp_path):
    header, line = export([make_raw_line(1)])
    (tmp_path / "sales.csv").write_bytes(
        header + b"\n" + line.replace(b"Speaker", b'"two\nlines"')
    )
    assert collect_rows(
        read_raw_csv(spark, tmp_path, multi_line=True).select("product_name")
    ) == [("two\nlines",)]


@pytest.mark.parametrize(
    ("header", "complaint"),
    [([*HEADER, "ship-mode"], "ship_mode"), (HEADER[1:], "order_id")],
)
def test_raw_csv_rejects_duplicate_or_missing_columns(
    spark, tmp_path, header, complaint
):
    (tmp_path / "sales.csv").write_bytes(b"\n".join(export([make_raw_line(1)], header)))
    with pytest.raises(ValueError, match=complaint):
        read_raw_csv(spark, tmp_path)


def test_scratch_scope_cleans_up_only_its_own_staged_files(spark):
    unscoped_df = stage(spark.range(3))
    files_before = list_data_files(get_shared_folder(spark))
    with scratch_scope(spark):
        run_in_parallel(spark, lambda n_rows: stage(spark.range(n_rows)), [1, 2])
        assert list_data_files(get_shared_folder(spark)) > files_before
    assert list_data_files(get_shared_folder(spark)) == files_before
    assert unscoped_df.count() == 3


def test_parallel_jobs_have_isolated_local_properties(spark):
    barrier = Barrier(2)

    def set_and_get_label(name: str) -> str:
        spark.sparkContext.setLocalProperty("label", name)
        barrier.wait(60)
        return spark.sparkContext.getLocalProperty("label")

    assert run_in_parallel(spark, set_and_get_label, ["a", "b"]) == {"a": "a", "b": "b"}


def test_rejects_output_folder_equal_to_input_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="another folder"):
        resolve_output_folder(spark, str(tmp_path), f"file://{tmp_path}/")
