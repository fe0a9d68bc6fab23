"""Tests for export validation, ingestion, archiving and compaction. All valid and malformed data is synthetic."""

import logging
import random
from datetime import datetime, timedelta, timezone
from itertools import accumulate

import pytest

from tests.support import (
    assert_same_rows,
    list_data_files,
    records,
    collect_rows,
    run_sql,
    settings,
)
from tests.tables import (
    HEADER,
    BASE_TIMESTAMP,
    archive,
    export,
    make_raw_line,
    write_tables,
)
from tillstar.ingest import queries
from tillstar.ingest.archive import archive_exports, restore_exports
from tillstar.ingest.compaction import compact_months, land_by_day
from tillstar.ingest.landing import ingest_exports
from tillstar.ingest.validation import ValidationRules
from tillstar.registry import load_sql_statements
from tillstar.sources.tables import read_table
from tillstar.streaming.queries import stream_ingest_files

UTF8_BOM = b"\xef\xbb\xbf"


def lines(count: int, without_postal_code: int = 0) -> list[dict]:
    return [
        make_raw_line(n, postal_code="N/A" if n < without_postal_code else "01040")
        for n in range(count)
    ]


def test_validation_status_at_threshold_boundaries(spark, tmp_path):
    exports = {
        1: export(lines(999)),
        2: export(lines(1000, without_postal_code=200)),
        3: export(lines(1000, without_postal_code=201), [*HEADER, "Clerk Note"]),
        4: export(lines(5), [name.replace("Sales", "sales") for name in HEADER[1:]]),
    }
    assert_same_rows(
        queries.validate_export_files(
            spark, write_tables(tmp_path, export_lines=archive(exports))
        ),
        [
            (1, 999, 20, "", "too_few_rows", None),
            (2, 1000, 20, "", "passed", ""),
            (3, 1000, 21, "", "passed", "Postal Code,Clerk Note"),
            (4, 5, 19, "Order ID,Sales", "missing_columns", None),
        ],
    )


def test_preview_shows_shape_status_and_first_lines(spark, tmp_path):
    exports = {
        1: export(lines(5), [name for name in HEADER if name != "City"]),
        2: export([]),
    }
    assert_same_rows(
        queries.preview_export_files(
            spark, write_tables(tmp_path, export_lines=archive(exports))
        ),
        [
            (1, 5, 19, "too_few_rows", "city", b"\n".join(exports[1][1:4]).decode()),
            (2, 0, 20, "too_few_rows", "", None),
        ],
    )


def test_ingest_overwrites_raw_zone_with_accepted_rows(spark, awkward_dir, tmp_path):
    out_dir = write_tables(tmp_path, raw_order_lines=lines(3))
    started_at = datetime.now(timezone.utc)
    ingested_df = queries.ingest_export_files(spark, awkward_dir, out_dir)

    statements = load_sql_statements()
    accepted_sql = f"SELECT file_id FROM ({statements['validate_export_files']}) WHERE status = 'passed'"
    expected = run_sql(
        awkward_dir,
        f"FROM ({statements['read_export_csv']}) WHERE file_id IN ({accepted_sql})",
    )
    assert_same_rows(ingested_df.drop("source_label", "uploaded_at"), expected)
    [(source, uploaded_at)] = collect_rows(
        ingested_df.select("source_label", "uploaded_at").distinct()
    )
    assert source == "branch-export" and started_at <= uploaded_at <= datetime.now(
        timezone.utc
    )


def test_ingest_logs_file_status_and_preserves_raw_zone_when_all_rejected(
    spark, tmp_path, caplog
):
    inbox = tmp_path / "inbox"
    data_dir = tmp_path / "data"
    inbox.mkdir()
    (inbox / "1.csv").write_bytes(b"\n".join(export(lines(4, without_postal_code=1))))
    (inbox / "2.csv").write_bytes(b"\n".join(export(lines(1))))
    (inbox / "3.csv").touch()
    (inbox / "4.csv").write_bytes(b'Note\n"two\nlines"')

    caplog.set_level(logging.INFO, "tillstar")
    result = ingest_exports(spark, inbox, data_dir, rules=ValidationRules(min_rows=2))
    raw_files = list_data_files(data_dir / "raw_order_lines.parquet")
    assert (result.n_rows, result.size_kb) == (
        4,
        sum(file.stat().st_size for file in raw_files) / 1024,
    )
    assert "2.csv rejected: too_few_rows" in caplog.text
    assert "1.csv lacks many values in: Postal Code" in caplog.text
    assert "3.csv rejected: missing_columns" in caplog.text
    assert "4.csv has 2 lines with unbalanced quotes" in caplog.text
    assert (
        "2 missing_columns, 1 passed, 1 too_few_rows; all are listed in" in caplog.text
    )

    files_before = list_data_files(data_dir)
    with pytest.raises(ValueError, match="no export"):
        ingest_exports(spark, inbox, data_dir)
    assert list_data_files(data_dir) == files_before | list_data_files(
        data_dir / "failed_ingest_report.parquet"
    )


def test_manifest_matches_input_and_written_files(
    spark, sample_dir, awkward_dir, tmp_path
):
    queries.landing_manifest(spark, sample_dir, str(tmp_path))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        manifest_df = queries.landing_manifest(spark, awkward_dir, str(tmp_path))

    expected_sql = """SELECT strftime(make_timestamp(epoch_us(uploaded_at)), '%Y-%m'), count(*), min(src_pos), max(src_pos)
                FROM raw_order_lines GROUP BY ALL"""
    assert_same_rows(
        manifest_df.drop("n_files", "size_kb"),
        collect_rows(run_sql(awkward_dir, expected_sql)),
    )
    for month in records(manifest_df):
        files = list_data_files(
            tmp_path
            / "raw_order_lines.parquet"
            / f"upload_month={month['upload_month']}"
        )
        assert (month["n_files"], month["size_kb"]) == (
            len(files),
            sum(file.stat().st_size for file in files) / 1024,
        )
    ingested_df = spark.read.parquet(f"{tmp_path}/raw_order_lines.parquet").drop(
        "upload_month"
    )
    assert_same_rows(
        ingested_df, spark.read.parquet(f"{awkward_dir}/raw_order_lines.parquet")
    )


def test_readers_handle_bom_and_carriage_returns_consistently(spark, tmp_path):
    header, *rows = export(lines(1000))
    exports = {
        1: [UTF8_BOM + header, *rows],
        2: [line + b"\r" for line in (b"", header, *rows, b"")],
        3: [line + b"\r\r" for line in (header, *rows)],
        4: [UTF8_BOM, header, *rows],
        5: [UTF8_BOM + b"," + header, *[UTF8_BOM + b"," + row for row in rows]],
    }
    data_dir = write_tables(tmp_path, export_lines=archive(exports))
    statuses = [
        "missing_columns",
        "passed",
        "missing_columns",
        "missing_columns",
        "passed",
    ]
    expected = [
        (file_id, 1001 if file_id == 4 else 1000, status)
        for file_id, status in zip(exports, statuses)
    ]
    for query in (
        queries.validate_export_files,
        queries.preview_export_files,
        stream_ingest_files,
    ):
        assert_same_rows(
            query(spark, data_dir).select("file_id", "n_rows", "status"), expected
        )
    counts_df = (
        queries.ingest_export_files(spark, data_dir)
        .groupBy("file_id", "profit")
        .count()
    )
    assert_same_rows(counts_df, [(2, "25", 1000), (5, "25", 1000)])
    assert_same_rows(
        queries.read_export_csv(spark, data_dir),
        run_sql(data_dir, load_sql_statements()["read_export_csv"]),
    )


def test_archived_inbox_is_restored_byte_for_byte(spark, tmp_path):
    files = {
        "1.csv": UTF8_BOM + b"\r\n".join(export(lines(1000))),
        "2.csv": b"",
        "3.csv": UTF8_BOM,
        "4.csv": b"\n\n\r",
        "north/every byte.csv": bytes(range(256)) * 300 + b"\n",
        "south/1.csv": UTF8_BOM + b"\n" + UTF8_BOM + b"\n",
    }
    for name, content in files.items():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_bytes(content)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        archived_df = archive_exports(spark, tmp_path / "inbox", tmp_path)
    restore_exports(spark, tmp_path, tmp_path / "restored")
    assert {
        name: (tmp_path / "restored" / name).read_bytes() for name in files
    } == files

    expected = []
    for file_id, content in enumerate(files.values(), start=1):
        file_lines = content.removesuffix(b"\n").split(b"\n") if content else []
        offsets = accumulate((len(line) + 1 for line in file_lines), initial=0)
        expected += [
            (file_id, n, offset, line)
            for n, (line, offset) in enumerate(zip(file_lines, offsets), start=1)
        ]
    assert (
        collect_rows(
            archived_df.orderBy("line_id").select(
                "file_id", "line_no", "byte_offset", "content"
            )
        )
        == expected
    )
    assert archived_df.select("line_id").distinct().count() == len(expected)
    validation_df = queries.validate_export_files(spark, str(tmp_path))
    assert validation_df.where("file_id = 1").first().missing_headers == "Order ID"


def test_unpack_and_archive_round_trip_preserves_all_lines(
    spark, awkward_dir, as_if_large
):
    window_spec = "PARTITION BY file_id ORDER BY line_id"
    expected_df = read_table(spark, awkward_dir, "export_lines").selectExpr(
        "file_id",
        f"bigint(row_number() OVER ({window_spec})) AS line_no",
        f"sum(length(content) + 1) OVER ({window_spec}) - length(content) - 1 AS byte_offset",
        "decode(content, 'ISO-8859-1') AS line",
        "'branch-export' AS source_label",
    )
    assert_same_rows(
        queries.archive_export_files(spark, awkward_dir).drop("uploaded_at"),
        expected_df,
    )


def reference_records(text: str) -> list[tuple]:
    """Parse CSV character by character and return (text, line count, field count, status) per non-header record."""
    parsed = []
    start = 0
    n_fields = 1
    state = "field start"
    for pos, character in enumerate([*text, None]):
        if character is None or character == "\n" and state != "quoted":
            if record := text[start:pos].removesuffix("\r"):
                parsed.append(
                    (record, record.count("\n") + 1, n_fields, state == "quoted")
                )
            start, n_fields, state = pos + 1, 1, "field start"
        elif state == "quoted":
            state = "just closed" if character == '"' else state
        elif character == ",":
            n_fields, state = n_fields + 1, "field start"
        else:
            state = "quoted" if character == '"' and state != "plain" else "plain"
    return [
        (
            *record,
            n,
            (
                "unclosed_quote"
                if unclosed
                else (
                    "ok"
                    if n == parsed[0][2]
                    else "short" if n < parsed[0][2] else "long"
                )
            ),
        )
        for *record, n, unclosed in parsed[1:]
    ]


def test_records_and_statuses_match_reference_parser(spark, tmp_path, as_if_large):
    rng = random.Random(8)
    texts = {
        n: "".join(
            rng.choices(
                '"""\n\n,,,\r\\aé\x85', k=4000 if n == 7 else rng.randint(0, 30)
            )
        )
        for n in range(150)
    }
    exports = {
        file_id: text.encode("latin-1").split(b"\n") for file_id, text in texts.items()
    }
    records_df = queries.quarantine_malformed_records(
        spark, write_tables(tmp_path, export_lines=archive(exports)), tmp_path
    )
    expected = [
        (file_id, n, *record)
        for file_id, text in texts.items()
        for n, record in enumerate(reference_records(text), 1)
    ]
    assert_same_rows(records_df, expected)
    assert read_table(spark, tmp_path, "export_records").count() == sum(
        row[-1] == "ok" for row in expected
    )
    report_df = read_table(spark, tmp_path, "record_report").selectExpr(
        "count(*)", "sum(n_multi_line)", "sum(n_quarantined)"
    )
    assert collect_rows(report_df) == [
        (
            150,
            sum(row[3] > 1 for row in expected),
            sum(row[-1] != "ok" for row in expected),
        )
    ]


def test_compaction_recovers_from_interruption_and_skips_compacted_months(
    spark, tmp_path
):
    def interrupt() -> None:
        raise InterruptedError

    raw_lines = [
        make_raw_line(n, uploaded_at=BASE_TIMESTAMP + timedelta(days=6 * (n % 12)))
        for n in range(600)
    ]
    raw_df = read_table(
        spark,
        write_tables(tmp_path / "source", raw_order_lines=raw_lines),
        "raw_order_lines",
    )
    land_by_day(raw_df, tmp_path)
    raw_zone_dir = tmp_path / "raw_order_lines.parquet"
    january_dir = raw_zone_dir / "upload_month=2025-01"
    march_files = list_data_files(raw_zone_dir / "upload_month=2025-03")
    target_bytes = (
        sum(file.stat().st_size for file in list_data_files(january_dir)) // 2 + 1
    )

    with pytest.raises(InterruptedError):
        compact_months(spark, tmp_path, target_bytes, before_swap=interrupt)
    # Simulate the worst-case crash: a partition's old files are deleted before the compacted files are moved in.
    raw_df.limit(0).write.parquet(str(january_dir), mode="overwrite")
    assert compact_months(spark, tmp_path, target_bytes) == ["2025-01", "2025-02"]
    assert_same_rows(spark.read.parquet(str(raw_zone_dir)).drop("upload_month"), raw_df)
    assert len(list_data_files(january_dir)) == 2 and march_files < list_data_files(
        raw_zone_dir
    )

    compacted_files = list_data_files(raw_zone_dir)
    assert (
        compact_months(spark, tmp_path, target_bytes) == []
        and list_data_files(raw_zone_dir) == compacted_files
    )


def test_compaction_reports_every_month(spark, awkward_dir, tmp_path):
    expected_sql = """SELECT strftime(day, '%Y-%m') AS month, month = '2025-03', count(*), count(DISTINCT day) AS n, n, 1
                FROM (SELECT make_timestamp(epoch_us(uploaded_at))::DATE AS day FROM raw_order_lines) GROUP BY month"""
    assert_same_rows(
        queries.compact_raw_zone(spark, awkward_dir, str(tmp_path)),
        collect_rows(run_sql(awkward_dir, expected_sql)),
    )
    assert list_data_files(tmp_path) == list_data_files(
        tmp_path / "raw_order_lines.parquet"
    )
