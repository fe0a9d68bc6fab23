"""Helpers for comparing results and inspecting query plans."""

import io
import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

Result = DataFrame | pa.Table

# Make small inputs execute like large ones: force shuffle joins and multiple partitions in every stage.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = f"{table_path}/**/*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: Result) -> list[tuple]:
    return list(
        zip(*[column.to_pylist() for column in _to_arrow_table(result).columns])
    )


def records(result: Result) -> list[dict]:
    return _to_arrow_table(result).to_pylist()


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows into a canonical order, using floating-point columns only as tiebreakers."""
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        cells = sorted(enumerate(row), key=lambda cell: cell[0] in float_indices)
        return [
            repr(round(value, 6) + 0 if isinstance(value, float) else value)
            for _, value in cells
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: Result, expected: Result | list[tuple], ordered: bool = False
) -> None:
    """Assert rows match within float tolerance. If ``expected`` is a table, also compare column names and types."""
    actual = _to_arrow_table(actual)
    if not isinstance(expected, list):
        expected = _to_arrow_table(expected)
        assert _get_column_types(actual) == _get_column_types(
            expected
        ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
        expected = collect_rows(expected)
    rows = collect_rows(actual)
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"
    for row, expected_row in (
        zip(rows, expected) if ordered else zip(sort_rows(rows), sort_rows(expected))
    ):
        assert (
            row == expected_row
            or len(row) == len(expected_row)
            and all(map(_is_close, row, expected_row))
        ), f"{row} != {expected_row}"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write in the block, including staging writes, from any thread."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **options) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


@contextmanager
def stage_metrics(spark: SparkSession) -> Iterator[list[Counter]]:
    """Yield a list that is populated on exit with per-stage shuffle, output and memory bytes from an event log.

    ``task_rows`` is the maximum number of shuffle records read by any single task in the stage.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = []
    stages = defaultdict(Counter)
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                stage = stages[event["Stage ID"]]
                stage["task_rows"] = max(
                    stage["task_rows"],
                    task_metrics["Shuffle Read Metrics"]["Total Records Read"],
                )
                stage.update(
                    shuffled_bytes=task_metrics["Shuffle Write Metrics"][
                        "Shuffle Bytes Written"
                    ],
                    written_bytes=task_metrics["Output Metrics"]["Bytes Written"],
                    memory_bytes=task_metrics["Peak Execution Memory"],
                )
    metrics.extend(stages.values())


def list_data_files(folder: str | Path) -> set[Path]:
    """Recursively list the Parquet files in a folder. Spark generates new file names on every write."""
    folder = Path(str(folder).removeprefix("file:"))
    assert folder.is_dir(), f"there is no folder {folder}"
    return {path for path in folder.rglob("*.parquet") if path.is_file()}


def _to_arrow_table(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _is_close(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return value == wanted
