"""Read and write Parquet tables in a data folder. Table ``name`` is stored as the file or folder ``name.parquet``."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.functions.text import to_sql_literals, normalize_header
from tillstar.schema import LINE_COLUMNS
from tillstar.session import setting

RAW_LINES = "raw_order_lines"
EXPORT_LINES = "export_lines"
FACT_CHANGES = "fact_order_changes"

# By default, a file stream ignores files modified more than a week before the newest file it has seen.
INBOX_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Each open Parquet writer buffers a row group. A task that hits this limit falls back to sorting its remaining rows.
_MAX_CONCURRENT_WRITERS = 8


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def stored_name(star_table: str) -> str:
    """Return the physical name of a star schema table in a data folder."""
    return f"wh_{star_table}"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a table. Pass ``schema`` to skip the schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_folder(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under ``folder``. By default, the schema is inferred from existing files."""
    schema = schema or spark.read.options(**INBOX_OPTIONS).parquet(str(folder)).schema
    return spark.readStream.options(**INBOX_OPTIONS).schema(schema).parquet(str(folder))


def replace_table(
    df: DataFrame, data_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table with ``df`` and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(table_path(data_dir, name), partitionBy=list(partition_by) or None)
    return read_table(df.sparkSession, data_dir, name, df.schema)


def replace_partitions(
    df: DataFrame, data_dir: str, name: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(table_path(data_dir, name), partitionBy=list(partition_by))


def unsorted_writes(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable concurrent output writers, so a task can write to a few partitions without sorting first."""
    return setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_CONCURRENT_WRITERS)
    )


def read_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, uncleaned order lines from a data folder."""
    return as_raw_lines(read_table(spark, data_dir, RAW_LINES))


def read_raw_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "ISO-8859-1",
    multi_line: bool = False,
) -> DataFrame:
    """Read an externally managed raw zone stored as CSV files that share the same header.

    ``multi_line`` allows line breaks inside quoted fields, but each file is then read by a single task.
    """
    csv_df = spark.read.csv(
        str(path),
        header=True,
        encoding=encoding,
        escape='"',
        multiLine=multi_line,
        enforceSchema=False,
    )
    headers = spark.sql(
        f"SELECT transform(array({to_sql_literals(csv_df.columns)}), h -> {normalize_header('h')})"
    ).first()[0]
    duplicate_cols = [name for name in LINE_COLUMNS if headers.count(name) > 1]
    if duplicate_cols:
        raise ValueError(
            f"several headers of {path} stand for: {', '.join(duplicate_cols)}"
        )
    split_fields = (
        "_metadata.file_path AS path, _metadata.file_block_start AS split_start"
    )
    lines = csv_df.selectExpr(
        f"struct({split_fields}, monotonically_increasing_id() AS serial)", "*"
    ).toDF("src_pos", *headers)
    return as_raw_lines(
        lines.select("src_pos", *[name for name in headers if name in LINE_COLUMNS])
    )


def as_raw_lines(df: DataFrame) -> DataFrame:
    """Validate that all ``LINE_COLUMNS`` are present and add the ``src_pos`` ordering column if it is missing.

    Lines ingested from exports are ordered by ``file_id``, then ``row_no``.
    """
    columns = set(df.columns)
    missing_cols = [column for column in LINE_COLUMNS if column not in columns]
    if missing_cols:
        raise ValueError(f"the raw lines lack these columns: {', '.join(missing_cols)}")
    if "src_pos" in columns:
        return df
    if not {"file_id", "row_no"} <= columns:
        raise ValueError(
            "the raw lines need src_pos, or file_id and row_no, to tell which came first"
        )
    return df.selectExpr(
        "struct(file_id, row_no) AS src_pos", "* EXCEPT (file_id, row_no)"
    )
