"""Base class for streaming jobs, providing query startup and idempotent table writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstar.operators.bloom import bloom_semi_join, bloom_anti_join
from tillstar.session import get_shuffle_partitions
from tillstar.sources.files import read_text_file, write_text_file
from tillstar.sources.scratch import scratch_scope, stage
from tillstar.sources.tables import (
    read_table,
    replace_partitions,
    table_path,
    unsorted_writes,
)

_STATE_STORE = "spark.sql.streaming.stateStore"

# Per-order or per-line state outgrows the heap, so store it on disk in RocksDB.
ON_DISK_STATE = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that applies ``transform`` and writes each micro-batch to ``out_dir`` with ``commit``."""

    output_mode = "append"

    # Default Spark settings for this stream. Values already set on the session take precedence.
    settings: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = str(out_dir)
        self._schemas: dict[str, StructType] = {}

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return source

    @abstractmethod
    def commit(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because Spark replays the batch after a failure."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process all available data and stop, or keep running if given a trigger ``interval`` such as '1 minute'."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.commit(batch, batch_id)

        writer = (
            self.transform(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with self._own_settings():
            return writer.start(
                checkpointLocation=f"{self.out_dir}/_checkpoints/{type(self).__name__}"
            )

    def append(self, table: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` to the table's ``batch_id`` partition and read it back. A retry overwrites that partition."""
        batch_dir = f"{table_path(self.out_dir, table)}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(batch_dir)
        self._schemas[table] = df.schema
        return self.spark.read.schema(df.schema).parquet(batch_dir)

    def appended(self, table: str, before: int | None = None) -> DataFrame:
        """Read a table's rows with their ``batch_id``, optionally filtered to ``batch_id < before``."""
        df = read_table(self.spark, self.out_dir, table, self._schemas.get(table))
        return df if before is None else df.where(f"batch_id < {before}")

    def upsert(
        self, table: str, df: DataFrame, superseded_keys: DataFrame, batch_id: int
    ) -> None:
        """Delete rows from earlier batches that match ``superseded_keys``, then insert ``df``.

        Each task writes its own ``batch_id=/part=`` partition, so only partitions containing superseded rows are
        rewritten. Once the batch completes, a plain Parquet read returns exactly the current rows.
        """
        batch_dir = f"{table_path(self.out_dir, table)}/batch_id={batch_id}"
        self._schemas[table] = StructType(
            [*df.schema, *StructType.fromDDL("batch_id int, part int")]
        )
        if batch_id > 0:
            self._retire(table, stage(superseded_keys, self.spark), batch_id)
        writer = df.withColumn("part", spark_partition_id()).write.option(
            "partitionOverwriteMode", "static"
        )
        with unsorted_writes(df.sparkSession):
            writer.parquet(batch_dir, mode="overwrite", partitionBy="part")
        if batch_id == 0:
            df.limit(0).write.parquet(f"{batch_dir}/part=0", mode="ignore")

    def _retire(self, table: str, keys: DataFrame, batch_id: int) -> None:
        """Delete rows matching ``keys``. Overwrites are not atomic, so retained rows are staged first for retries."""
        staging_dir = f"{self.out_dir}/_rewrites/{table}"
        existing = self.appended(table, before=batch_id)
        partition_path = expr("concat('batch_id=', batch_id, '/part=', part)")

        def list_partitions(df: DataFrame) -> list[str]:
            return [path for (path,) in df.select(partition_path).distinct().collect()]

        *affected_partitions, batch_marker = (
            read_text_file(self.spark, f"{staging_dir}/_files") or ""
        ).split("\n")
        if batch_marker != f"batch {batch_id}.":
            affected_partitions = list_partitions(
                bloom_semi_join(existing, keys, keys.columns)
            )
            if not affected_partitions:
                return
            retained = bloom_anti_join(
                existing.where(partition_path.isin(affected_partitions)),
                keys,
                keys.columns,
            )
            retained.write.parquet(staging_dir, mode="overwrite")
            write_text_file(
                self.spark,
                f"{staging_dir}/_files",
                "\n".join([*affected_partitions, f"batch {batch_id}."]),
            )

        retained = self.spark.read.schema(existing.schema).parquet(staging_dir)
        with unsorted_writes(self.spark):
            replace_partitions(retained, self.out_dir, table, ["batch_id", "part"])
        empty_df = retained.drop("batch_id", "part").limit(0)
        for empty_partition in set(affected_partitions) - set(
            list_partitions(retained)
        ):
            empty_df.write.parquet(
                f"{table_path(self.out_dir, table)}/{empty_partition}", mode="overwrite"
            )

    @contextmanager
    def _own_settings(self) -> Iterator[None]:
        """Temporarily apply the job's default settings. A query copies them at startup, so they are safe to unset."""
        defaults = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark)),
            **self.settings,
        }
        unset_keys = [key for key in defaults if self.spark.conf.get(key, None) is None]
        for key in unset_keys:
            self.spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)
