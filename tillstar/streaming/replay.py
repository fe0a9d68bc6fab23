"""Replay historical data through a streaming job to backfill it or validate it against the batch jobs.

The data is hash-partitioned into batches, so versions of a row arrive out of order. The job stops
after each batch and resumes from its checkpoint for the next. The first batch is delivered even if
it is empty, so that the job always creates its tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.sizing import repartition_if_small
from tillstar.sources.exports import unpack_archive
from tillstar.sources.files import exists, make_folder, move
from tillstar.sources.scratch import scratch_path, scratch_scope
from tillstar.sources.tables import stream_folder, unsorted_writes
from tillstar.streaming.job import StreamJob
from tillstar.streaming.loads import IngestStream

DEFAULT_NUM_BATCHES = 3


def replay_table(
    job: StreamJob, history_df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> None:
    """Stream ``history_df`` into ``job``, assigning rows to batches by hashing the first column."""
    spark, key = job.spark, history_df.columns[0]
    with scratch_scope(spark):
        staging_dir = scratch_path(spark, "waiting")
        inbox_dir = _create_inbox(spark)
        with unsorted_writes(history_df.sparkSession):
            _assign_batches(
                repartition_if_small(history_df, key), key, num_batches
            ).write.partitionBy("wave").parquet(staging_dir)
        history_df.where("false").write.mode("ignore").parquet(f"{staging_dir}/wave=0")
        _replay_batches(
            job,
            stream_folder(spark, inbox_dir, history_df.schema),
            staging_dir,
            inbox_dir,
            num_batches,
        )


def replay_exports(
    job: IngestStream, archive_df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> None:
    """Stream archived exports into the inbox of ``job`` without splitting any export across batches."""
    spark = job.spark
    with scratch_scope(spark):
        staging_dir = scratch_path(spark, "waiting")
        make_folder(spark, job.inbox)
        unpack_archive(
            _assign_batches(archive_df, "file_id", num_batches), staging_dir, "wave"
        )
        # An empty part file triggers a batch without being treated as an empty export.
        archive_df.where("false").selectExpr("string(content)").write.mode(
            "ignore"
        ).text(f"{staging_dir}/wave=0/file_id=0")
        _replay_batches(job, job.source(), staging_dir, job.inbox, num_batches)


def _create_inbox(spark: SparkSession) -> str:
    inbox_dir = scratch_path(spark, "inbox")
    make_folder(spark, inbox_dir)
    return inbox_dir


def _assign_batches(df: DataFrame, column: str, num_batches: int) -> DataFrame:
    return df.selectExpr("*", f"pmod(xxhash64({column}), {num_batches}) AS wave")


def _replay_batches(
    job: StreamJob,
    source: DataFrame,
    staging_dir: str,
    inbox_dir: str,
    num_batches: int,
) -> None:
    for batch_index in range(num_batches):
        if exists(job.spark, f"{staging_dir}/wave={batch_index}"):
            move(
                job.spark,
                f"{staging_dir}/wave={batch_index}",
                f"{inbox_dir}/wave-{batch_index}",
            )
            job.start(source).awaitTermination()
