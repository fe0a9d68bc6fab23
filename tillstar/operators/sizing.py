"""Broadcast, sampling and partitioning decisions based on the optimizer's estimates from file sizes."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from math import ceil

from pyspark.sql import DataFrame

from tillstar.session import setting

# About a million compressed order lines, which take five to ten times as much memory in a sort or hash table.
_TASK_BYTES = 32 << 20

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimated_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table that fits in one input split across all cores, ahead of expensive per-row work.

    Such a table is usually one Parquet row group, which a single task reads. Larger tables are returned unchanged.
    """
    if _estimated_bytes(df) > _get_sql_conf(df).filesMaxPartitionBytes():
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def sample_for_statistics(df: DataFrame) -> DataFrame:
    """Return a random sample for computing statistics: about one input split, and at least 0.1% of the rows."""
    fraction = _get_sql_conf(df).filesMaxPartitionBytes() / max(_estimated_bytes(df), 1)
    return df if fraction >= 1 else df.sample(max(fraction, 0.001), seed=1)


def suggest_shuffle_partitions(*tables: DataFrame) -> int | None:
    """Suggest one shuffle partition per input split of ``tables``, or return None if the session already has enough."""
    conf = tables[0].sparkSession.conf
    split_bytes = (
        _get_sql_conf(tables[0]).filesMaxPartitionBytes()
        if conf.get(_MAX_PARTITION_BYTES_CONF, None)
        else _TASK_BYTES
    )
    n_splits = ceil(sum(map(_file_bytes, tables)) / split_bytes)
    return n_splits if n_splits > int(conf.get(_SHUFFLE_PARTITIONS_CONF)) else None


@contextmanager
def bounded_tasks(*tables: DataFrame) -> Iterator[None]:
    """Temporarily configure Spark so that larger ``tables`` increase the task count rather than the task size.

    Partition sizes already set on the session are preserved, and the shuffle partition count is never lowered.
    """
    spark = tables[0].sparkSession
    partitions = suggest_shuffle_partitions(*tables)
    overrides = {_SHUFFLE_PARTITIONS_CONF: partitions} if partitions else {}
    if sum(map(_file_bytes, tables)) > _TASK_BYTES:
        overrides |= {
            name: _TASK_BYTES
            for name in (_MAX_PARTITION_BYTES_CONF, _ADVISORY_PARTITION_SIZE_CONF)
            if not spark.conf.get(name, None)
        }
    with ExitStack() as stack:
        for name, value in overrides.items():
            stack.enter_context(setting(spark, name, str(value)))
        yield


def _file_bytes(df: DataFrame) -> int:
    """Return the total size of the files ``df`` scans. Sources of unknown size, such as streams and databases, count as 0."""
    if df.isStreaming:
        return 0
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    sizes = [int(scan.stats().sizeInBytes()) for scan in scans]
    return sum(size for size in sizes if size != _get_sql_conf(df).defaultSizeInBytes())


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(df: DataFrame):
    """Return the session's JVM ``SQLConf``, which exposes sizes like '10MB' already parsed into bytes."""
    return df.sparkSession._jsparkSession.sessionState().conf()
