"""Helpers for running NumPy code in Spark tasks on batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm.columns import carried, utf8_bytes
from tillstar.llm.ragged import Ragged, run_start_mask
from tillstar.operators.sizing import repartition_if_small
from tillstar.session import distribute_package, get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]

# Bytes of text that a task processes at a time. Intermediate arrays use tens of times as much memory.
SHARD_BYTES = 4 << 20

# Maximum rows per shard, so that row indices fit in 16 bits.
_SHARD_ROWS = 1 << 16

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition. It yields columns keyed by name; missing columns are filled with nulls.

    Sets the session's Arrow batch size limit to ``SHARD_BYTES`` unless one is already configured. The default batch
    is 10,000 documents, which the JVM and Python each buffer for both input and output, outside managed memory.
    """
    spark = df.sparkSession
    distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SHARD_BYTES)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            if n_rows := len(next(iter(columns.values()))):
                null_columns = {
                    field.name: pa.nulls(n_rows, field.type)
                    for field in arrow_schema
                    if field.name not in columns
                }
                yield pa.RecordBatch.from_pydict(
                    {**columns, **null_columns}, arrow_schema
                )
        # Spark reuses Python workers across tasks, so release unused memory back to the OS.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_shards(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, Ragged], Iterable[Columns]],
    schema: str | StructType,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Apply ``func`` to the rows and texts of each shard; see ``shards``."""
    return map_batches(
        df,
        lambda batches: (
            out for shard in shards(batches, shard_bytes) for out in func(*shard)
        ),
        schema,
    )


def annotate(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch, Ragged], Columns],
    schema: str,
    keep: Sequence[str] | None = None,
    inputs: Sequence[Column | str] = (),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``func`` from each shard's ``inputs`` and texts.

    Existing columns with the same names are replaced. ``keep`` lists the columns to pass through (default: all).
    """
    added_schema = StructType.fromDDL(schema)
    packed = repartition_if_small(docs).select(
        carried(docs, keep, added_schema.names), utf8_bytes().alias("text"), *inputs
    )
    annotated = map_shards(
        packed,
        lambda rows, texts: [{"carried": rows["carried"], **func(rows, texts)}],
        StructType([packed.schema["carried"], *added_schema]),
        shard_bytes,
    )
    return annotated.select("carried.*", *added_schema.names)


def shards(
    batches: Batches, shard_bytes: int = SHARD_BYTES
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Split batches into (rows, texts) shards of at most ``shard_bytes`` of binary ``text``, plus one whole text."""
    for batch in batches:
        starts = Ragged.of_binary(batch["text"]).offsets[:-1]
        for rows in runs(
            batch,
            run_start_mask(
                starts // shard_bytes, np.arange(len(starts)) // _SHARD_ROWS
            ),
        ):
            yield rows, Ragged.of_binary(rows["text"])


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply ``func`` to the sorted rows of each group. Keys must be integers, and the caller must bound group size.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """

    def process_groups(batches: Batches) -> Iterator[Columns]:
        buffer, current_key = [], None
        for batch in batches:
            for rows in runs(
                batch, run_start_mask(*[batch[key].to_numpy() for key in keys])
            ):
                key = [rows[name][0].as_py() for name in keys]
                if buffer and key != current_key:
                    yield from func(_drain_batches(buffer))
                buffer.append(rows)
                current_key = key
        if buffer:
            yield from func(_drain_batches(buffer))

    n_partitions = get_shuffle_partitions(df.sparkSession)
    # A single key identifies similarly sized buckets. Assign them round-robin, since hashing would cause skew.
    partition_id = pmod(keys[0], lit(n_partitions)).cast("int")
    partitioned = (
        df.repartitionById(n_partitions, partition_id)
        if len(keys) == 1
        else df.repartition(n_partitions, *keys)
    )
    return map_batches(
        partitioned.sortWithinPartitions(*keys, *order_by), process_groups, schema
    )


def runs(batch: pa.RecordBatch, is_run_start: np.ndarray) -> Batches:
    """Split the batch before every row where ``is_run_start`` is true."""
    bounds = [*np.flatnonzero(is_run_start).tolist(), batch.num_rows]
    return (batch.slice(start, end - start) for start, end in zip(bounds, bounds[1:]))


def _drain_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = buffer[0] if len(buffer) == 1 else pa.concat_batches(buffer)
    buffer.clear()
    return combined
