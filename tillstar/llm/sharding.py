"""Range partitioning into size-balanced shards, using a size-weighted sample of the keys.

Sample quantiles split the key space into ranges that each fit in one task. The load of each range is then measured,
and oversized ranges are resampled and split again. Once the exact range sizes are known, a running sum within each
range assigns every record to a shard, so sampling affects only how the work is distributed, not the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillstar.llm.columns import carried
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import stage

# A range is split again when it exceeds this multiple of its target load.
_MAX_RANGE_LOAD = 2


def assign_shards(
    records: DataFrame,
    n_shards: int,
    key: Sequence[Column | str],
    size: Column | str,
    samples_per_range: int = 32,
) -> DataFrame:
    """Add ``shard`` (zero-based) and ``slot`` (consecutive from 0 within each shard), both ordered by ``key``.

    A shard's total ``size`` differs from the mean by less than the largest record. End the key with a unique
    column so that hot values in the leading columns can be split like any other range; records that tie on the
    full key get adjacent slots. Null keys sort first, and a null or negative size counts as zero.
    Existing ``shard`` and ``slot`` columns are replaced. Empty input returns no rows.

    ``records`` is read several times, so stage it if it is expensive to compute.
    """
    size = greatest(col(size) if isinstance(size, str) else size, lit(0)).cast("long")
    keyed = records.select(
        carried(records, None, ["shard", "slot"]),
        struct(*key).alias("key"),
        size.alias("size"),
    )
    n_rows, total_size = keyed.agg(count("*"), F.sum("size")).first()
    n_rows, total_size = n_rows or 1, total_size or 1
    n_ranges = max(n_shards, 2 * get_shuffle_partitions(records.sparkSession))
    # Task cost depends on both data size and row count. Normalize it so that the target load per range is 1.
    keyed = keyed.withColumn(
        "load", (col("size") / total_size + 1 / n_rows) * n_ranges / 2
    )
    with_range, range_stats = split_into_ranges(keyed, samples_per_range)

    preceding_ranges = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_offsets = range_stats.select(
        "range",
        zeroifnull(F.sum("size").over(preceding_ranges)).alias("size_before"),
        zeroifnull(F.sum("n_rows").over(preceding_ranges)).alias("rows_before"),
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy("key", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = col("size_before") + F.sum("size").over(running_window) - col("size") / 2
    sharded = (
        with_range.repartitionById(
            get_shuffle_partitions(records.sparkSession), "range"
        )
        .join(broadcast(range_offsets), "range")
        .select(
            "carried",
            least(floor(midpoint * n_shards / total_size), lit(n_shards - 1))
            .cast("int")
            .alias("shard"),
            (col("rows_before") + count("*").over(running_window)).alias("rank"),
        )
    )
    first_ranks = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    slot = (col("rank") - col("first_rank")).alias("slot")
    return sharded.join(broadcast(stage(first_ranks)), "shard").select(
        "carried.*", "shard", slot
    )


def write_shards(sharded: DataFrame, out_dir: str, n_shards: int) -> None:
    """Write one Parquet file per shard, sorted by slot, under ``out_dir/shard=N``."""
    ordered = sharded.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(out_dir)


def split_into_ranges(
    keyed: DataFrame, samples_per_range: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``key`` into numbered ranges so that no range with multiple keys has a ``load`` above 2.

    Returns the rows with a ``range`` column, and a table of per-range statistics (size, n_rows and load).
    That table and the splitters scale with the total load, not with the row count.
    """
    with_range = rows_to_split = keyed.withColumn("range", lit(0))
    splitters, attempt = None, 0
    while True:
        new_splitters = _sample_splitters(
            rows_to_split, samples_per_range << attempt, seed=attempt
        )
        splitters = stage(
            new_splitters if splitters is None else splitters.union(new_splitters)
        )
        with_range = _with_range(keyed, splitters)
        range_stats = stage(
            with_range.groupBy("range")
            .agg(
                F.sum("size").alias("size"),
                count("*").alias("n_rows"),
                F.sum("load").alias("load"),
                (F.min(xxhash64("key")) < F.max(xxhash64("key"))).alias("divisible"),
            )
            .coalesce(1)
        )
        oversized_ranges = range_stats.where(
            col("divisible") & (col("load") > _MAX_RANGE_LOAD)
        )
        if oversized_ranges.isEmpty():
            return with_range, range_stats
        rows_to_split = with_range.join(broadcast(oversized_ranges), "range", "semi")
        attempt = attempt + 1


def _sample_splitters(df: DataFrame, samples_per_range: int, seed: int) -> DataFrame:
    """Choose a splitter at every unit of load within each range, estimated from a load-weighted sample.

    Splitter (key, 0) splits before its key and (key, 1) after it; a hot key that fills a whole range gets both.
    """
    probability = col("load") * samples_per_range
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "key"), 11) / float(1 << 53)
    sample = df.where(uniform_hash < probability).groupBy("range", "key")
    sample = sample.agg(
        F.sum(greatest("load", lit(1 / samples_per_range))).alias("load")
    )
    cumulative_load = F.sum("load").over(Window.partitionBy("range").orderBy("key"))
    boundary_keys = sample.withColumn("reached", cumulative_load).where(
        "floor(reached) > floor(reached - load)"
    )
    boundaries = boundary_keys.selectExpr(
        "key", "explode(if(load >= 0.5, array(0, 1), array(0))) AS side"
    )
    return boundaries.select(struct("key", "side").alias("splitter"))


def _with_range(keyed: DataFrame, splitters: DataFrame) -> DataFrame:
    """Add ``range``, the number of splitters before each key, by binary search with one projection per step."""
    n_splitters = splitters.count()
    sorted_splitters = splitters.agg(sort_array(collect_list("splitter"))).scalar()
    search_key = struct("key", lit(0).alias("side"))
    with_range = keyed.withColumn("range", lit(0))
    for step in (1 << bit for bit in reversed(range(n_splitters.bit_length()))):
        is_past_splitter = (
            get(sorted_splitters, col("range") + (step - 1)) <= search_key
        )
        with_range = with_range.withColumn(
            "range", col("range") + when(is_past_splitter, step).otherwise(0)
        )
    return with_range
