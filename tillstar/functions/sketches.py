"""Mergeable HyperLogLog sketches for distinct counts. Each uses at most 16 KB, with a standard error below 1%."""

_LOG2_REGISTERS = 14

# Every input task emits its own sketches, and a large scan produces too many for a single reducer to merge.
# Grouping by this column first pre-aggregates them in groups of 256 partitions.
MERGE_GROUP = "spark_partition_id() div 256 AS merge_group"


def distinct_sketch(value: str) -> str:
    """Aggregate a group's non-null values into a sketch, hashing them first so empty strings are not skipped."""
    return f"hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {_LOG2_REGISTERS})"


def distinct_estimate(sketch: str) -> str:
    """Estimate the number of distinct values in a sketch.

    An unmerged sketch's estimate depends on insertion order. Merging the sketch with itself makes
    the result depend only on the set of values.
    """
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
