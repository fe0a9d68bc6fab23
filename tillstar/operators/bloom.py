"""Bloom filter semi joins, anti joins and deduplication that avoid shuffling a large table when few keys match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_or, explode, expr, get, xxhash64

from tillstar.operators.lookup import lookup_join
from tillstar.operators.rows import first_per_key
from tillstar.operators.sizing import bounded_tasks, fits_broadcast
from tillstar.sources.scratch import stage

# Caps the filter at 16 MB. Beyond about ten million keys, more false positives reach the join, but no match is lost.
_MAX_WORDS = 1 << 21
_BITS_PER_KEY = 4


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` with no null-safe match in the staged ``keys_df`` on the ``on`` columns.

    If ``keys_df`` is too large to broadcast, a Bloom filter of its keys is broadcast instead. Rows that the
    filter rules out bypass the join, and only possible matches go through the exact anti join.
    """
    if fits_broadcast(keys_df):
        return lookup_join(df, keys_df, on, "anti", null_safe=True)
    might_match = build_bloom_predicate(df, keys_df, on)
    return df.where(~might_match).union(
        lookup_join(stage(df.where(might_match)), keys_df, on, "anti", null_safe=True)
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` with a null-safe match in ``keys_df``, using the same strategy as ``bloom_anti_join``."""
    candidates = (
        df
        if fits_broadcast(keys_df)
        else df.where(build_bloom_predicate(df, keys_df, on))
    )
    return lookup_join(candidates, keys_df, on, "semi", null_safe=True)


def deduplicate_wide_rows(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate like ``first_per_key``, but sort only rows whose keys may be duplicated.

    Intended for wide DataFrames that are cheap to rescan. Keys are counted as eight-byte hashes;
    collisions only send a few extra rows through the exact deduplication.
    """
    if fits_broadcast(df):
        return first_per_key(df, keys, *order_by)
    # Using a generator computes the hash once per row; a plain column would be inlined into every Bloom filter probe.
    hashed_df = df.withColumn("_hash", explode(array(xxhash64(*keys))))
    with bounded_tasks(df):
        duplicate_hashes = stage(
            hashed_df.groupBy("_hash").count().where("count > 1").select("_hash")
        )
    might_be_duplicate = build_bloom_predicate(hashed_df, duplicate_hashes, ["_hash"])
    deduplicated_df = first_per_key(
        hashed_df.where(might_be_duplicate).drop("_hash"), keys, *order_by
    )
    return hashed_df.where(~might_be_duplicate).drop("_hash").union(deduplicated_df)


def build_bloom_predicate(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> Column:
    """Build a Bloom filter predicate that tests the ``on`` columns of ``df`` against the staged ``keys_df``.

    The predicate is true for every matching row and for a small number of false positives.
    """
    n_words = min(keys_df.count() // 2 + 1, _MAX_WORDS)
    column_types = dict(df.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast({name} AS {column_types[name]})' for name in on)})"
    word_index = expr(
        f"int(shiftrightunsigned({key_hash}, {6 * _BITS_PER_KEY}) % {n_words})"
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
    )

    zero_words = df.sparkSession.range(n_words).selectExpr("int(id)", "0L")
    words = (
        keys_df.select(word_index.alias("word"), bitmask.alias("bits"))
        .union(zero_words)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bloom_filter = stage(
        words.selectExpr("sort_array(collect_list(struct(word, bits))).bits AS bits")
    ).scalar()
    return get(bloom_filter, word_index).bitwiseAND(bitmask) == bitmask
