"""Many-to-one joins that handle skew from hot keys, such as a walk-in customer account."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log2
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from tillstar.operators.sizing import fits_broadcast, sample_for_statistics
from tillstar.session import get_shuffle_partitions

SALT_COLUMN = "_salt"

# Caps the number of salted keys. Any key beyond the cap accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000

# A stream cannot be sampled in advance, so every key gets this many salt buckets.
_STREAM_PIECES = 16

# Salting results cached per DataFrame, so repeated joins of one table sample each join key only once.
_stats_cache: WeakKeyDictionary = WeakKeyDictionary()


@dataclass(frozen=True)
class Salting:
    """Join key salting. ``pieces`` is a SQL expression for each key's salt bucket count, or None if no key is hot."""

    pieces: str | None

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], partitions: int | None = None
    ) -> "Salting":
        """Detect keys that exceed half a shuffle partition and size their salt buckets at up to an eighth of one.

        Hot keys are detected from a sample of the key columns. Sampling affects only partitioning, not the join result.
        """
        if df.isStreaming:
            return cls(str(_STREAM_PIECES))
        cache_key = (tuple(keys), partitions or get_shuffle_partitions(df.sparkSession))
        cache = _stats_cache.setdefault(df, {})
        if cache_key not in cache:
            cache[cache_key] = cls._from_sample(df, *cache_key)
        return cache[cache_key]

    @classmethod
    def _from_sample(
        cls, df: DataFrame, keys: Sequence[str], partitions: int
    ) -> "Salting":
        key_hash = f"xxhash64({', '.join(keys)})"
        # The rollup's grand total has the highest count, so it is collected along with the most frequent keys.
        counts = (
            sample_for_statistics(df.selectExpr(f"{key_hash} AS item"))
            .rollup("item")
            .count()
        )
        top_counts = dict(counts.orderBy(desc("count"), "item").take(_MAX_HOT_KEYS + 1))
        total = top_counts.pop(None, 0)
        hashes_by_bucket_count = defaultdict(list)
        for hash_value, count in top_counts.items():
            if count > 1 and 2 * partitions * count > total:
                hashes_by_bucket_count[
                    2 ** ceil(log2(8 * partitions * count / total))
                ].append(f"{hash_value}L")
        cases = " ".join(
            f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n_buckets}"
            for n_buckets, hashes in hashes_by_bucket_count.items()
        )
        return cls(f"CASE {cases} ELSE 1 END" if hashes_by_bucket_count else None)

    @property
    def columns(self) -> list[str]:
        """The salt columns to append to the join key."""
        return [SALT_COLUMN] if self.pieces else []

    def spread(self, df: DataFrame) -> DataFrame:
        """Salt the many side by input partition ID, which unlike ``rand`` is stable across task retries."""
        return (
            df.selectExpr("*", f"spark_partition_id() % {self.pieces} AS {SALT_COLUMN}")
            if self.pieces
            else df
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row across all salt buckets of its key."""
        return (
            lookup_df.selectExpr(
                "*", f"explode(sequence(0, {self.pieces} - 1)) AS {SALT_COLUMN}"
            )
            if self.pieces
            else lookup_df
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, broadcasting the lookup table if it is small and salting hot keys otherwise.

    ``how`` is inner, left, semi or anti. With ``null_safe``, null matches null. Detecting hot keys
    evaluates ``df`` an extra time; when that is expensive, pass as ``keys_from`` a cheaper DataFrame
    with some or all of the key columns, such as the scan that ``df`` was derived from. ``partitions``
    overrides the session's shuffle partition count for a join that is not ``null_safe``.
    """
    keys = list(on)
    if fits_broadcast(lookup_df):
        lookup_df = broadcast(lookup_df)
    else:
        sample_source = df if keys_from is None else keys_from
        salting = Salting.measure(
            sample_source,
            [key for key in keys if key in sample_source.columns],
            partitions,
        )
        df, lookup_df, keys = (
            salting.spread(df),
            salting.replicate(lookup_df),
            keys + salting.columns,
        )
        if partitions and not null_safe:
            df = df.repartition(partitions, *keys)
            lookup_df = lookup_df.repartition(partitions, *keys)
    key_aliases = {key: f"_member_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{key} {equality_op} {lookup_key}" for key, lookup_key in key_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(condition), how
    ).drop(SALT_COLUMN, *key_aliases.values())
