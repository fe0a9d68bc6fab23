"""Helpers for top-k selection, deduplication, unpivoting, unions and row counts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, row_number, xxhash64


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, numbered from 1 in ``rank_col``. Null keys are treated as equal.

    Spark limits each input partition to ``k`` rows per key before the shuffle, so a hot key shuffles
    only a few rows per task. The hash is the first partition column because Spark sorts on an eight-byte
    prefix, which IDs like ``SO23-002000724`` all share.
    """
    window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).where(
        f"{rank_col} <= {int(k)}"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``; ``dropDuplicates`` would keep an arbitrary one."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def build_unpivot_expr(columns: Sequence[str], **fields: str) -> str:
    """Build a SQL generator expression that emits one row per column, with ``column_name`` and the given fields.

    Each field is an expression template in which ``{column}`` is replaced by the column name.
    """

    def build_struct_expr(column: str) -> str:
        field_exprs = ", ".join(
            f"{template.replace('{column}', column)} AS {name}"
            for name, template in fields.items()
        )
        return f"struct('{column}' AS column_name, {field_exprs})"

    return f"inline(array({', '.join(map(build_struct_expr, columns))}))"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def count_rows(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each named DataFrame, using a single query."""
    tagged_df = union_all(
        df.select(lit(name).alias("name")) for name, df in dfs.items()
    )
    return {
        **dict.fromkeys(dfs, 0),
        **dict(tagged_df.groupBy("name").count().collect()),
    }
