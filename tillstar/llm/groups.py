"""Helpers for the near-duplicate operators: exact deduplication, tiling of large groups and connected components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillstar.operators.components import connected_components
from tillstar.operators.lookup import lookup_join
from tillstar.sources.scratch import stage

TILE_KEYS = ["row_block", "column_block"]


def find_exact_duplicates(df: DataFrame) -> DataFrame:
    """Map rows of (id, digest) to one row per id: (id, digest, representative, n_copies).

    The representative is the smallest id with the same digest; null digests never match. If several rows
    share an id, the maximum digest is used. Rows with a null id are dropped.
    """
    digests = stage(
        df.where("id IS NOT NULL").groupBy("id").agg(F.max("digest").alias("digest"))
    )
    groups = (
        digests.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("id").alias("first"), count("*").alias("n"))
    )
    joined = lookup_join(digests, stage(groups.where("n > 1")), ["digest"], "left")
    return stage(
        joined.selectExpr(
            "id",
            "digest",
            "coalesce(first, id) AS representative",
            "coalesce(n, 1) AS n_copies",
        )
    )


def select_representatives(df: DataFrame, duplicate_map: DataFrame) -> DataFrame:
    """Return one representative row per group of exact duplicates, with ``n_copies`` added."""
    representatives = duplicate_map.where("id = representative").selectExpr(
        "id", "digest AS chosen", "n_copies"
    )
    # Join on id only so dropDuplicates can reuse the partitioning without another shuffle.
    joined = df.join(representatives.hint("shuffle_hash"), "id").where(
        "digest >= chosen"
    )
    return joined.dropDuplicates(["id"]).drop("digest", "chosen")


def replicate_into_tiles(
    members: DataFrame, group_keys: Sequence[str], is_active: Column, load: Column
) -> DataFrame:
    """Replicate each group's members into tiles so that every pair with an active member shares a tile.

    A group whose total ``load`` is at most 1 forms a single tile. Larger groups are hash-partitioned by ``id``
    into blocks with a load of about 1, keeping active and passive members separate. A tile is a pair of blocks
    whose row block is active. Adds the member's own ``block`` and the ``TILE_KEYS`` columns.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, load).otherwise(0)))

    group_sizes = members.groupBy(*group_keys).agg(
        count_blocks(is_active).alias("n_active"),
        count_blocks(~is_active).alias("n_passive"),
        F.sum(load).alias("group_load"),
    )
    members_with_sizes = lookup_join(
        members,
        stage(group_sizes.where("group_load > 1").drop("group_load")),
        group_keys,
        "left",
    )
    n_active = col("n_active")
    n_passive = col("n_passive")
    id_hash = xxhash64("id")
    block = (
        when(n_active.isNull(), 0)
        .when(is_active, pmod(id_hash, n_active))
        .otherwise(n_active + pmod(id_hash, n_passive))
    )
    n_replicas = (
        when(n_active.isNull(), 1)
        .when(is_active, n_active + n_passive)
        .otherwise(n_active)
    )
    return (
        members_with_sizes.where(n_replicas > 0)
        .select(
            *members.columns,
            block.alias("block"),
            explode(sequence(lit(0), n_replicas - 1)).alias("partner")
        )
        .withColumns(
            {
                "row_block": least("block", "partner"),
                "column_block": greatest("block", "partner"),
            }
        )
        .drop("partner")
    )


def with_component_ids(duplicate_map: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest id connected by exact duplicates and ``edges`` between representatives."""
    components = connected_components(edges.toDF("node", "neighbour"))
    min_ids = stage(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    labels = stage(
        lookup_join(components, min_ids, ["component"]).selectExpr(
            "node AS representative", "smallest"
        )
    )
    labelled = lookup_join(duplicate_map, labels, ["representative"], "left")
    return labelled.withColumn(
        "component_id", coalesce("smallest", "representative")
    ).drop("smallest")
