"""Repair a stored star schema so that totals reconcile across reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillstar.operators.lookup import lookup_join
from tillstar.plans.refresh import require_matching_keys
from tillstar.schema import DIMENSIONS, FACT, FOREIGN_KEYS, LOCATION, PRODUCT, Dimension
from tillstar.session import run_in_parallel
from tillstar.sources.scratch import scratch_scope, stage
from tillstar.sources.tables import replace_table, stored_name
from tillstar.warehouse.journal import LoadJournal
from tillstar.warehouse.merging import find_duplicate_members
from tillstar.warehouse.star import Star

DROPPED_FACTS = "dropped_fact_orders"


@dataclass(frozen=True)
class _RepairedDimension:
    members: DataFrame
    duplicates: DataFrame
    unknown_key: int


def repair_star(star: Star, out_dir: str) -> tuple[Star, DataFrame]:
    """Write a repaired copy of ``star`` to ``out_dir`` and return it with the quarantined fact rows.

    Members are deduplicated by natural key, keeping the lowest surrogate key and remapping facts to it. Each
    dimension gets an unknown member for orphaned facts. Rows that then share an order and a known product are
    deduplicated, keeping the lowest fact id. The ``rekeyed`` column flags rows where any foreign key changed.
    """
    spark = star.spark
    with scratch_scope(spark), LoadJournal(spark, out_dir).loading("repair"):
        dimensions = run_in_parallel(
            spark,
            lambda dimension: _repair_dimension(star, dimension, out_dir),
            DIMENSIONS,
        )
        remapped = stage(
            _remap_foreign_keys(star.numbered()[FACT].drop("rekeyed"), dimensions)
        )
        candidates = remapped.where(
            f"order_id IS NOT NULL AND product_key != {dimensions[PRODUCT].unknown_key}"
        )
        key_counts = candidates.groupBy("order_id", "product_key").agg(
            expr("min(fact_id) AS first_id"), expr("count(*) n")
        )
        joined = lookup_join(
            remapped,
            stage(key_counts.where("n > 1")),
            ["order_id", "product_key"],
            "left",
        )
        is_duplicate = expr("(fact_id > first_id) IS TRUE")

        tables = {
            dimension.table: repaired.members
            for dimension, repaired in dimensions.items()
        }
        tables[FACT] = replace_table(
            joined.where(~is_duplicate).select(*remapped.columns),
            out_dir,
            stored_name(FACT),
        )
        dropped = replace_table(
            joined.where(is_duplicate).select(*remapped.columns), out_dir, DROPPED_FACTS
        )
        repaired = Star(tables.__getitem__)
        require_matching_keys(repaired)
    return repaired, dropped


def _repair_dimension(
    star: Star, dimension: Dimension, out_dir: str
) -> _RepairedDimension:
    existing = star[dimension.table].select(*dimension.columns)
    key = dimension.key
    # A null id or date cannot identify a member, but a location's natural key may be partially null.
    identifiable = (
        existing
        if dimension == LOCATION
        else existing.dropna(subset=list(dimension.identity))
    )
    duplicates = find_duplicate_members(dimension, identifiable)

    negative_keys = existing.where(f"{key} < 0").select(key)
    candidates = negative_keys.selectExpr(f"try_subtract({key}, 1) AS {key}").union(
        star.spark.range(-1, 0)
    )
    unknown_key = candidates.join(negative_keys, key, "anti").agg(F.max(key)).first()[0]

    unknown_member = star.spark.range(
        unknown_key, unknown_key + 1, numPartitions=1
    ).toDF(key)
    members = existing.join(duplicates, key, "anti").unionByName(
        unknown_member, allowMissingColumns=True
    )
    return _RepairedDimension(
        replace_table(members, out_dir, stored_name(dimension.table)),
        duplicates,
        unknown_key,
    )


def _remap_foreign_keys(
    fact: DataFrame, dimensions: dict[Dimension, _RepairedDimension]
) -> DataFrame:
    joined = fact
    for dimension, repaired in dimensions.items():
        key = dimension.key
        key_map = (
            repaired.members.select(key, key)
            .union(repaired.duplicates)
            .toDF(key, f"new_{key}")
        )
        joined = lookup_join(joined, key_map, [key], "left", keys_from=fact).fillna(
            {f"new_{key}": repaired.unknown_key}
        )
    keys_unchanged = " AND ".join(f"{key} <=> new_{key}" for key in FOREIGN_KEYS)
    columns = [
        f"new_{column} AS {column}" if column in FOREIGN_KEYS else column
        for column in fact.columns
    ]
    return joined.selectExpr(*columns, f"NOT ({keys_unchanged}) AS rekeyed")
