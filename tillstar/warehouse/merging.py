"""Merge new order lines and CDC records into stored tables, preserving existing surrogate keys."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr

from tillstar.functions.numbers import MONEY_DECIMAL_TYPE
from tillstar.operators.bloom import bloom_anti_join
from tillstar.operators.lookup import lookup_join
from tillstar.operators.ordering import add_row_numbers
from tillstar.operators.rows import first_per_key
from tillstar.schema import CUSTOMER, FACT_COLUMNS, PRODUCT, Dimension
from tillstar.sources.scratch import stage
from tillstar.warehouse.modelling import (
    build_dimension,
    first_appearances,
    greatest_key,
    unseen_members,
)

log = logging.getLogger(__name__)


def merge_customers(stored_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Upsert customers from cleaned ``lines_df`` into the dimension, adding each row's ``outcome``.

    Existing IDs keep their surrogate keys and take the incoming name and segment; new IDs get the next keys.
    """
    incoming_df = stage(first_appearances(CUSTOMER, lines_df))
    inserted_df = unseen_members(
        CUSTOMER, incoming_df, stored_df, after=greatest_key(CUSTOMER.key, stored_df)
    )
    attributes_expr = "struct(customer_name, segment)"
    joined_df = lookup_join(
        stored_df,
        incoming_df.selectExpr("customer_id", f"{attributes_expr} AS incoming"),
        ["customer_id"],
        "left",
        null_safe=True,
    )
    return joined_df.selectExpr(
        "customer_key",
        "customer_id",
        f"coalesce(incoming, {attributes_expr}).customer_name AS customer_name",
        f"coalesce(incoming, {attributes_expr}).segment AS segment",
        f"IF(incoming IS NULL OR incoming <=> {attributes_expr}, 'unchanged', 'updated') AS outcome",
    ).unionByName(inserted_df.selectExpr("*", "'inserted' AS outcome"))


def diff_products(stored_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Compare the stored product dimension with one rebuilt from cleaned ``lines_df``, by product ID."""
    old_df = first_per_key(stored_df, ["product_id"], "product_key").alias("old")
    new_df = build_dimension(PRODUCT, lines_df).alias("new")
    is_unchanged = " AND ".join(
        f"old.{column} <=> new.{column}" for column in PRODUCT.attributes
    )
    return old_df.join(
        new_df, expr("old.product_id <=> new.product_id"), "full"
    ).selectExpr(
        "coalesce(old.product_id, new.product_id) AS product_id",
        "CASE WHEN old.product_key IS NULL THEN 'added' WHEN new.product_key IS NULL THEN 'removed'"
        f" WHEN {is_unchanged} THEN 'same' ELSE 'changed' END AS status",
        "old.product_key AS old_key",
        "new.product_key AS new_key",
        "old.product_name AS old_name",
        "new.product_name AS new_name",
        "coalesce(old.product_key != new.product_key, false) AS key_moved",
    )


def upsert_facts(
    fact_df: DataFrame,
    products_df: DataFrame,
    keyed_lines_df: DataFrame,
    last_fact_id: int,
) -> DataFrame:
    """Upsert incoming lines into ``fact_df``, replacing all rows with the same order and product.

    Stored product keys are resolved through ``products_df``; rows with no product are always retained. Inserted
    rows get IDs after ``last_fact_id`` and record their ``src_pos``, so reloading a line is idempotent.
    """
    columns = [*FACT_COLUMNS, "src_pos"]
    incoming_df = keyed_lines_df.select(*columns)
    if "src_pos" in fact_df.columns:
        is_unchanged = " AND ".join(
            f"incoming.{column} <=> stored.{column}" for column in columns
        )
        already_loaded_df = fact_df.where("src_pos IS NOT NULL").alias("stored")
        incoming_df = incoming_df.alias("incoming").join(
            already_loaded_df, expr(is_unchanged), "anti"
        )
    inserted_df = add_row_numbers(
        incoming_df, "fact_id", ["src_pos"], after=last_fact_id
    )

    # Incoming lines use the lowest surrogate key for their product ID. Mapping the few duplicate keys
    # to it avoids joining the stored fact table to the full product dimension.
    normalized_df = lookup_join(
        fact_df, find_duplicate_members(PRODUCT, products_df), ["product_key"], "left"
    ).withColumn("lowest_key", coalesce("lowest_key", "product_key"))
    upsert_keys_df = inserted_df.selectExpr("order_id", "product_key AS lowest_key")
    retained_df = bloom_anti_join(
        normalized_df, upsert_keys_df, ["order_id", "lowest_key"]
    )
    return retained_df.drop("lowest_key").unionByName(
        _cast_to_stored_types(inserted_df, fact_df), allowMissingColumns=True
    )


def find_duplicate_members(dimension: Dimension, dim_df: DataFrame) -> DataFrame:
    """Map each duplicate member's surrogate key to the ``lowest_key`` with the same natural key (null-safe)."""
    lowest_keys_df = dim_df.groupBy(*dimension.identity).agg(
        F.min(dimension.key).alias("lowest_key")
    )
    duplicates_df = lookup_join(
        dim_df, lowest_keys_df, dimension.identity, null_safe=True
    ).where(f"{dimension.key} > lowest_key")
    return stage(duplicates_df.select(dimension.key, "lowest_key"))


def _cast_to_stored_types(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Cast each column to its stored type if all values fit. Otherwise, warn and widen it to avoid data loss."""
    stored_types = dict(stored_df.dtypes)
    source_types = dict(df.dtypes)
    candidate_types = {
        name: (
            [stored_types[name], MONEY_DECIMAL_TYPE]
            if stored_types[name].startswith("decimal")
            else [stored_types[name]]
        )
        for name, dtype in source_types.items()
        if stored_types.get(name, dtype) != dtype
    }
    if not candidate_types:
        return df

    def count_cast_failures(name: str) -> str:
        return ", ".join(
            f"count({name}) - count(try_cast({name} AS {dtype}))"
            for dtype in candidate_types[name]
        )

    cast_failures = df.selectExpr(
        *[f"array({count_cast_failures(name)}) AS {name}" for name in candidate_types]
    ).first()
    for name, dtypes in candidate_types.items():
        dtype = next(
            (
                dtype
                for dtype, n_failures in zip(dtypes, cast_failures[name])
                if not n_failures
            ),
            source_types[name],
        )
        if cast_failures[name][0]:
            log.warning(
                "%d values of %s do not fit %s, so the column becomes %s",
                cast_failures[name][0],
                name,
                dtypes[0],
                dtype,
            )
        df = df.withColumn(name, expr(f"try_cast({name} AS {dtype})"))
    return df


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the change with the highest ``change_id`` for each fact row, deduplicating redeliveries."""
    return first_per_key(changes_df, ["fact_id"], desc("change_id"))


def apply_changes(fact_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply a log of inserts, updates and deletes to ``fact_df``, recording each row's ``last_change_id``."""
    if "last_change_id" not in fact_df.columns:
        fact_df = fact_df.selectExpr("*", "CAST(NULL AS BIGINT) AS last_change_id")
    unchanged_df = fact_df.join(
        changes_df.select("fact_id").distinct(), "fact_id", "anti"
    )
    upserts_df = get_latest_changes(changes_df).where("change_kind != 'delete'")
    return unchanged_df.selectExpr("fact_id", *FACT_COLUMNS, "last_change_id").union(
        upserts_df.selectExpr("fact_id", *FACT_COLUMNS, "change_id")
    )
