"""Dimensional modelling queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.schema import CUSTOMER, DATE, FACT, LOCATION, PRODUCT
from tillstar.sources.scratch import resolve_output_folder
from tillstar.sources.tables import (
    FACT_CHANGES,
    read_raw_zone,
    read_table,
    replace_table,
    stored_name,
)
from tillstar.warehouse import history, merging
from tillstar.warehouse.cleaning import CLEAN_COLUMNS, clean_lines
from tillstar.warehouse.star import read_star


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, standardized order lines used by every load, deduplicated by order and product."""
    return clean_lines(read_raw_zone(spark, data_dir)).selectExpr(*CLEAN_COLUMNS)


def upsert_dim_customer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert into a copy of the customer dimension, preserving the surrogate keys that fact rows reference."""
    stored_df = read_star(spark, data_dir)[CUSTOMER.table]
    merged_df = merging.merge_customers(
        stored_df, clean_lines(read_raw_zone(spark, data_dir))
    )
    return replace_table(
        merged_df,
        resolve_output_folder(spark, data_dir, out_dir),
        stored_name(CUSTOMER.table),
    )


def apply_fact_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the change log to a copy of the fact table, using the latest change for each row."""
    updated_df = merging.apply_changes(
        read_star(spark, data_dir)[FACT], read_table(spark, data_dir, FACT_CHANGES)
    )
    return replace_table(
        updated_df, resolve_output_folder(spark, data_dir, out_dir), stored_name(FACT)
    )


def product_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how a full refresh would affect each product ID and its surrogate key."""
    stored_df = read_star(spark, data_dir)[PRODUCT.table]
    return merging.diff_products(stored_df, clean_lines(read_raw_zone(spark, data_dir)))


def customer_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment history for point-in-time revenue attribution."""
    return history.build_segment_history(clean_lines(read_raw_zone(spark, data_dir)))


def late_line_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue completeness after each upload month, to help decide when to close a period."""
    return history.compute_revenue_restatements(
        clean_lines(read_raw_zone(spark, data_dir))
    )
