"""Data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.quality import date_repair, identities, profiles, reconciliation
from tillstar.schema import CUSTOMER
from tillstar.sources.scratch import stage_result
from tillstar.sources.tables import read_raw_zone
from tillstar.warehouse.cleaning import clean_lines
from tillstar.warehouse.star import read_star


def profile_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rate per source and raw column, flagging rates over 20 percent as high."""
    return profiles.compute_null_rates(read_raw_zone(spark, data_dir))


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and numbers that cleaning cannot parse, with the reason, for reporting back to the source."""
    return profiles.unreadable_values(read_raw_zone(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw variants of each normalized label, with their row counts."""
    return profiles.count_label_variants(read_raw_zone(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's approximate cardinality and maximum value length, for load planning."""
    return profiles.profile_cardinality(read_raw_zone(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids found on roughly 0.5% of raw lines or more, such as best sellers and catch-all accounts."""
    return profiles.find_heavy_hitters(read_raw_zone(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count at each stage of a refresh, without running the refresh."""
    return reconciliation.count_rows_by_stage(read_raw_zone(spark, data_dir))


def dropped_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines dropped as duplicates of an earlier line. Inexact duplicates may be lost corrections."""
    return reconciliation.find_dropped_duplicates(read_raw_zone(spark, data_dir))


def dimension_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension names and labels that conflict with values on later lines."""
    return reconciliation.find_attribute_conflicts(
        clean_lines(read_raw_zone(spark, data_dir))
    )


def location_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations that cause join fan-out during a refresh, with the resulting overcount."""
    return reconciliation.measure_location_fanout(
        clean_lines(read_raw_zone(spark, data_dir))
    )


def reconcile_raw_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue between the raw zone and the fact table, showing dropped and double-counted amounts."""
    return reconciliation.reconcile_revenue(read_raw_zone(spark, data_dir))


def repair_ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's most probable dates, correcting month-first dates that cleaning misparses or nulls."""
    return date_repair.infer_date_formats(read_raw_zone(spark, data_dir))


def date_repair_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines and revenue that each month would gain and lose if month-first dates were repaired."""
    return date_repair.summarize_monthly_corrections(read_raw_zone(spark, data_dir))


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that may refer to the same product because shared names link them transitively."""
    return stage_result(
        spark, lambda: identities.cluster_product_ids(read_raw_zone(spark, data_dir))
    )


def merge_lookalike_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every stored and raw customer record to a resolved customer, tolerating typos in the id or name."""
    stored_customers = read_star(spark, data_dir)[CUSTOMER.table]
    raw = read_raw_zone(spark, data_dir)
    return stage_result(
        spark, lambda: identities.resolve_customer_identities(stored_customers, raw)
    )
