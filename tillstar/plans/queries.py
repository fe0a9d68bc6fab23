"""Jobs that process a data directory, write their output and return it as read from storage.

Output goes to ``out_dir``. If it is omitted, the job is a dry run that writes to scratch space retained for
the lifetime of the application.
"""

from contextlib import suppress
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.numbers import as_doubles
from tillstar.plans import incremental
from tillstar.plans.declared import load_declared
from tillstar.plans.end_to_end import run_all
from tillstar.plans.repair import repair_star
from tillstar.schema import FACT, FOREIGN_KEYS
from tillstar.sources.exports import unpack_to_scratch_inbox
from tillstar.sources.files import require_distinct_paths
from tillstar.sources.scratch import resolve_output_folder, scratch_path
from tillstar.sources.tables import FACT_CHANGES, read_raw_zone, read_table
from tillstar.warehouse.star import Star, read_star


def incremental_star_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the raw lines into a copy of the stored star schema and return each fact row with its lineage."""
    existing_star = read_star(spark, data_dir)
    raw = read_raw_zone(spark, data_dir)
    star = incremental.load_increment(
        existing_star, raw, resolve_output_folder(spark, data_dir, out_dir)
    )
    attributes = (
        "order_date",
        "customer_id",
        "segment",
        "product_id",
        "category",
        "city",
        "region",
    )
    return star.lines(optional=attributes).selectExpr(
        "IF(src_pos IS NULL, fact_id, NULL) AS stored_fact_id",
        "src_pos",
        "order_id",
        *attributes,
        *as_doubles("sales", "profit"),
    )


def refresh_changed_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the monthly summary, then recompute only the months affected by the change log."""
    star = read_star(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "summary")
    incremental.write_monthly_summary(star, out_dir)
    incremental.update_monthly_summary(
        star, read_table(spark, data_dir, FACT_CHANGES), out_dir
    )
    return incremental.read_monthly_summary(spark, out_dir).selectExpr(
        "month_start", "n_lines", "orders", *as_doubles("revenue", "profit"), "touched"
    )


def repair_stored_star(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair duplicate members, orphans and duplicate lines in a copy of the star; return each fact row's outcome."""
    repaired, dropped = repair_star(
        read_star(spark, data_dir), resolve_output_folder(spark, data_dir, out_dir)
    )
    columns = ("fact_id", "order_id", *FOREIGN_KEYS, "sales", "profit")
    retained = repaired[FACT].selectExpr(
        *columns, "IF(rekeyed, 'rekeyed', 'unchanged') AS outcome"
    )
    return retained.union(dropped.selectExpr(*columns, "'dropped'"))
