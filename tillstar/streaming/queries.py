"""Queries that replay stored tables through a streaming job, with restarts, and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.numbers import as_doubles
from tillstar.schema import DATE, FACT, FOREIGN_KEYS, LOCATION
from tillstar.sources.scratch import scratch_path, scratch_scope
from tillstar.sources.tables import (
    EXPORT_LINES,
    FACT_CHANGES,
    read_raw_zone,
    read_table,
)
from tillstar.streaming.loads import CleanLineStream, IngestStream, StarStream
from tillstar.streaming.monitors import (
    CategoryTotalsStream,
    MonthlyTrendStream,
    RollingWeekStream,
    UploadQualityStream,
)
from tillstar.streaming.replay import replay_exports, replay_table
from tillstar.warehouse.star import read_star


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion and report each file's validation result and ingested rows."""
    out_dir = scratch_path(spark, "stream")
    with scratch_scope(spark):
        job = IngestStream(spark, out_dir, scratch_path(spark, "inbox"))
        replay_exports(job, read_table(spark, data_dir, EXPORT_LINES))
    return job.verdicts()


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean order lines as a stream. The result matches the batch job regardless of arrival order."""
    job = CleanLineStream(spark, scratch_path(spark, "stream"))
    replay_table(job, read_raw_zone(spark, data_dir))
    return job.lines()


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema as a stream and return fact rows with dimension attributes and stable surrogate keys."""
    job = StarStream(spark, scratch_path(spark, "stream"))
    replay_table(job, read_raw_zone(spark, data_dir))
    attributes = ("order_date", "customer_id", "product_id", *LOCATION.attributes)
    lines_df = job.star().lines(*attributes)
    return lines_df.selectExpr(
        "src_pos",
        "order_id",
        *attributes,
        *as_doubles("sales", "profit"),
        *FOREIGN_KEYS
    )


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend as a stream, counting each order once even if its lines span batches."""
    star = read_star(spark, data_dir)
    job = MonthlyTrendStream(spark, scratch_path(spark, "stream"), star[DATE.table])
    replay_table(
        job,
        star.numbered()[FACT].select(
            "fact_id", "order_id", "date_key", "sales", "profit"
        ),
    )
    return job.report()


def stream_rolling_week_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day revenue per category from raw lines, to detect drops before a warehouse load."""
    job = RollingWeekStream(spark, scratch_path(spark, "stream"))
    replay_table(
        job,
        read_raw_zone(spark, data_dir).select(
            "src_pos", "uploaded_at", "category", "sales"
        ),
    )
    return job.report()


def stream_upload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and the column with the most missing values per source and upload date."""
    job = UploadQualityStream(spark, scratch_path(spark, "stream"))
    replay_table(job, read_raw_zone(spark, data_dir))
    return job.report()


def stream_revenue_under_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update category totals incrementally from the change log without re-aggregating the fact table."""
    job = CategoryTotalsStream(
        spark, scratch_path(spark, "stream"), read_star(spark, data_dir)
    )
    replay_table(job, read_table(spark, data_dir, FACT_CHANGES))
    return job.report()
