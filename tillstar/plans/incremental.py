"""Update stored tables incrementally, without a full rebuild."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillstar.functions.dates import month_start
from tillstar.operators.lookup import lookup_join
from tillstar.operators.sizing import bounded_tasks
from tillstar.plans.refresh import staged_lines
from tillstar.reports.measures import revenue_profit_order_aggs
from tillstar.schema import DATE, DIMENSIONS, FACT, FOREIGN_KEYS, PRODUCT, Dimension
from tillstar.session import run_in_parallel
from tillstar.sources.scratch import scratch_scope, stage
from tillstar.sources.tables import (
    read_table,
    replace_partitions,
    replace_table,
    stored_name,
)
from tillstar.warehouse.journal import LoadJournal
from tillstar.warehouse.merging import apply_changes, get_latest_changes, upsert_facts
from tillstar.warehouse.modelling import greatest_key, unseen_members, with_keys
from tillstar.warehouse.star import Star, read_star

MONTHLY_SUMMARY = "monthly_summary"

# The summary has one small file per month, so file creation dominates the write cost.
_NUM_WRITERS = 8

# Maximum number of key ranges excluded by predicate pushdown. Other ranges are scanned, then dropped by the exact join.
_MAX_PUSHDOWN_RANGES = 32

_SUMMARY_SCHEMA = "n_lines bigint, orders bigint, revenue decimal(38,2), profit decimal(38,2), touched boolean, month_start date"


def load_increment(star: Star, raw: DataFrame, out_dir: str) -> Star:
    """Upsert the ``raw`` lines into a copy of ``star`` at ``out_dir``, which must differ from the source location.

    Existing members keep their keys and attributes. New surrogate keys also skip those used by orphaned fact rows,
    so a new member cannot inherit those rows. The source is only read, so a failure leaves it intact.
    """
    spark = raw.sparkSession
    with scratch_scope(spark), bounded_tasks(raw, star[FACT]):
        lines = staged_lines(raw)
        fact = star.numbered()[FACT]
        max_keys = fact.selectExpr(
            *[f"coalesce(max({key}), 0) AS {key}" for key in ("fact_id", *FOREIGN_KEYS)]
        ).first()

        def load_dimension(dimension: Dimension) -> DataFrame:
            existing = star[dimension.table].selectExpr(*dimension.columns)
            last_key = max(
                greatest_key(dimension.key, existing), max_keys[dimension.key]
            )
            new_members = unseen_members(dimension, lines, existing, after=last_key)
            members = replace_table(
                existing.unionByName(new_members), out_dir, stored_name(dimension.table)
            )
            # If a member has several surrogate keys, map its lines to the lowest.
            return members.groupBy(*dimension.identity).agg(
                F.min(dimension.key).alias(dimension.key)
            )

        with LoadJournal(spark, out_dir).loading("increment"):
            dimensions = run_in_parallel(spark, load_dimension, DIMENSIONS)
            upserted = upsert_facts(
                fact,
                star[PRODUCT.table],
                with_keys(lines, dimensions),
                max_keys.fact_id,
            )
            replace_table(upserted, out_dir, stored_name(FACT))
    return read_star(spark, out_dir)


def write_monthly_summary(star: Star, out_dir: str) -> None:
    """Overwrite the monthly summary of lines, orders, revenue and profit. Undated rows get a null month."""
    summary = _summarize(_lines_with_month_start(star)).selectExpr(
        "*", "false AS touched"
    )
    replace_table(
        summary.repartition(_NUM_WRITERS, "month_start"),
        out_dir,
        MONTHLY_SUMMARY,
        partition_by=["month_start"],
    )


def update_monthly_summary(star: Star, changes: DataFrame, out_dir: str) -> None:
    """Overwrite only the month partitions that contain the stored or final version of a changed row.

    Distinct order counts are not additive, so affected months are recomputed. A month left empty is overwritten
    with a zero-count row, which ``read_monthly_summary`` filters out. Filters on the changed ids and the months'
    date keys are pushed down, so little extra data is scanned if the fact table is stored in date order.
    """
    with scratch_scope(star.spark):
        fact = star[FACT].drop("last_change_id")
        latest_changes = stage(get_latest_changes(changes))
        min_id, max_id = latest_changes.selectExpr(
            "min(fact_id)", "max(fact_id)"
        ).first()
        old_rows = fact.where(col("fact_id").between(min_id, max_id)).join(
            latest_changes, "fact_id", "semi"
        )
        date_keys = (
            old_rows.select("date_key")
            .union(latest_changes.where("change_kind != 'delete'").select("date_key"))
            .distinct()
        )
        calendar = star[DATE.table].selectExpr(
            "date_key", f"{month_start('order_date')} AS month_start"
        )
        affected_months = stage(
            date_keys.join(calendar, "date_key", "left")
            .select("month_start")
            .distinct()
        )

        updated_lines = _lines_with_month_start(
            star.with_fact(
                apply_changes(
                    fact.where(_build_date_key_filter(affected_months, calendar)),
                    latest_changes,
                )
            )
        )
        recomputed = _summarize(
            lookup_join(
                updated_lines, affected_months, ["month_start"], "semi", null_safe=True
            )
        )
        summary = lookup_join(
            affected_months, recomputed, ["month_start"], "left", null_safe=True
        ).selectExpr(
            "coalesce(n_lines, 0) AS n_lines",
            "orders",
            "revenue",
            "profit",
            "true AS touched",
            "month_start",
        )
        replace_partitions(
            summary.repartition(_NUM_WRITERS, "month_start"),
            out_dir,
            MONTHLY_SUMMARY,
            ["month_start"],
        )


def read_monthly_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the monthly summary, excluding months left empty by changes."""
    return read_table(spark, out_dir, MONTHLY_SUMMARY, _SUMMARY_SCHEMA).where(
        "n_lines > 0"
    )


def _build_date_key_filter(months: DataFrame, calendar: DataFrame) -> Column:
    """Build a ``date_key`` range predicate that matches a superset of the fact rows in ``months``.

    It excludes the longest key ranges of other months. If the null month is requested, ranges are split at gaps,
    since keys with no matching date belong to that month. Both collected inputs are bounded by the calendar's size.
    """
    target_months = {month for (month,) in months.collect()}
    key_ranges = [[]]
    for key, month in calendar.orderBy("date_key").collect():
        if key_ranges[-1] and (
            month in target_months
            or None in target_months
            and key != key_ranges[-1][-1] + 1
        ):
            key_ranges.append([])
        if month not in target_months:
            key_ranges[-1].append(key)
    longest_ranges = sorted(filter(None, key_ranges), key=len)[-_MAX_PUSHDOWN_RANGES:]
    is_excluded = reduce(
        or_,
        (col("date_key").between(keys[0], keys[-1]) for keys in longest_ranges),
        lit(False),
    )
    return (
        col("date_key").isNull() | ~is_excluded
        if None in target_months
        else ~is_excluded
    )


def _lines_with_month_start(star: Star) -> DataFrame:
    return star.lines(optional=["order_date"]).selectExpr(
        "*", f"{month_start('order_date')} AS month_start"
    )


def _summarize(lines: DataFrame) -> DataFrame:
    totals = lines.groupBy("month_start").agg(
        expr("count(*) AS n_lines"), *revenue_profit_order_aggs()
    )
    money_casts = [
        f"CAST({name} AS DECIMAL(38, 2)) AS {name}" for name in ("revenue", "profit")
    ]
    return totals.selectExpr("month_start", "n_lines", "orders", *money_casts)
