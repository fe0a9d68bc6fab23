"""History that the first-write-wins star schema omits: customer segment changes and late-arrival restatements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstar.functions.dates import month_start, calendar_month_diff, utc_date
from tillstar.functions.numbers import sum_money_parts, combine_money_sums


def build_segment_history(lines_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer segments, with the line count and revenue for each version.

    Each day's segment comes from its last line with a non-null segment. Lines are pre-aggregated by day,
    so window partitions hold one row per calendar day even for high-volume customers.
    """
    daily_df = (
        lines_df.groupBy("customer_id", "order_date")
        .agg(
            expr("max_by(segment, IF(segment IS NULL, NULL, src_pos)) AS segment"),
            expr("count(*) AS n_lines"),
            *sum_money_parts("revenue", "sales"),
        )
        .where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    )
    window_spec = "PARTITION BY customer_id ORDER BY order_date"
    versions_df = (
        daily_df.selectExpr(
            "*", f"lag(segment) IGNORE NULLS OVER ({window_spec}) AS previous"
        )
        .selectExpr(
            "*",
            f"int(count_if(segment IS NOT NULL AND NOT segment <=> previous) OVER ({window_spec})) version_no",
        )
        .where("version_no > 0")
        .groupBy("customer_id", "version_no")
        .agg(
            expr("max(segment) AS segment"),
            expr("min(order_date) AS valid_from"),
            expr("sum(n_lines) AS n_lines"),
            *sum_money_parts("revenue"),
        )
    )
    return versions_df.selectExpr(
        "customer_id",
        "version_no",
        "segment",
        "valid_from",
        "lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version_no) AS valid_to",
        "n_lines",
        f"{combine_money_sums('revenue')} AS revenue",
    )


def compute_revenue_restatements(lines_df: DataFrame) -> DataFrame:
    """Compute each order month's cumulative revenue and completeness after each upload month."""
    revenue_by_lag_df = (
        lines_df.where("order_date IS NOT NULL")
        .groupBy(
            expr(f"{month_start('order_date')} AS month_start"),
            expr(
                f"{calendar_month_diff(utc_date('uploaded_at'), 'order_date')} AS lag_months"
            ),
        )
        .agg(expr("count(*) AS n_lines"), *sum_money_parts("revenue", "sales"))
    )
    sum_templates = {
        "revenue": "{}",
        "known_revenue": "sum({}) OVER (PARTITION BY month_start ORDER BY lag_months)",
        "final_revenue": "sum({}) OVER (PARTITION BY month_start)",
    }
    return revenue_by_lag_df.selectExpr(
        "month_start",
        "lag_months",
        "n_lines",
        *[
            f"coalesce({combine_money_sums('revenue', template)}, 0) AS {name}"
            for name, template in sum_templates.items()
        ],
    ).selectExpr(
        "* EXCEPT (final_revenue)",
        "100 * try_divide(known_revenue, final_revenue) AS complete_pct",
    )
