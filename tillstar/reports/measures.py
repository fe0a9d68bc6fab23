"""Measures shared across reports."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillstar.functions.numbers import as_doubles, rounded_pct

MARGIN_PCT = f"{rounded_pct('profit', 'revenue')} AS margin_pct"

# Output expressions for the exact ``revenue`` and ``profit`` sums. The margin is the ratio of the sums, not
# the mean of the stored line-level margins.
REVENUE_PROFIT_MARGIN = (*as_doubles("revenue", "profit"), MARGIN_PCT)


def revenue_profit_order_aggs() -> list[Column]:
    """Return fact table aggregations for exact revenue, profit and the non-additive distinct order count."""
    return [
        expr("sum(sales) AS revenue"),
        expr("sum(profit) AS profit"),
        expr("count(DISTINCT order_id) AS orders"),
    ]


def growth_pct(current: str, previous: str) -> str:
    """Build SQL for the rounded percentage change from ``previous``; null if ``previous`` is null or zero."""
    return rounded_pct(f"{current} - {previous}", previous)
