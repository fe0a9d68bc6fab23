"""Multi-level aggregations: revenue shares, rollups and precomputed filter cubes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstar.functions.numbers import as_doubles, rounded_pct
from tillstar.operators.rows import union_all
from tillstar.reports.measures import REVENUE_PROFIT_MARGIN, revenue_profit_order_aggs
from tillstar.warehouse.star import Star


def revenue_share(
    star: Star, attributes: tuple[str, ...] = ("category", "region", "segment")
) -> DataFrame:
    """Compute each value's share of revenue, separately for each attribute."""
    members_df = union_all(
        star.totals(attribute).selectExpr(
            f"'{attribute}' AS breakdown", f"string({attribute}) AS member", "revenue"
        )
        for attribute in attributes
    )
    return members_df.selectExpr(
        "*", "sum(revenue) OVER (PARTITION BY breakdown) AS whole"
    ).selectExpr(
        "breakdown",
        "member",
        *as_doubles("revenue"),
        f"{rounded_pct('revenue', 'whole')} AS share_pct",
    )


def geography_rollup(star: Star) -> DataFrame:
    """Compute the grand total (depth 0) and subtotals by region, state and city."""
    levels = ("region", "state", "city")
    return (
        star.lines(*levels)
        .rollup(*levels)
        .agg(
            expr(f"{len(levels)} - bit_count(grouping_id()) AS depth"),
            *revenue_profit_order_aggs(),
        )
        .selectExpr("depth", *levels, *REVENUE_PROFIT_MARGIN, "orders")
    )


def build_filter_cube(star: Star) -> DataFrame:
    """Compute exact metrics for every combination of dashboard filters.

    ``totalled`` is a bitmask of rolled-up columns: 8 for year, 4 for category, 2 for region and 1 for segment.
    A plain ``cube`` with a distinct count would shuffle sixteen copies of the fact table. Orders spanning the
    same cube cells count toward the same totals, so they are pre-aggregated and only those groups are replicated.
    """
    grouping_bits = {"order_year": 8, "category": 4, "region": 2, "segment": 1}
    sum_aggs = [expr("sum(revenue) AS revenue"), expr("sum(profit) AS profit")]
    # Each window partition has one row per combination of the four filter columns, regardless of order size.
    # Lines with a null order id do not count as orders, so they are partitioned by cell instead.
    cell_expr = f"struct({', '.join(grouping_bits)})"
    partition_keys = (
        f"xxhash64(order_id), order_id, IF(order_id IS NULL, {cell_expr}, NULL)"
    )
    order_cells_expr = f"collect_list({cell_expr}) OVER (PARTITION BY {partition_keys})"
    preaggregated_df = (
        star.lines(optional=list(grouping_bits))
        .withColumnRenamed("sales", "revenue")
        .groupBy("order_id", *grouping_bits)
        .agg(*sum_aggs)
        .selectExpr("*", f"sort_array({order_cells_expr}) AS cells")
        .groupBy("cells", *grouping_bits)
        .agg(*sum_aggs, expr("count(order_id) AS orders"))
    )
    masked_cols = [
        expr(f"IF(totalled & {bit} = 0, {name}, NULL) AS {name}")
        for name, bit in grouping_bits.items()
    ]
    return (
        preaggregated_df.selectExpr("*", "explode(sequence(0, 15)) AS totalled")
        .groupBy("cells", "totalled", *masked_cols)
        .agg(*sum_aggs, expr("max(orders) AS orders"))
        .groupBy("totalled", *grouping_bits)
        .agg(*sum_aggs, expr("sum(orders) AS orders"))
        .selectExpr("totalled", *grouping_bits, *REVENUE_PROFIT_MARGIN, "orders")
    )
