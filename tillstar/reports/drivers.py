"""Price-volume-mix analysis of year-over-year revenue change, including gained and lost products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstar.warehouse.star import Star


def revenue_change_drivers(star: Star) -> DataFrame:
    """Decompose each category's revenue change from the previous calendar year into five additive effects.

    Only lines with non-null sales and a positive quantity are included. Products sold in just one of the two years
    are gained or lost. For continuing products, volume is the effect of total quantity alone, mix is the effect of
    shifts between products at prior-year prices, and price is the residual.
    """
    valid = star.with_fact(star.fact.where("sales IS NOT NULL AND quantity > 0"))
    yearly_df = valid.totals(
        "category", "product_key", "order_year", units="quantity"
    ).where("order_year IS NOT NULL")
    product_yoy_df = (
        yearly_df.selectExpr("*", "explode(array(true, false)) AS is_current")
        .groupBy(
            "category",
            "product_key",
            expr("try_add(order_year, int(NOT is_current)) AS order_year"),
        )
        .agg(
            *[
                expr(f"max({name}) FILTER (WHERE is_current) AS {name}")
                for name in ("revenue", "units")
            ],
            *[
                expr(f"max({name}) FILTER (WHERE NOT is_current) AS previous_{name}")
                for name in ("revenue", "units")
            ],
        )
    )

    sold_in_both_years = "units IS NOT NULL AND previous_units IS NOT NULL"
    conditional_sums = {
        "gained": ("revenue", "previous_units IS NULL"),
        "lost": ("previous_revenue", "units IS NULL"),
        "before": ("previous_revenue", sold_in_both_years),
        "after": ("revenue", sold_in_both_years),
        "units_before": ("previous_units", sold_in_both_years),
        "units_after": ("units", sold_in_both_years),
        "at_old_prices": (
            "units * double(previous_revenue) / previous_units",
            sold_in_both_years,
        ),
    }
    totals_df = product_yoy_df.groupBy("category", "order_year").agg(
        expr("double(sum(previous_revenue)) AS previous_revenue"),
        expr("double(sum(revenue)) AS revenue"),
        *[
            expr(
                f"coalesce(double(sum({value_expr}) FILTER (WHERE {condition})), 0) AS {name}"
            )
            for name, (value_expr, condition) in conditional_sums.items()
        ],
    )
    revenue_at_prior_mix = "coalesce(try_divide(before * units_after, units_before), 0)"
    effects = {
        "volume": f"{revenue_at_prior_mix} - before",
        "mix": f"at_old_prices - {revenue_at_prior_mix}",
        "price": "after - at_old_prices",
        "gained": "gained",
        "lost": "-lost",
    }
    return totals_df.where(
        "revenue IS NOT NULL AND previous_revenue IS NOT NULL"
    ).selectExpr(
        "category",
        "order_year",
        "previous_revenue",
        "revenue",
        *[f"round({effect}, 6) AS {name}_effect" for name, effect in effects.items()],
    )
