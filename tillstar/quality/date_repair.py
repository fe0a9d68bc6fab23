"""Disambiguate month-first and day-first dates.

Cleaning parses ``3/10/2024`` as 3 October. If the source meant 10 March, the revenue silently moves
to another month. However, the wrong format also makes the line appear to ship months after, or be
uploaded months before, its order date. The distributions of these two delays are estimated from
lines with unambiguous dates. Lines of an order that share an ambiguous date are then all assigned
the more probable format.
"""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start, parse_date, utc_date
from tillstar.functions.numbers import split_money, combine_money_sums
from tillstar.functions.text import is_missing
from tillstar.operators.lookup import lookup_join
from tillstar.operators.sizing import repartition_if_small
from tillstar.sources.scratch import stage
from tillstar.warehouse.cleaning import clean_lines

_DELAY_FEATURES = ("shipping", "upload")

# Sentinel bin for delays that cannot be computed; real bins are between -25 and 25.
_UNKNOWN_BIN = 99


def infer_date_formats(raw: DataFrame) -> DataFrame:
    """Return each raw line's most probable order and ship dates, along with the day-first order date.

    ``verdict`` is 'day_first' if cleaning parses the date correctly, 'swapped' if it swaps day and month,
    'recovered' if it fails to parse a month-first date, and 'unreadable' if neither format parses.
    """
    return _score_date_formats(raw).selectExpr(
        "src_pos",
        "order_id",
        "order_date AS raw_order_date",
        "day_first.ordered AS day_first_date",
        "chosen.ordered AS order_date",
        "chosen.shipped AS ship_date",
        "CASE WHEN chosen.ordered IS NULL THEN 'unreadable' WHEN day_first.ordered IS NULL THEN 'recovered'"
        " WHEN chosen.ordered != day_first.ordered THEN 'swapped' ELSE 'day_first' END AS verdict",
        "month_first_probability",
    )


def with_repaired_dates(raw: DataFrame) -> DataFrame:
    """Return the raw lines with month-first dates reformatted as day-first, ready for cleaning or a refresh."""
    repair_exprs = {
        column: f"coalesce(date_format(IF(month_first_probability > 0.5, chosen.{field}, NULL), 'd/M/yyyy'), {column})"
        for column, field in (("order_date", "ordered"), ("ship_date", "shipped"))
    }
    return _score_date_formats(raw).selectExpr(
        *[f"{repair_exprs.get(name, name)} AS {name}" for name in raw.columns]
    )


def summarize_monthly_corrections(raw: DataFrame) -> DataFrame:
    """Summarize the clean lines and revenue that date repair would move into and out of each order month.

    Lines whose date is unparseable without the repair count as moving out of the null month.
    """
    lines = clean_lines(
        with_repaired_dates(
            raw.selectExpr("*", f"{parse_date('order_date')} AS misread")
        )
    )
    adjustments_expr = (
        f"inline(array(struct({month_start('order_date')} AS month_start, true AS enters),"
        f" struct({month_start('misread')} AS month_start, false AS enters)))"
    )
    return (
        lines.where("NOT order_date <=> misread")
        .selectExpr(
            adjustments_expr,
            *[
                f"{expr} AS {alias}"
                for alias, expr in split_money("coalesce(sales, 0)", "sales").items()
            ],
        )
        .groupBy("month_start")
        .agg(
            F.expr("count_if(enters) AS lines_in"),
            F.expr("count_if(NOT enters) AS lines_out"),
            F.expr(combine_money_sums("sales", "sum(IF(enters, {0}, -{0}))")).alias(
                "revenue_change"
            ),
        )
    )


def _score_date_formats(raw: DataFrame) -> DataFrame:
    """Add the dates parsed in both formats, the naive Bayes month-first probability and the ``chosen`` dates."""
    parsed = repartition_if_small(raw, "src_pos").selectExpr(
        "*",
        f"{_parse_dates_expr(day_first=True)} AS day_first",
        f"{_parse_dates_expr(day_first=False)} AS month_first",
    )
    lines = parsed.selectExpr(
        "* EXCEPT (day_first, month_first)",
        *[f"{_with_delays(name)} AS {name}" for name in ("day_first", "month_first")],
    )

    # Safe to collect: at most two rows per pair of bins, regardless of input size.
    bin_counts = (
        lines.selectExpr(
            "(day_first.ordered IS NULL) != (month_first.ordered IS NULL) AS certain",
            "day_first.ordered IS NULL AS is_month_first",
            *[
                f"IF(day_first.ordered IS NULL, month_first, day_first).{delay} AS {delay}"
                for delay in _DELAY_FEATURES
            ],
        )
        .groupBy("certain", "is_month_first", *_DELAY_FEATURES)
        .count()
        .collect()
    )
    histograms = {column: Counter() for column in ("is_month_first", *_DELAY_FEATURES)}
    for row in bin_counts:
        for column, histogram in histograms.items():
            histogram[row[column]] += row["count"] if row.certain else 0

    def build_score_expr(dates_col: str) -> str:
        prior = histograms["is_month_first"][dates_col == "month_first"] + 1
        likelihood = " * ".join(
            _smoothed_frequency_expr(f"{dates_col}.{delay}", histograms[delay])
            for delay in _DELAY_FEATURES
        )
        return f"IF({dates_col}.ordered IS NULL, 0D, {prior}D * {likelihood})"

    scored = lines.selectExpr(
        "*",
        f"{build_score_expr('day_first')} AS against",
        f"{build_score_expr('month_first')} AS in_favour",
    )
    scored = scored.selectExpr(
        "*", "try_divide(in_favour, in_favour + against) AS alone"
    )
    # Lines of the same order are highly correlated, so their probabilities are averaged rather than multiplied.
    conflicting_orders = stage(
        scored.where(
            f"NOT {is_missing('order_id')} AND day_first.ordered != month_first.ordered"
        )
        .groupBy("order_id", "order_date")
        .agg(
            F.expr("round(avg(alone), 9) AS pooled"),
            F.expr("min(alone) <= 0.5 AND max(alone) > 0.5 AS disputed"),
        )
        .where("disputed")
    )
    return (
        lookup_join(
            scored,
            conflicting_orders,
            ["order_id", "order_date"],
            "left",
            keys_from=raw,
        )
        .selectExpr("*", "coalesce(pooled, alone) AS month_first_probability")
        .selectExpr(
            "*", "IF(month_first_probability > 0.5, month_first, day_first) AS chosen"
        )
    )


def _parse_dates_expr(day_first: bool) -> str:
    return f"struct({parse_date('order_date', day_first)} AS ordered, {parse_date('ship_date', day_first)} AS shipped)"


def _with_delays(dates_col: str) -> str:
    order_date = f"{dates_col}.ordered"
    ship_date = f"{dates_col}.shipped"
    shipping_bin = _delay_bin_expr(ship_date, order_date)
    upload_bin = _delay_bin_expr(utc_date("uploaded_at"), order_date)
    return f"struct({order_date}, {ship_date}, {shipping_bin} AS shipping, {upload_bin} AS upload)"


def _delay_bin_expr(end_date: str, start_date: str) -> str:
    """Build a SQL expression for a delay's log-scale bin: 0, 1, 2-3, 4-7 days and so on, negative if early."""
    days = f"datediff({end_date}, {start_date})"
    return f"coalesce(int(sign({days})) * length(bin(abs({days}))), {_UNKNOWN_BIN})"


def _smoothed_frequency_expr(delay_bin: str, histogram: Counter) -> str:
    """Build a SQL expression for a bin's unambiguous line count per day, Laplace-smoothed so it is never zero."""
    map_entries = ", ".join(
        f"{key}, {count}L"
        for key, count in sorted({_UNKNOWN_BIN: 0, **histogram}.items())
    )
    bin_width = (
        f"IF({delay_bin} IN (0, {_UNKNOWN_BIN}), 1, pow(2, abs({delay_bin}) - 1))"
    )
    return f"((coalesce(try_element_at(map({map_entries}), {delay_bin}), 0) + 1) / {bin_width})"
