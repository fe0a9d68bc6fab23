"""SQL expressions for parsing numbers, rounding order line measures and exact report arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The widest decimal type that leaves room for the ten digits of precision Spark adds to a sum.
MONEY_DECIMAL_TYPE = "decimal(28,2)"

_DECIMAL_LITERAL = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_number(text: str) -> str:
    """Parse a decimal literal as a double, or null if invalid. A plain cast also accepts ``NaN``, ``1d`` and hex."""
    return f"try_cast(IF({text} RLIKE r'{_DECIMAL_LITERAL}', {text}, NULL) AS DOUBLE)"


def is_finite(number: str) -> str:
    return f"(abs({number}) < double('Infinity'))"


def to_exact_int(number: str) -> str:
    """Cast a double to a 32-bit integer, or null if it has a fractional part or overflows."""
    return f"IF({number} % 1 = 0, try_cast({number} AS INT), NULL)"


def round_measure(number: str) -> str:
    """Round half to even to two decimal places in floating-point arithmetic, normalizing negative zero.

    ``round`` and ``bround`` use a double's decimal representation and give a different result for 1.015.
    """
    return f"(rint(({number}) * 100) / 100 + 0D)"


def profit_margin(profit: str, sales: str) -> str:
    """Compute an order line's profit margin as a percentage, or 0 if sales are zero."""
    return (
        f"IF({sales} = 0, 0D, {round_measure(f'try_divide({profit}, {sales}) * 100')})"
    )


def to_money_decimal(amount: str) -> str:
    """Cast a rounded double to a decimal so that sums do not depend on partitioning.

    Values of 1e26 or more overflow to null. Use ``split_money`` to sum amounts that may be that large.
    """
    return f"try_cast({amount} AS {MONEY_DECIMAL_TYPE})"


def split_money(amount: str, name: str) -> dict[str, str]:
    """Split an amount into an exact decimal, ``name``, and a double used only on overflow, ``<name>_excess``."""
    return {
        name: to_money_decimal(amount),
        f"{name}_excess": f"IF({to_money_decimal(amount)} IS NULL, double({amount}), NULL)",
    }


def sum_money_parts(name: str, amount: str | None = None) -> list[Column]:
    """Sum each ``split_money`` part of ``amount``, or the two partial sums for ``name`` if it is omitted."""
    return [
        F.expr(f"sum({expr if amount else column}) AS {column}")
        for column, expr in split_money(amount, name).items()
    ]


def combine_money_sums(name: str, template: str = "{}") -> str:
    """Apply ``template`` to both ``sum_money_parts`` results and add them as doubles. Null only if both are null."""
    exact = f"double({template.format(name)})"
    excess = template.format(f"{name}_excess")
    return f"coalesce({exact} + ({excess}), {exact}, {excess})"


def rounded_ratio(dividend: str, divisor: str) -> str:
    """Divide two exact numbers, rounding half away from zero to two decimal places. Null for a zero divisor.

    Decimal division rounds its own result, which can cause a double rounding error. To avoid this, the
    quotient is first truncated to thousandths, which is exact and preserves the rounding digit. Values
    that would overflow are divided as doubles instead.
    """
    scaled = f"(try_cast({dividend} AS DECIMAL(32, 2)) * 1000)"
    thousandths = f"try_divide({scaled} - try_mod({scaled}, {divisor}), {divisor})"
    return f"coalesce(double(round({thousandths}, -1)) / 1000, round(try_divide(double({dividend}), {divisor}), 2))"


def rounded_pct(part: str, total: str) -> str:
    """Compute ``part`` as a percentage of ``total``, rounded like ``rounded_ratio``."""
    return rounded_ratio(f"({part}) * 100", total)


def as_doubles(*columns: str) -> list[str]:
    """Cast exact sums to doubles for reporting, preserving their column names."""
    return [f"double({column}) AS {column}" for column in columns]
