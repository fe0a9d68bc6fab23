"""Column expressions shared by the corpus operators."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct


def utf8_bytes(name: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return coalesce(col(name).cast("binary"), lit(b""))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def carried(
    df: DataFrame, columns: Sequence[str] | None, exclude: Iterable[str]
) -> Column:
    """Pack passthrough columns (all by default) into a ``carried`` struct to avoid intermediate name collisions.

    ``exclude`` lists the columns to omit because an output column will replace them.
    """
    exclude = {name.lower() for name in exclude}
    return struct(
        *[
            quoted_col(name)
            for name in columns or df.columns
            if name.lower() not in exclude
        ]
    ).alias("carried")
