"""Read star schema tables, join fact rows to dimension attributes, and apply dashboard filters."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType

from tillstar.functions.numbers import to_money_decimal
from tillstar.operators.lookup import lookup_join
from tillstar.operators.ordering import add_row_numbers
from tillstar.operators.sizing import fits_broadcast, suggest_shuffle_partitions
from tillstar.schema import (
    CUSTOMER,
    DATE,
    DIMENSIONS,
    FACT,
    FOREIGN_KEYS,
    LOCATION,
    PRODUCT,
    STAR_TABLES,
    Dimension,
)
from tillstar.sources.scratch import stage
from tillstar.sources.tables import read_table, stored_name
from tillstar.warehouse.journal import LoadJournal

log = logging.getLogger(__name__)

# The fact table is omitted: its measures are doubles after a refresh but decimals under a declared schema.
_STORED_SCHEMAS = {
    DATE.table: (
        "date_key bigint, order_date date, order_year int, order_month int, order_month_name string, order_quarter int"
    ),
    LOCATION.table: "location_key bigint, country string, city string, state string, postal_code string, region string",
    PRODUCT.table: "product_key bigint, product_id string, product_name string, category string, sub_category string",
    CUSTOMER.table: "customer_key bigint, customer_id string, customer_name string, segment string",
}


@dataclass(frozen=True)
class Filters:
    """The dashboard's filters. Dates are inclusive, labels match exactly, and None means no filter."""

    first_date: date | None = None
    last_date: date | None = None
    categories: Collection[str] | None = None
    regions: Collection[str] | None = None
    segments: Collection[str] | None = None

    def conditions(self) -> dict[Dimension, Column]:
        """Return the predicate for each filtered dimension."""
        conditions = {}
        if self.first_date or self.last_date:
            bounds = (self.first_date or date.min, self.last_date or date.max)
            conditions[DATE] = col("order_date").between(
                *[lit(str(day)).cast("date") for day in bounds]
            )
        for dimension, column, labels in (
            (LOCATION, "region", self.regions),
            (PRODUCT, "category", self.categories),
            (CUSTOMER, "segment", self.segments),
        ):
            if labels is not None:
                conditions[dimension] = col(column).isin(
                    [labels] if isinstance(labels, str) else list(labels)
                )
        return conditions


class Star:
    """Storage-independent access to the five star schema tables. ``load`` reads each by name on first use."""

    def __init__(self, load: Callable[[str], DataFrame]):
        self._load = cache(load)

    def __getitem__(self, table: str) -> DataFrame:
        return self._load(table)

    @property
    def spark(self) -> SparkSession:
        return self[FACT].sparkSession

    @cached_property
    def fact(self) -> DataFrame:
        """The fact table with sales and profit cast to decimals for exact sums.

        A column that would overflow the decimal type stays a double, losing precision rather than values.
        """
        fact_df = self[FACT]
        float_columns = [
            name
            for name in ("sales", "profit")
            if not isinstance(fact_df.schema[name].dataType, DecimalType)
        ]
        if not float_columns:
            return fact_df
        # Parquet min/max statistics let this filter skip row groups without reading any rows.
        large_values_df = fact_df.where(
            " OR ".join(f"{name} >= 1e25 OR {name} <= -1e25" for name in float_columns)
        )
        cast_failures = large_values_df.selectExpr(
            *[
                f"count({name}) - count({to_money_decimal(name)}) AS {name}"
                for name in float_columns
            ]
        ).first()
        for name in filter(cast_failures.__getitem__, float_columns):
            log.warning(
                "%d values of %s are too large for exact sums, so it is summed as doubles",
                cast_failures[name],
                name,
            )
        return fact_df.withColumns(
            {
                name: F.expr(to_money_decimal(name))
                for name in float_columns
                if not cast_failures[name]
            }
        )

    def where(self, filters: Filters) -> "Star":
        """Return a ``Star`` with only the fact rows that match all filters, usable by any report."""
        fact_df = self[FACT]
        for dimension, condition in filters.conditions().items():
            keys_df = self[dimension.table].where(condition).select(dimension.key)
            if dimension == DATE:
                # The key range is pushed down to the scan, which skips most of a fact table sorted by date.
                min_key, max_key = keys_df.selectExpr(
                    f"min({DATE.key})", f"max({DATE.key})"
                ).first()
                fact_df = fact_df.where(col(DATE.key).between(min_key, max_key))
            fact_df = lookup_join(
                fact_df, keys_df, [dimension.key], "semi", keys_from=self[FACT]
            )
        return self.with_fact(fact_df)

    def with_fact(self, fact_df: DataFrame) -> "Star":
        """Return a ``Star`` with the same dimensions and ``fact_df`` as its fact table."""
        return Star(lambda table: fact_df if table == FACT else self[table])

    def summed_by(self, key: str) -> "Star":
        """Return a ``Star`` with sales and profit pre-aggregated by ``key`` and staged, for reports at that grain."""
        aggregated_df = self.fact.groupBy(key).agg(
            F.expr("sum(sales) AS sales"), F.expr("sum(profit) AS profit")
        )
        return self.with_fact(stage(aggregated_df))

    def numbered(self) -> "Star":
        """Return a ``Star`` with ``fact_id``, assigning it in key order if missing, as it is after a full refresh."""
        if "fact_id" in self[FACT].columns:
            return self
        return self.with_fact(
            add_row_numbers(
                self[FACT], "fact_id", ["order_id", "product_key", "location_key"]
            )
        )

    def lines(self, *attributes: str, optional: Sequence[str] = ()) -> DataFrame:
        """Join fact rows to the given dimension attributes. Passing a key joins its dimension but adds no columns.

        Dimensions are inner joined, which drops unmatched rows. If all columns requested from a dimension are
        ``optional``, it is left joined instead and unmatched rows get nulls.
        """
        required_dims = self._members(attributes)
        requested_dims = (
            self._members([*attributes, *optional]) if optional else required_dims
        )
        df = self.fact
        num_partitions = suggest_shuffle_partitions(self.fact)
        # Each join widens the rows, so run shuffle joins before broadcast joins, narrowest dimension first.
        for dimension in sorted(
            requested_dims,
            key=lambda dim: (
                fits_broadcast(requested_dims[dim]),
                len(requested_dims[dim].columns),
            ),
        ):
            how = "inner" if dimension in required_dims else "left"
            df = lookup_join(
                df,
                requested_dims[dimension],
                [dimension.key],
                how,
                keys_from=self.fact,
                partitions=num_partitions,
            )
        return df.select(
            *self.fact.columns,
            *[
                name
                for dim_df in requested_dims.values()
                for name in dim_df.columns[1:]
            ],
        )

    def totals(self, *group_columns: str, **extra_measures: str) -> DataFrame:
        """Aggregate exact revenue, profit and n_lines by the given dimension attributes or fact columns.

        ``extra_measures`` maps output names to additional fact expressions to sum. Unmatched rows are dropped.
        When a dimension is too large to broadcast, rows are pre-aggregated by its join key to reduce
        shuffle volume and avoid skew from hot keys.
        """
        dimensions = self._members(group_columns)
        dim_columns = {
            column for dimension in dimensions for column in dimension.columns
        }
        grain = [column for column in group_columns if column not in dim_columns] + [
            dimension.key for dimension in dimensions
        ]
        measures = {
            "revenue": "sales",
            "profit": "profit",
            "n_lines": "1",
            **extra_measures,
        }
        sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in measures]

        df = self.fact.selectExpr(
            *grain, *[f"{expr} AS {name}" for name, expr in measures.items()]
        )
        for dimension, dim_df in dimensions.items():
            is_large = not fits_broadcast(dim_df)
            if is_large:
                df = df.groupBy(*grain).agg(*sum_exprs)
            grain.remove(dimension.key)
            # The join key can still be skewed while another surrogate key remains in the grain.
            if is_large and set(grain).isdisjoint(FOREIGN_KEYS):
                df = df.join(dim_df, dimension.key)
            else:
                df = lookup_join(df, dim_df, [dimension.key], keys_from=self.fact)
            grain += [column for column in group_columns if column in dimension.columns]
        return df.groupBy(*group_columns).agg(*sum_exprs)

    def create_views(self) -> None:
        """Register the five tables as temporary views for ``spark.sql``."""
        for table in STAR_TABLES:
            (self.fact if table == FACT else self[table]).createOrReplaceTempView(table)

    def _members(self, columns: Sequence[str]) -> dict[Dimension, DataFrame]:
        """Return the dimensions containing any of ``columns``, each projected to its key and those columns."""
        return {
            dimension: self[dimension.table].selectExpr(
                dimension.key,
                *[
                    attribute
                    for attribute in dimension.attributes
                    if attribute in columns
                ],
            )
            for dimension in DIMENSIONS
            if not set(columns).isdisjoint(dimension.columns)
        }


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star schema stored in ``data_dir``. Raise if its latest load is incomplete."""
    LoadJournal(spark, data_dir).require_consistent()

    def load(table: str) -> DataFrame:
        # Streaming jobs partition their tables by batch_id and part, which are not star schema columns.
        return read_table(
            spark, data_dir, stored_name(table), _STORED_SCHEMAS.get(table)
        ).drop("batch_id", "part")

    return Star(load)
