"""Streaming jobs that maintain reports incrementally."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillstar.functions.dates import utc_date
from tillstar.functions.numbers import sum_money_parts, combine_money_sums
from tillstar.functions.text import to_sql_literals
from tillstar.ingest.validation import DEFAULT_RULES, ValidationRules
from tillstar.operators.lookup import lookup_join
from tillstar.quality.profiles import count_missing_values
from tillstar.reports.dashboard import MONTH, as_monthly_trend
from tillstar.schema import LINE_COLUMNS
from tillstar.sources.files import exists
from tillstar.sources.scratch import stage
from tillstar.sources.tables import read_table, replace_table, stream_folder
from tillstar.streaming.job import ON_DISK_STATE, StreamJob
from tillstar.streaming.versions import to_retract_stream
from tillstar.warehouse.cleaning import parse_values
from tillstar.warehouse.star import Star


class _ReportStream(StreamJob):
    """Base class for small daily or monthly reports held in Spark state and overwritten on each micro-batch."""

    output_mode = "complete"

    @property
    @abstractmethod
    def table(self) -> str:
        """The name of the report's output table."""

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, self.out_dir, self.table)

    def report(self) -> DataFrame:
        return read_table(self.spark, self.out_dir, self.table)


class RollingWeekStream(_ReportStream):
    """Aggregate raw line counts and revenue per category over seven-day windows starting at each UTC midnight."""

    table = "rolling_week_revenue"

    def transform(self, source: DataFrame) -> DataFrame:
        daily_groups = parse_values(source).groupBy(
            expr(f"{utc_date('uploaded_at')} AS day"), "category"
        )
        return daily_groups.agg(
            expr("count(*) AS n_lines"), *sum_money_parts("revenue", "sales")
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        # Explode daily totals into their seven windows; a sliding window would duplicate every input line.
        weekly_df = (
            batch.selectExpr("*", "explode(sequence(0, 6)) AS age")
            .groupBy(expr("date_sub(day, age) AS window_start"), "category")
            .agg(
                expr("sum(n_lines) AS n_lines"),
                expr(combine_money_sums("revenue", "sum({})")).alias("revenue"),
            )
        )
        super().commit(weekly_df, batch_id)


class UploadQualityStream(_ReportStream):
    """Check each source's daily upload for low row counts and columns with mostly missing values."""

    table = "upload_quality"

    def __init__(
        self, spark: SparkSession, out_dir: str, rules: ValidationRules = DEFAULT_RULES
    ):
        super().__init__(spark, out_dir)
        self.rules = rules

    def transform(self, source: DataFrame) -> DataFrame:
        dated_df = source.selectExpr("*", f"{utc_date('uploaded_at')} AS upload_date")
        missing_counts_df = count_missing_values(
            dated_df, "upload_date", "source_label"
        )
        worst_column_expr = f"array({to_sql_literals(LINE_COLUMNS)})[int(array_position(missing, array_max(missing))) - 1]"
        return missing_counts_df.selectExpr(
            "*", f"array({', '.join(LINE_COLUMNS)}) AS missing"
        ).selectExpr(
            "upload_date",
            "source_label",
            "n_rows",
            f"n_rows < {self.rules.min_rows} AS too_few_rows",
            f"IF(array_max(missing) > 0, {worst_column_expr}, NULL) AS worst_column",
            "array_max(missing) AS worst_missing",
            f"size(filter(missing, n -> {self.rules.mostly_missing('n', 'n_rows')})) AS n_high_columns",
        )


class MonthlyTrendStream(_ReportStream):
    """Compute the dashboard's monthly trend, with exact order counts, from a stream of fact rows."""

    table = "monthly_trend"
    settings = ON_DISK_STATE

    def __init__(self, spark: SparkSession, out_dir: str, dim_date_df: DataFrame):
        super().__init__(spark, out_dir)
        self.dates = dim_date_df

    def transform(self, source: DataFrame) -> DataFrame:
        lines_df = lookup_join(
            source, self.dates.select("date_key", *MONTH), ["date_key"]
        )
        # Streaming deduplication has no partial aggregation, so deduplicate within fact ID ranges first.
        # A typical order falls in one range, while a very large order is spread across many tasks.
        new_orders_df = (
            lines_df.where("order_id IS NOT NULL")
            .selectExpr(*MONTH, "order_id", "shiftright(fact_id, 12) AS run")
            .distinct()
            .drop("run")
            .distinct()
        )
        measures_df = lines_df.select(*MONTH, "sales", "profit")
        return as_monthly_trend(
            measures_df.unionByName(new_orders_df, allowMissingColumns=True)
            .groupBy(*MONTH)
            .agg(
                *sum_money_parts("revenue", "sales"),
                *sum_money_parts("profit", "profit"),
                expr("count(order_id) AS orders"),
            )
            .withColumns(
                {name: expr(combine_money_sums(name)) for name in ("revenue", "profit")}
            )
        )


class CategoryTotalsStream(StreamJob):
    """Maintain line counts, revenue and profit per category from a stored fact table and its CDC stream.

    The fact table is read once to seed the state. The state then holds the current version of every row, including
    tombstones, so a batch's cost is proportional to its number of changes and stale changes are ignored.
    """

    settings = ON_DISK_STATE

    _TOTALS = "category_totals"
    _VALUES = ("product_key", "sales", "profit")

    def __init__(self, spark: SparkSession, out_dir: str, star: Star):
        super().__init__(spark, out_dir)
        self.star = star

    def transform(self, source: DataFrame) -> DataFrame:
        snapshot_path = f"{self.out_dir}/stored_versions"
        if not exists(self.spark, f"{snapshot_path}/_SUCCESS"):
            self.star.fact.select("fact_id", *self._VALUES).write.parquet(
                snapshot_path, mode="overwrite"
            )
        # Deleted rows get a null product key, which excludes them from every category.
        value_exprs = [
            f"IF(change_kind = 'delete', NULL, {column}) AS {column}"
            for column in self._VALUES
        ]
        changes_df = source.selectExpr("fact_id", "change_id", *value_exprs)
        versions_df = changes_df.unionByName(
            stream_folder(self.spark, snapshot_path), allowMissingColumns=True
        )
        return to_retract_stream(versions_df, self._VALUES)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        # Track non-null counts so that a sum reverts to null, not zero, once all its values are retracted.
        measures = {
            "n_lines": "sign",
            "revenue": "IF(sign > 0, sales, -sales)",
            "profit": "IF(sign > 0, profit, -profit)",
            "n_sales": "IF(sales IS NULL, 0, sign)",
            "n_profits": "IF(profit IS NULL, 0, sign)",
        }
        totals_df = self.star.with_fact(stage(batch, self.spark)).totals(
            "category", **measures
        )
        if batch_id > 0:
            previous_df = self.appended(self._TOTALS).where(
                f"batch_id = {batch_id - 1}"
            )
            totals_df = totals_df.unionByName(previous_df.drop("batch_id"))
        # Each sum widens decimal precision, so use the maximum from the first batch to keep the schema stable.
        zero_defaults = dict.fromkeys(
            ("revenue", "profit"), "CAST(0 AS DECIMAL(38, 2))"
        )
        sum_exprs = [
            expr(f"coalesce(sum({name}), {zero_defaults.get(name, 0)}) AS {name}")
            for name in measures
        ]
        self.append(
            self._TOTALS, totals_df.groupBy("category").agg(*sum_exprs), batch_id
        )

    def report(self) -> DataFrame:
        """Return the category totals as of the latest batch."""
        totals_df = self.appended(self._TOTALS)
        latest_df = totals_df.where(
            col("batch_id") == totals_df.selectExpr("max(batch_id)").scalar()
        )
        return latest_df.where("n_lines > 0").selectExpr(
            "category",
            "n_lines",
            "IF(n_sales > 0, double(revenue), NULL) AS revenue",
            "IF(n_profits > 0, double(profit), NULL) AS profit",
        )
