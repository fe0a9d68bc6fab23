"""Streaming jobs that incrementally load the raw zone, the clean order lines and the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstar.ingest.landing import (
    DEFAULT_SOURCE,
    INGEST_REPORT,
    get_accepted_rows,
    inspect_exports,
)
from tillstar.ingest.validation import DEFAULT_RULES, ValidationRules
from tillstar.operators.bloom import bloom_semi_join, bloom_anti_join
from tillstar.operators.lookup import lookup_join
from tillstar.operators.rows import first_per_key
from tillstar.schema import (
    DIMENSIONS,
    FACT,
    FACT_COLUMNS,
    LINE_COLUMNS,
    LINE_KEY,
    PRODUCT,
    Dimension,
)
from tillstar.session import run_in_parallel
from tillstar.sources.exports import index_exports
from tillstar.sources.inbox import scan_empty_exports, scan_lines
from tillstar.sources.scratch import stage
from tillstar.sources.tables import RAW_LINES, as_raw_lines, stored_name
from tillstar.streaming.job import ON_DISK_STATE, StreamJob
from tillstar.warehouse.cleaning import CLEAN_COLUMNS, clean_values, normalize_nulls
from tillstar.warehouse.modelling import (
    build_dimension,
    greatest_key,
    unseen_members,
    with_keys,
)
from tillstar.warehouse.star import Star, read_star

CLEAN_LINES = "clean_order_lines"


class IngestStream(StreamJob):
    """Validates and ingests each export arriving in ``inbox`` exactly once. Pass its ``source()`` to ``start``.

    Exports must appear in the inbox atomically, for example by being moved there.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        inbox: str,
        source_label: str = DEFAULT_SOURCE,
        rules: ValidationRules = DEFAULT_RULES,
    ):
        super().__init__(spark, out_dir)
        self.inbox = str(inbox)
        self.source_label = source_label
        self.rules = rules

    def source(self) -> DataFrame:
        return scan_lines(self.spark.readStream, self.inbox)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        empty_exports = scan_empty_exports(self.spark, self.inbox)
        processed_files = None
        if batch_id > 0:
            processed_files = self.appended(INGEST_REPORT, before=batch_id).select(
                "file_id", "path"
            )
            empty_exports = empty_exports.join(processed_files, "path", "anti")
        exports = index_exports(
            batch.unionByName(empty_exports, allowMissingColumns=True), processed_files
        )
        report = self.append(
            INGEST_REPORT, inspect_exports(exports, self.rules), batch_id
        )
        self.append(
            RAW_LINES, get_accepted_rows(exports, report, self.source_label), batch_id
        )

    def verdicts(self) -> DataFrame:
        """Return each file's validation status with its actual row and order counts in the raw zone."""
        by_file = self.appended(RAW_LINES).groupBy("file_id")
        counts = by_file.agg(
            expr("count(*) AS landed_rows"),
            expr("count(DISTINCT order_id) AS landed_orders"),
        )
        files = self.appended(INGEST_REPORT).select("file_id", "status", "n_rows")
        return files.join(counts, "file_id", "left").fillna(0)


class _DeduplicatingStream(StreamJob):
    """Deduplicates order lines, keeping the earliest version of each regardless of arrival order.

    The state stores each key's minimum ``src_pos`` rather than the full row. Each micro-batch contains its raw
    rows plus the state updates for any of its keys with multiple versions. A raw row is a new earliest version
    if it matches a state update or its key has none. Rows in the latter group need no shuffle.
    """

    output_mode = "update"
    settings = ON_DISK_STATE

    def transform(self, source: DataFrame) -> DataFrame:
        lines = normalize_nulls(
            as_raw_lines(source).selectExpr("src_pos", *LINE_COLUMNS), *LINE_KEY
        )
        key_state = lines.groupBy(*LINE_KEY).agg(
            expr("min(src_pos) AS src_pos"), expr("count(*) AS n_versions")
        )
        return lines.unionByName(
            key_state.where("n_versions > 1"), allowMissingColumns=True
        )

    def first_versions(self, batch: DataFrame) -> DataFrame:
        """Return the batch's new earliest versions, cleaned. ``supersedes`` flags keys with multiple versions."""
        cleaned = stage(clean_values(batch), self.spark)
        lines = cleaned.where("n_versions IS NULL").drop("n_versions")
        key_state = stage(
            cleaned.where("n_versions IS NOT NULL").select("src_pos", *LINE_KEY)
        )
        unique_lines = bloom_anti_join(lines, key_state.select(*LINE_KEY), LINE_KEY)
        # Redelivered rows share the same src_pos, so the matches still need deduplication.
        deduplicated = stage(
            first_per_key(
                bloom_semi_join(lines, key_state, key_state.columns),
                LINE_KEY,
                "src_pos",
            )
        )
        return unique_lines.selectExpr("*", "false AS supersedes").union(
            deduplicated.selectExpr("*", "true")
        )


class CleanLineStream(_DeduplicatingStream):
    """Maintains a table of clean, deduplicated order lines from a stream of raw lines."""

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        lines = self.first_versions(batch)
        self.upsert(
            CLEAN_LINES,
            lines.select(*CLEAN_COLUMNS),
            lines.where("supersedes").select(*LINE_KEY),
            batch_id,
        )

    def lines(self) -> DataFrame:
        """Return the current clean order lines."""
        return self.appended(CLEAN_LINES).select(*CLEAN_COLUMNS)


class StarStream(_DeduplicatingStream):
    """Maintains a star schema from a stream of raw lines, with one fact row per clean line.

    Dimension members keep the surrogate key and attributes from their first load (SCD Type 0).
    """

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        lines = self.first_versions(batch)

        def load_dimension(dimension: Dimension) -> DataFrame:
            table = stored_name(dimension.table)
            if batch_id == 0:
                return self.append(table, build_dimension(dimension, lines), batch_id)
            existing = self.appended(table, before=batch_id).drop("batch_id")
            new_members = unseen_members(
                dimension, lines, existing, after=greatest_key(dimension.key, existing)
            )
            return existing.union(self.append(table, new_members, batch_id))

        dimensions = run_in_parallel(self.spark, load_dimension, DIMENSIONS)
        facts = with_keys(lines, dimensions).select("src_pos", *FACT_COLUMNS)
        products = dimensions[PRODUCT].select(PRODUCT.key, *PRODUCT.identity)
        superseded = lookup_join(
            lines.where("supersedes"), products, PRODUCT.identity, null_safe=True
        )
        self.upsert(
            stored_name(FACT),
            facts,
            superseded.select("order_id", "product_key"),
            batch_id,
        )

    def star(self) -> Star:
        """Return the current star schema, which any report can query."""
        return read_star(self.spark, self.out_dir)
