"""End-to-end pipeline: CSV exports to raw zone, star schema and dashboard reports."""

from pyspark.sql import DataFrame

from tillstar.ingest.landing import DEFAULT_SOURCE, read_complete_lines, ingest_exports
from tillstar.ingest.validation import DEFAULT_RULES, ValidationRules
from tillstar.plans.publishing import publish_reports
from tillstar.plans.refresh import refresh_star
from tillstar.sources.catalog import Database
from tillstar.warehouse.star import Star


def run_all(
    inbox: str,
    database: Database,
    source_label: str = DEFAULT_SOURCE,
    rules: ValidationRules = DEFAULT_RULES,
    allow_empty: bool = False,
) -> dict[str, DataFrame]:
    """Ingest the exports, refresh the star schema, then publish and return the reports.

    All tables are written to the database location, and each step reads the previous step's persisted output.
    Rejected or skipped files are logged and listed in the ``ingest_report`` table.
    """
    ingest_exports(
        database.spark, inbox, database.location, source_label, rules, allow_empty
    )
    refresh_star(read_complete_lines(database.spark, database.location), database)
    return publish_reports(Star(database.table), database.location)
