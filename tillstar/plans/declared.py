"""Load a star schema into tables with the declared schema.

Parquet tables preserve declared types but do not enforce constraints, so every row is validated before writing.
Its ``outcome`` is the first constraint it violates (not_null, type, unique or foreign_key), or loaded if it is valid.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstar.operators.lookup import lookup_join
from tillstar.operators.rows import union_all
from tillstar.quality.audits import mandatory_columns, type_violations
from tillstar.schema import (
    DECLARED_COLUMNS,
    DIMENSIONS,
    FACT,
    NATURAL_KEYS,
    PRIMARY_KEYS,
)
from tillstar.session import run_in_parallel
from tillstar.sources.catalog import Database
from tillstar.sources.tables import replace_table
from tillstar.warehouse.journal import LoadJournal
from tillstar.warehouse.star import Star

LOADED = "loaded"


def load_declared(star: Star, database: Database) -> DataFrame:
    """Write valid rows to the declared tables and invalid rows to ``quarantine_<table>``.

    Returns the row count and key range per table and outcome, computed from the written tables.
    """
    star = star.numbered()

    def load_table(table: str) -> DataFrame:
        key, source_df = PRIMARY_KEYS[table], star[table]
        validated = (
            _validate_facts(source_df, database)
            if table == FACT
            else _validate_members(source_df, table)
        )
        rejected = replace_table(
            validated.where(f"outcome != '{LOADED}'"),
            database.location,
            f"quarantine_{table}",
        )
        database.create_declared(table)
        loaded = database.fill_declared(
            table, source_df.join(rejected.select(key), key, "anti")
        )
        outcomes = loaded.selectExpr(f"'{LOADED}' AS outcome", f"{key} AS key").union(
            rejected.select("outcome", key)
        )
        return outcomes.selectExpr(f"'{table}' AS table_name", "*")

    with LoadJournal(database.spark, database.location).loading("declared"):
        outcomes_by_table = run_in_parallel(
            database.spark, load_table, [dimension.table for dimension in DIMENSIONS]
        )
        outcomes_by_table[FACT] = load_table(FACT)
    return (
        union_all(outcomes_by_table.values())
        .groupBy("table_name", "outcome")
        .agg(
            expr("count(*) AS n_rows"),
            expr("min(key) AS min_key"),
            expr("max(key) AS max_key"),
        )
    )


def _row_violation_expr(table: str) -> str:
    """Build a SQL expression for the first row-level constraint violated (not_null or type), or null if none."""
    has_null = " OR ".join(f"{column} IS NULL" for column in mandatory_columns(table))
    return f"CASE WHEN {has_null} THEN 'not_null' WHEN {' OR '.join(type_violations(table).values())} THEN 'type' END"


def _validate_members(members: DataFrame, table: str) -> DataFrame:
    """Validate dimension members, accepting the valid row with the lowest surrogate key per natural key."""
    key, outcome = PRIMARY_KEYS[table], f"'{LOADED}'"
    validated = members.selectExpr("*", f"{_row_violation_expr(table)} AS fault")
    if table in NATURAL_KEYS:
        min_keys = (
            validated.where("fault IS NULL")
            .groupBy(NATURAL_KEYS[table])
            .agg(expr(f"min({key}) AS owner"))
        )
        validated = lookup_join(validated, min_keys, [NATURAL_KEYS[table]], "left")
        outcome = f"IF({key} = owner, {outcome}, 'unique')"
    return validated.selectExpr(
        *DECLARED_COLUMNS[table], f"coalesce(fault, {outcome}) AS outcome"
    )


def _validate_facts(fact: DataFrame, database: Database) -> DataFrame:
    """Validate fact rows, checking foreign keys against the loaded dimensions rather than the source ones."""
    joined = fact
    for dimension in DIMENSIONS:
        loaded_keys = database.table(dimension.table).selectExpr(
            dimension.key, f"true AS in_{dimension.table}"
        )
        joined = lookup_join(
            joined, loaded_keys, [dimension.key], "left", keys_from=fact
        )
    all_keys_match = " AND ".join(f"in_{dimension.table}" for dimension in DIMENSIONS)
    return joined.selectExpr(
        *DECLARED_COLUMNS[FACT],
        f"coalesce({_row_violation_expr(FACT)}, IF({all_keys_match}, '{LOADED}', 'foreign_key')) AS outcome",
    )
