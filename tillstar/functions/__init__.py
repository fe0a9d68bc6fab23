"""Spark SQL expression builders for column-level transformations.

Each function takes SQL expressions (usually column names) and returns a SQL string that works in
``selectExpr``, ``F.expr`` and ``spark.sql``. All expressions are evaluated in the JVM. Strings are used
instead of ``Column`` objects so that building a twenty-column projection takes one JVM call
rather than several thousand.
"""
