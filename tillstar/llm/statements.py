"""Reference SQL for some of the corpus queries, written for clarity rather than performance."""

from importlib.resources import files


def sql_statements() -> dict[str, str]:
    """Return DuckDB statements over a data directory's tables, keyed by the matching function name in ``queries``."""
    sql_dir = files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_dir.iterdir()
    }
