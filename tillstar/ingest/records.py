"""Parse archived exports into CSV records, preserving quoted line breaks and quarantining malformed records.

Whether a line starts inside quotes depends on all preceding lines. Each line is therefore parsed from both
start states, quoted and unquoted, and the resulting state transitions are composed across the file in ranges.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstar.functions.text import decode_latin1, strip_carriage_return
from tillstar.operators.lookup import lookup_join
from tillstar.operators.ordering import add_running_sums, add_running_state
from tillstar.sources.scratch import scratch_scope, stage
from tillstar.sources.tables import replace_table, table_path

log = logging.getLogger(__name__)

VALID_RECORDS = "export_records"
QUARANTINED_RECORDS = "quarantined_records"
RECORD_REPORT = "record_report"

# Patterns for a quoted section at the start of a field: closed, or left open to the end of the text.
_CLOSED_QUOTE_PATTERN = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"'
_OPEN_QUOTE_PATTERN = r'(?s)(?<![^,])".*'


def quarantine_records(archive: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the valid and quarantined record tables and the per-file report, and return all records."""
    with scratch_scope(archive.sparkSession):
        records = split_records(archive)
        valid_records = replace_table(
            records.where("status = 'ok'"), out_dir, VALID_RECORDS
        )
        all_records = valid_records.union(
            replace_table(records.where("status != 'ok'"), out_dir, QUARANTINED_RECORDS)
        )
    counts = (
        all_records.unionByName(archive.select("file_id"), allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            expr("count(record_no) AS n_records"),
            expr("count_if(n_lines > 1) AS n_multi_line"),
            expr("count_if(status != 'ok') AS n_quarantined"),
        )
    )
    totals = (
        replace_table(counts, out_dir, RECORD_REPORT)
        .groupBy()
        .sum("n_multi_line", "n_quarantined")
        .fillna(0)
    )
    log.info(
        "%d records span lines, %d are quarantined; see %s",
        *totals.first(),
        table_path(out_dir, RECORD_REPORT),
    )
    return all_records


def split_records(archive: DataFrame) -> DataFrame:
    """Return file_id, record_no (1-based), record_text, n_lines, n_fields and status for each non-header record.

    A quote opens only at the start of a field. Records end at an unquoted line feed, with one trailing carriage
    return stripped; empty records are skipped. ``status`` is 'unclosed_quote', 'short' or 'long' (relative to the
    header's field count), or 'ok'.
    """
    lines = archive.selectExpr(
        "file_id", "line_id", f"{decode_latin1('content')} AS line"
    )
    transitions = lines.selectExpr(
        "file_id",
        "line_id",
        f"{strip_carriage_return('line')} = '' AS is_blank",
        f"{_has_unclosed_quote('line')} AS from_off",
        f"""{_has_unclosed_quote("concat(chr(34), line)")} AS from_on""",
    )
    quote_states = add_running_state(
        transitions, "line_id", ["file_id"], "starts_quoted"
    ).where("starts_quoted OR NOT is_blank")
    numbered_lines = add_running_sums(
        quote_states, ["line_id"], ["file_id"], n_started="int(NOT starts_quoted)"
    )
    records = stage(
        lines.join(
            numbered_lines.selectExpr("line_id", "n_started - 1 AS record_no"),
            "line_id",
        )
        .groupBy("file_id", "record_no")
        .agg(expr("sort_array(collect_list(struct(line_id, line))).line AS lines"))
        .selectExpr(
            "file_id",
            "record_no",
            r"array_join(lines, '\n') AS text",
            "bigint(size(lines)) AS n_lines",
        )
        .selectExpr(
            "file_id",
            "record_no",
            f"{strip_carriage_return('text')} AS record_text",
            "n_lines",
            f"size(split(regexp_replace({_mask_quoted_fields('text')}, r'{_OPEN_QUOTE_PATTERN}', ''), ',')) AS n_fields",
            f"{_has_unclosed_quote('text')} AS is_unclosed",
        )
    )
    headers = stage(
        records.where("record_no = 0").selectExpr("file_id", "n_fields AS n_expected")
    )
    return lookup_join(records.where("record_no > 0"), headers, ["file_id"]).selectExpr(
        "* EXCEPT (is_unclosed, n_expected)",
        "CASE WHEN is_unclosed THEN 'unclosed_quote' WHEN n_fields < n_expected THEN 'short'"
        " WHEN n_fields > n_expected THEN 'long' ELSE 'ok' END AS status",
    )


def _mask_quoted_fields(text: str) -> str:
    """Replace each closed quoted section in ``text`` with a placeholder letter."""
    return f"""IF(contains({text}, '"'), regexp_replace({text}, r'{_CLOSED_QUOTE_PATTERN}', 'q'), {text})"""


def _has_unclosed_quote(text: str) -> str:
    return f"""contains(concat(',', {_mask_quoted_fields(text)}), ',"')"""
