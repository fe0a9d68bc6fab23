"""Utilities for merging spans (half-open byte ranges) and removing them from text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    lit,
    octet_length,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tillstar.llm.ragged import Ragged, run_end_mask

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_span_start], max_ends[run_end_mask(is_span_start)]


def build_span_arrays(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.Array:
    """Build a ``SPANS_TYPE`` column from spans sorted by row index."""
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return Ragged.of_owners(spans, row_indices, n_rows).to_lists()


def remove_byte_spans(content: Column, spans: Column) -> Column:
    """Remove ``spans`` from binary ``content``. The spans must be sorted and disjoint."""
    part_starts = concat(array(lit(0)), spans["end"])
    part_ends = concat(spans["start"], array(octet_length(content)))
    parts = zip_with(
        part_starts,
        part_ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return when(size(spans) > 0, array_join(parts, "").cast("binary")).otherwise(
        content
    )


def remove_text_spans(content: Column, spans: Column) -> Column:
    """Remove ``spans`` from UTF-8 ``content`` and return a string. Partially covered characters are preserved."""

    def find_char_boundary(position: Column, step: int) -> Column:
        boundary = position + 3 * step
        for candidate in (position + 2 * step, position + step, position):
            is_continuation_byte = substring(content, candidate + 1, 1).between(
                lit(b"\x80"), lit(b"\xbf")
            )
            boundary = when(is_continuation_byte, boundary).otherwise(candidate)
        return boundary

    def align_span(span: Column) -> Column:
        return struct(
            find_char_boundary(span["start"], 1).alias("start"),
            find_char_boundary(span["end"], -1).alias("end"),
        )

    aligned_spans = F.filter(
        transform(spans, align_span), lambda span: span["start"] < span["end"]
    )
    return remove_byte_spans(content, aligned_spans).cast("string")
