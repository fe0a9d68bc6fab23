"""Exact substring deduplication (Lee et al., 2022) by merging per-shard Burrows-Wheeler transforms (BWTs).

A merged BWT of the whole corpus would not fit in one task, and nearly all of its rows would be substrings that
occur only once. The merge is therefore partitioned by content:

1. Fingerprint every window of ``min_bytes``. Windows with a unique fingerprint cannot be duplicates.
2. Key the remaining windows by an anchor, one location where their fingerprint occurs, and combine adjacent
   windows with the same anchor into a passage. All copies of a window are thus shuffled to the same bucket.
3. In each bucket, build the BWT of the distinct passages shard by shard, merge the BWTs, and find repeated
   intervals from the longest common prefix (LCP) array. Keep only the earliest occurrence in each interval.
4. Salt skewed anchors, such as boilerplate, across several buckets. Reprocess the windows that remain in each,
   fingerprinting the whole window, until no anchor needs to be split.

Fingerprints only determine where bytes are compared. A collision adds work but cannot change the result.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lag,
    least,
    lit,
    octet_length,
    pmod,
    shiftleft,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tillstar.llm.bwt_merge import END, Transform, merge
from tillstar.llm.columns import carried, utf8_bytes
from tillstar.llm.minimizers import fingerprint_runs
from tillstar.llm.ragged import Ragged
from tillstar.llm.spans import SPANS_TYPE, remove_text_spans
from tillstar.llm.tasks import Columns, map_groups, map_shards
from tillstar.operators.lookup import lookup_join
from tillstar.operators.rows import union_all
from tillstar.operators.sizing import repartition_if_small
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import stage, stage_result

_PASSAGE_KEYS = ["doc_id", "start"]
_RUNS_SCHEMA = "doc_id long, start int, runs array<struct<fingerprint: long, first: int, end: int, recurs: boolean>>"

# Consecutive windows of a document per anchor, so that long documents are also spread across buckets.
_ANCHOR_WINDOWS = 2048
_SHARDS_PER_BUCKET = 16


def find_repeats(
    docs: DataFrame, min_bytes: int = 100, bucket_bytes: int = 256 << 10
) -> DataFrame:
    """Add ``spans``: the maximal UTF-8 byte ranges covered by substrings of ``min_bytes`` that also occur earlier.

    Earlier means in a smaller ``doc_id``, or at a lower offset in the same text; occurrences may overlap but never
    cross documents. Null, empty and shorter texts have no spans. Rows that share an id are treated as one document
    and get the same spans; rows with a null id get no spans and are excluded from matching. An existing ``spans``
    column is replaced, and empty input returns no rows. A task merges about ``bucket_bytes`` of passages at a time.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), lit(0).alias("start"), utf8_bytes().alias("text")
    )
    spans = stage_result(
        docs.sparkSession,
        lambda: _merge_ranges_by_document(
            _find_repeated_ranges(texts, min_bytes, bucket_bytes)
        ),
    )
    joined = docs.select(carried(docs, None, ["spans"]), "doc_id").join(
        spans, "doc_id", "left"
    )
    return joined.select(
        "carried.*", coalesce("spans", array().cast(SPANS_TYPE)).alias("spans")
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``. Partially covered characters are preserved."""
    with_spans = find_repeats(
        docs.select(carried(docs, None, []).alias("doc"), "doc_id", "text"), min_bytes
    )
    deduplicated_text = remove_text_spans(col("doc.text").cast("binary"), col("spans"))
    return with_spans.select(
        col("doc").withField("text", deduplicated_text).alias("doc")
    ).select("doc.*")


def _find_repeated_ranges(
    passages: DataFrame, min_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Return the byte ranges (doc_id, start, end) to remove from passages (doc_id, start, text). They may overlap."""
    spark = passages.sparkSession
    # An anchor's distinct windows take at most a quarter of this, so splitting at this size guarantees progress.
    max_split_bytes = 4 * _ANCHOR_WINDOWS * min_bytes
    gram = max(1, min_bytes * 2 // 5)
    split_bytes = bucket_bytes // 4
    repeated_ranges = []
    while True:
        candidates = stage_result(
            spark, partial(_find_candidate_passages, passages, min_bytes, gram)
        )
        bucketed = _assign_buckets(candidates, split_bytes, bucket_bytes)
        schema = "doc_id long, start int, end int, text binary"
        result = stage(
            map_groups(
                bucketed,
                ["bucket"],
                partial(_merge_bucket, min_bytes),
                schema,
                _PASSAGE_KEYS,
            )
        )
        repeated_ranges.append(result.where("text IS NULL").drop("text"))
        passages = result.where("text IS NOT NULL").drop("end")
        if passages.isEmpty():
            return union_all(repeated_ranges)
        gram = min_bytes
        split_bytes = min(8 * split_bytes, max_split_bytes)


def _find_candidate_passages(
    passages: DataFrame, min_bytes: int, gram: int
) -> DataFrame:
    """Return the segments of ``passages`` whose windows may be duplicates, each with its ``anchor``."""
    runs = stage(
        map_shards(
            repartition_if_small(passages),
            partial(_fingerprint_shard, min_bytes, gram),
            _RUNS_SCHEMA,
        )
    )
    runs = runs.select(*_PASSAGE_KEYS, inline("runs"))
    # Put the document hash in the high bits so that all runs in a copied passage anchor to the same document.
    location = shiftleft(xxhash64("doc_id"), 24) + expr(
        f"(start + first) div {_ANCHOR_WINDOWS}"
    )
    occurrences = F.sum(col("recurs").cast("int") + 1)
    fingerprint_counts = runs.groupBy("fingerprint").agg(
        F.min(location).alias("anchor"), occurrences.alias("n")
    )
    repeated_runs = runs.join(
        stage(fingerprint_counts.where("n > 1").drop("n")).hint("shuffle_hash"),
        "fingerprint",
    )

    doc_window = Window.partitionBy("doc_id").orderBy("start", "first")
    previous_run_end = lag(struct("start", "anchor", col("end").alias("first"))).over(
        doc_window
    )
    segments = (
        repeated_runs.withColumn(
            "opens", ~struct("start", "anchor", "first").eqNullSafe(previous_run_end)
        )
        .withColumn(
            "stretch",
            count_if("opens").over(
                doc_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*_PASSAGE_KEYS, "stretch", "anchor")
        .agg(F.min("first").alias("first"), F.max("end").alias("end"))
        # Split long segments, since periodic text has a single anchor regardless of its length.
        .withColumn(
            "first", expr(f"explode(sequence(first, end - 1, {2 * _ANCHOR_WINDOWS}))")
        )
        .withColumn("end", least("end", col("first") + 2 * _ANCHOR_WINDOWS))
    )
    segment_text = substring(
        "text", col("first") + 1, col("end") - col("first") + (min_bytes - 1)
    )
    return passages.join(stage(segments).hint("shuffle_hash"), _PASSAGE_KEYS).select(
        "doc_id",
        (col("start") + col("first")).alias("start"),
        segment_text.alias("text"),
        "anchor",
    )


def _assign_buckets(
    candidates: DataFrame, split_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Add ``bucket``. Anchors over ``split_bytes`` are salted into parts of that size and flagged ``is_split``."""
    anchor_sizes = stage(
        candidates.groupBy("anchor").agg(F.sum(octet_length("text")).alias("n_bytes"))
    )
    total_bytes = anchor_sizes.agg(F.sum("n_bytes")).first()[0] or 0
    n_buckets = max(
        ceil(total_bytes / bucket_bytes),
        4 * get_shuffle_partitions(candidates.sparkSession),
    )
    skewed_anchors = stage(anchor_sizes.where(col("n_bytes") > split_bytes))
    salt = pmod(xxhash64(*_PASSAGE_KEYS), F.ceil(col("n_bytes") / split_bytes))
    return lookup_join(candidates, skewed_anchors, ["anchor"], "left").select(
        *_PASSAGE_KEYS,
        "text",
        col("n_bytes").isNotNull().alias("is_split"),
        pmod(xxhash64("anchor", salt), lit(n_buckets)).alias("bucket"),
    )


def _merge_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", col("start") > previous_max_end)
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _fingerprint_shard(
    min_bytes: int, gram: int, rows: pa.RecordBatch, texts: Ragged
) -> Iterator[Columns]:
    runs = fingerprint_runs(texts, min_bytes, gram)
    fields = [
        runs.fingerprint,
        runs.first.astype(np.int32),
        runs.end.astype(np.int32),
        runs.recurs,
    ]
    runs_by_text = Ragged.of_owners(
        pa.StructArray.from_arrays(fields, ["fingerprint", "first", "end", "recurs"]),
        runs.owner,
        len(texts),
    )
    yield {
        "doc_id": rows["doc_id"],
        "start": rows["start"],
        "runs": runs_by_text.to_lists(),
    }


def _deduplicate_passages(bucket: pa.RecordBatch) -> tuple[pa.RecordBatch, Columns]:
    """Return the earliest occurrence of each distinct passage, for merging, and the byte ranges of the duplicates."""
    codes = bucket["text"].dictionary_encode().indices.to_numpy()
    first_indices = np.unique(codes, return_index=True)[1]
    doc_ids = bucket["doc_id"].to_numpy()
    starts = bucket["start"].to_numpy()
    is_duplicate = (doc_ids != doc_ids[first_indices[codes]]) | (
        starts != starts[first_indices[codes]]
    )
    ends = starts + Ragged.of_binary(bucket["text"]).lengths
    return bucket.take(first_indices), {
        "doc_id": doc_ids[is_duplicate],
        "start": starts[is_duplicate],
        "end": ends[is_duplicate],
    }


def _merge_bucket(min_bytes: int, bucket: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the ranges to remove (without ``text``), then the unresolved windows of split anchors (with ``text``)."""
    bucket, duplicate_ranges = _deduplicate_passages(bucket)
    yield duplicate_ranges

    passages = Ragged.of_binary(bucket["text"])
    doc_ids = bucket["doc_id"].to_numpy()
    symbols = np.insert(
        passages.values.astype(np.uint16) + 1, passages.offsets[1:], END
    )
    strings = Ragged.of_lengths(symbols, passages.lengths + 1)
    bounds = np.unique(
        strings.offsets[
            np.linspace(0, len(strings), _SHARDS_PER_BUCKET + 1).astype(int)
        ]
    )
    merged, lcp = merge(
        [Transform.of_shard(symbols[a:b], a) for a, b in zip(bounds, bounds[1:])],
        min_bytes,
    )

    # Encode each symbol's corpus location as one integer that sorts by document and then by offset.
    shift = bucket["start"].to_numpy() - strings.offsets[:-1]
    doc_rank = np.unique(doc_ids, return_inverse=True)[1]
    locations = np.repeat((doc_rank << 32) + shift, strings.lengths) + np.arange(
        len(symbols)
    )
    is_interval_start = lcp < min_bytes
    suffix_locations = locations[merged.positions]
    interval_ids = np.cumsum(is_interval_start) - 1
    is_duplicate = (
        suffix_locations
        > np.minimum.reduceat(suffix_locations, np.flatnonzero(is_interval_start))[
            interval_ids
        ]
    )

    def get_covered_ranges(window_starts: np.ndarray) -> tuple[np.ndarray, Columns]:
        """Return the byte ranges covered by runs of windows, as bucket offsets and as document offsets."""
        mask = np.zeros(len(symbols) + 1, bool)
        mask[window_starts + 1] = True
        starts, ends = np.flatnonzero(mask[1:] != mask[:-1]).reshape(-1, 2).T
        row_indices = strings.row_of(starts)
        ends = ends + min_bytes - 1
        doc_ranges = {
            "doc_id": doc_ids[row_indices],
            "start": starts + shift[row_indices],
            "end": ends + shift[row_indices],
        }
        return np.column_stack([starts, ends]), doc_ranges

    yield get_covered_ranges(merged.positions[is_duplicate])[1]

    is_split = bucket["is_split"].to_numpy(zero_copy_only=False)
    if is_split.any():
        earliest = np.empty(interval_ids[-1] + 1, np.int64)
        earliest[interval_ids[~is_duplicate]] = merged.positions[~is_duplicate]
        unresolved_limit = np.repeat(
            np.where(is_split, strings.offsets[1:] - min_bytes, 0), strings.lengths
        )
        extents, unresolved = get_covered_ranges(
            earliest[earliest < unresolved_limit[earliest]]
        )
        yield {
            **unresolved,
            "text": [
                (symbols[a:b] - 1).astype(np.uint8).tobytes()
                for a, b in extents.tolist()
            ],
        }
