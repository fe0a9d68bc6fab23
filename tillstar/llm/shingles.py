"""Build word shingle sets and count the shingles that are unique to each document."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tillstar.llm.ragged import Ragged, run_start_mask, concat_ranges, run_end_mask
from tillstar.llm.tasks import Columns, map_groups, map_shards
from tillstar.llm.words import WHITE_SPACE, tokenize
from tillstar.session import get_shuffle_partitions

# Odd multiplier for Fibonacci hashing: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Bytes of text whose shingles one task counts. A word takes at least two bytes, so this bounds task memory.
_BUCKET_BYTES = 16 << 20


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return each text's sorted, distinct 64-bit ``width``-word shingle hashes. Shorter texts use all their words."""
    words = tokenize(texts, WHITE_SPACE)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that shingles do not cross text boundaries.
    n_words = words.codes.lengths
    text_starts = words.codes.offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.codes.values) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(text_starts, n_words)] = word_hashes[words.codes.values]
    shingles = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        shingles += padded[shift : shift + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)

    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    multisets = Ragged.of_lengths(
        shingles[concat_ranges(text_starts, counts)].view(np.int64), counts
    )
    for multiset in multisets:
        multiset.sort()
    distinct_indices = np.flatnonzero(
        run_start_mask(multisets.values, multisets.owners())
    )
    return Ragged(
        multisets.values[distinct_indices],
        np.searchsorted(distinct_indices, multisets.offsets),
    )


def with_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Map rows (id, binary text) to (id, shingles)."""

    def compute_shingles(
        rows: pa.RecordBatch, shard_texts: Ragged
    ) -> Iterator[Columns]:
        yield {
            "id": rows["id"],
            "shingles": shingle_sets(shard_texts, width).to_lists(),
        }

    return map_shards(
        texts.select("id", "text"), compute_shingles, "id long, shingles array<long>"
    )


def count_shingles(texts: DataFrame, width: int, total_bytes: int) -> DataFrame:
    """Map rows (id, binary text) to (id, n_shingles, n_own); ``n_own`` counts shingles known to be unique to the row.

    This is the only step that shuffles data for every shingle in the corpus, so the payload is kept small. A shard
    sends each bucket one packed row, with 32 bits per shingle and 16 for its document index, and deduplicates
    shingles across its documents first. The bucket reports back only those that also occur in another shard.
    Hash collisions can make ``n_own`` an undercount, never an overcount. Ids must be distinct.
    """
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    n_buckets = n_partitions * max(ceil(total_bytes / _BUCKET_BYTES / n_partitions), 1)
    # Sort the rows so that shards are deterministic across task retries.
    sorted_texts = texts.select("id", "text").sortWithinPartitions("id")
    shard_schema = "shard long, roster binary"
    shuffle_schema = (
        f"bucket int, {shard_schema}, once binary, holders binary, often binary"
    )
    bucketed = map_shards(
        sorted_texts, partial(_partition_shingles, width, n_buckets), shuffle_schema
    )
    shared_shingles = map_groups(
        bucketed, ["bucket"], _find_shared_shingles, f"{shard_schema}, sharers binary"
    )
    return map_groups(
        shared_shingles,
        ["shard"],
        _aggregate_shingle_counts,
        "id long, n_shingles long, n_own long",
    )


def _partition_shingles(
    width: int, n_buckets: int, rows: pa.RecordBatch, texts: Ragged
) -> Iterator[Columns]:
    """Yield the shard's unique (``once``) and repeated (``often``) shingles by bucket, then per-document counts."""
    shingles = shingle_sets(texts, width)
    ids = rows["id"].to_numpy()
    order = np.argsort(shingles.values)
    is_run_start = run_start_mask(shingles.values[order])
    is_unique = is_run_start & run_end_mask(is_run_start)
    buckets = _hash_to_bucket(shingles.values, n_buckets)
    bucket_ids = np.flatnonzero(np.bincount(buckets))

    def pack_by_bucket(positions: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
        positions = positions[np.argsort(buckets[positions], kind="stable")]
        offsets = np.append(
            np.searchsorted(buckets[positions], bucket_ids), len(positions)
        )
        return [Ragged(values[positions], offsets).to_binary() for values in columns]

    # The shard id is a bijective hash of its first document id, so that shards spread evenly across tasks.
    shard = (ids[:1].view(np.uint64) * _HASH_MULTIPLIER).byteswap().view(np.int64)
    low_bits = shingles.values.astype(np.uint32)
    doc_indices = shingles.owners().astype(np.uint16)
    unique_positions = np.sort(order[is_unique])
    unique, source_docs = pack_by_bucket(unique_positions, low_bits, doc_indices)
    [repeated] = pack_by_bucket(order[is_run_start & ~is_unique], low_bits)
    yield {
        "bucket": bucket_ids,
        "shard": shard.repeat(len(bucket_ids)),
        "once": unique,
        "holders": source_docs,
        "often": repeated,
    }

    doc_stats = np.stack(
        [
            ids,
            shingles.lengths,
            np.bincount(doc_indices[unique_positions], minlength=len(ids)),
        ]
    )
    yield {"bucket": shard % n_buckets, "shard": shard, "roster": [doc_stats.tobytes()]}


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    high_bits = hashes.view(np.uint64) >> np.uint64(32)
    return (high_bits * np.uint64(n_buckets) >> np.uint64(32)).astype(
        np.min_scalar_type(n_buckets)
    )


def _find_shared_shingles(bucket: pa.RecordBatch) -> Iterator[Columns]:
    """Per shard, yield the document indices of ``once`` shingles also in another shard. Pass ``roster`` through."""
    unique, repeated, doc_indices = (
        Ragged.of_binary(bucket[name]) for name in ("once", "often", "holders")
    )
    # Pack each shingle's position into the low 32 bits of its key, since sort is much faster than argsort.
    keys = (
        np.concatenate([unique.values, repeated.values])
        .view(np.uint32)
        .astype(np.uint64)
    )
    keys <<= np.uint64(32)
    keys |= np.arange(len(keys), dtype=np.uint32)
    keys.sort()
    is_run_start = run_start_mask(keys >> np.uint64(32))
    shared_positions = np.sort(
        keys.astype(np.uint32)[~(is_run_start & run_end_mask(is_run_start))]
    )
    offsets = np.searchsorted(shared_positions, unique.offsets // 4)
    shared_doc_indices = Ragged(
        doc_indices.values.view(np.uint16)[shared_positions[: offsets[-1]]], offsets
    )
    yield {
        "shard": bucket["shard"],
        "roster": bucket["roster"],
        "sharers": shared_doc_indices.to_binary(),
    }


def _aggregate_shingle_counts(shard: pa.RecordBatch) -> Iterator[Columns]:
    ids, n_shingles, n_unique_in_shard = (
        Ragged.of_binary(shard["roster"]).values.view(np.int64).reshape(3, -1)
    )
    n_shared = np.bincount(
        Ragged.of_binary(shard["sharers"]).values.view(np.uint16), minlength=len(ids)
    )
    yield {
        "id": ids.copy(),
        "n_shingles": n_shingles.copy(),
        "n_own": n_unique_in_shard - n_shared,
    }
