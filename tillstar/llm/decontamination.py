"""Detect benchmark contamination in training documents, using one FM-index per training shard.

Documents are never shuffled: each task indexes the words of a shard, runs a backward search for every
benchmark phrase, locates the matches, and merges them into the spans to remove.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from tillstar.llm.columns import carried, utf8_bytes
from tillstar.llm.fm_index import FMIndex
from tillstar.llm.ragged import Ragged, concat_ranges
from tillstar.llm.spans import (
    SPANS_TYPE,
    merge_spans,
    build_span_arrays,
    remove_text_spans,
)
from tillstar.llm.tasks import SHARD_BYTES, Columns, annotate
from tillstar.llm.words import ASCII_NON_ALPHANUMERIC, TokenizedTexts, tokenize
from tillstar.sources.scratch import stage

# In the indexed text, this symbol terminates each document, and word codes are offset by _FIRST_WORD.
_END_OF_DOCUMENT = 1
_FIRST_WORD = 2

_PHRASES_PER_SEARCH = 1 << 18


@dataclass(frozen=True)
class _Phrases:
    """A block of benchmark phrases. Phrase ``i`` is ``codes[starts[i]:ends[i]]``, from ``item_ids[items[i]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of_items(cls, items: pa.Table, window: int) -> "_Phrases":
        words = tokenize(
            Ragged.of_binary(items["text"].combine_chunks()), ASCII_NON_ALPHANUMERIC
        )
        phrase_lengths = np.minimum(words.codes.lengths, window)
        counts = np.where(
            phrase_lengths > 0, words.codes.lengths - phrase_lengths + 1, 0
        )
        starts = concat_ranges(words.codes.offsets[:-1], counts)
        item_idx = np.repeat(np.arange(len(counts)), counts)
        int32_arrays = (
            values.astype(np.int32)
            for values in (starts, starts + phrase_lengths[item_idx], item_idx)
        )
        return cls(
            words.vocabulary,
            words.codes.values,
            *int32_arrays,
            items["item_id"].combine_chunks(),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    keep: Sequence[str] | None = None,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add n_words, n_hit, the sorted matching ``item_ids``, and the byte ``spans`` of contaminated words.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A phrase is any
    ``window`` consecutive words of a benchmark item (item_id, text), or the entire item if it is shorter. A word
    is contaminated if it is part of a phrase match. Null and empty texts have no words. Items with a null id
    still match but are not listed; duplicate items are listed once. Each document row is processed independently,
    regardless of its id. The new columns replace existing ones with the same names; ``keep`` lists the other
    columns to return (all by default). Either DataFrame may be empty.

    The benchmark is broadcast in blocks of about ``block_bytes``, with one pass over the documents per block.
    """
    output_cols = ["n_words", "n_hit", "item_ids", "spans"]
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"n_words long, n_hit long, item_ids array<{id_type}>, spans {SPANS_TYPE}"
    annotated = docs.select(
        carried(docs, keep, output_cols).alias("kept"),
        "text",
        array().cast(f"array<{id_type}>").alias("earlier_ids"),
        array().cast(SPANS_TYPE).alias("spans"),
    )
    for phrases, is_last in _broadcast_phrase_blocks(benchmark, window, block_bytes):
        passthrough_cols = (
            ["kept", "earlier_ids"] if is_last else ["kept", "earlier_ids", "text"]
        )
        annotated = annotate(
            annotated,
            partial(_search_shard, phrases),
            schema,
            passthrough_cols,
            ["spans"],
            shard_bytes,
        )
        annotated = annotated.withColumn(
            "earlier_ids", array_union("earlier_ids", array_compact("item_ids"))
        )
        if not is_last:
            annotated = stage(annotated)
            phrases.destroy()
    return annotated.withColumn("item_ids", sort_array("earlier_ids")).select(
        "kept.*", *output_cols
    )


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the documents with every span detected by ``find_contamination`` removed from ``text``."""
    annotated = find_contamination(
        docs.select(carried(docs, None, []).alias("doc"), "text"),
        benchmark,
        window,
        ["doc"],
    )
    cleaned_text = remove_text_spans(col("doc.text").cast("binary"), col("spans"))
    return annotated.select(
        col("doc").withField("text", cleaned_text).alias("doc")
    ).select("doc.*")


def _broadcast_phrase_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[tuple[Broadcast, bool]]:
    """Yield (broadcast phrases, is_last) for each block of benchmark items."""
    items = benchmark.select("item_id", utf8_bytes().alias("text")).distinct()
    n_blocks = ceil(
        (benchmark.agg(F.sum(octet_length(utf8_bytes()) + 8)).first()[0] or 1)
        / block_bytes
    )
    for block in range(n_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        phrases = _Phrases.of_items(block_items.coalesce(1).toArrow(), window)
        yield benchmark.sparkSession.sparkContext.broadcast(
            phrases
        ), block == n_blocks - 1


def _search_shard(block: Broadcast, rows: pa.RecordBatch, texts: Ragged) -> Columns:
    """Search one shard and merge the matches with the ``spans`` from previous benchmark blocks."""
    phrases = block.value
    words = tokenize(texts, ASCII_NON_ALPHANUMERIC)
    symbols = np.insert(
        words.codes.values + _FIRST_WORD, words.codes.offsets[1:], _END_OF_DOCUMENT
    )
    indexed_docs = Ragged.of_lengths(symbols, words.codes.lengths + 1)
    index = FMIndex(symbols)
    matched_phrases, matches = _find_phrase_matches(index, phrases, words)

    # Identical phrases from different items share a row range, so deduplicate to locate each range only once.
    unique_matches, phrase_to_match = np.unique(matches, axis=0, return_inverse=True)
    low, high, phrase_lengths = unique_matches.T
    match_idx = np.repeat(np.arange(len(unique_matches)), high - low)
    starts = index.locate(concat_ranges(low, high - low))

    match_order = np.argsort(phrase_to_match, kind="stable")
    items_by_match = Ragged.of_owners(
        phrases.items[matched_phrases][match_order],
        phrase_to_match[match_order],
        len(unique_matches),
    )
    doc_idx, doc_match_idx = np.unique([indexed_docs.row_of(starts), match_idx], axis=1)
    items = items_by_match.take(doc_match_idx)
    doc_idx, item_idx = np.unique([doc_idx[items.owners()], items.values], axis=1)

    prev_starts, prev_ends = _as_word_spans(rows["spans"], texts, words)
    starts, ends = merge_spans(
        np.append(starts, prev_starts),
        np.append(starts + phrase_lengths[match_idx], prev_ends),
    )
    span_doc_idx = indexed_docs.row_of(starts)
    byte_starts = words.starts[starts - span_doc_idx]
    byte_ends = words.ends[ends - span_doc_idx - 1]
    return {
        "n_words": words.codes.lengths,
        "n_hit": np.bincount(span_doc_idx, ends - starts, len(texts)).astype(np.int64),
        "item_ids": Ragged.of_owners(
            phrases.item_ids.take(item_idx), doc_idx, len(texts)
        ).to_lists(),
        "spans": build_span_arrays(
            span_doc_idx,
            byte_starts - texts.offsets[span_doc_idx],
            byte_ends - texts.offsets[span_doc_idx],
            len(texts),
        ),
    }


def _find_phrase_matches(
    index: FMIndex, phrases: _Phrases, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching phrases and the (start row, end row, word count) of each."""
    codes = (
        pc.index_in(phrases.vocabulary, words.vocabulary)
        .fill_null(-_FIRST_WORD)
        .to_numpy()
    )
    symbols = codes[phrases.codes] + _FIRST_WORD
    oov_prefix_sum = np.append(0, np.cumsum(symbols == 0))
    candidates = np.flatnonzero(
        oov_prefix_sum[phrases.starts] == oov_prefix_sum[phrases.ends]
    )
    matched_phrases, matches = [], []
    for batch in np.array_split(candidates, len(candidates) // _PHRASES_PER_SEARCH + 1):
        starts = phrases.starts[batch]
        ends = phrases.ends[batch]
        low, high = index.search(symbols, starts, ends)
        matched_phrases.append(batch[low < high])
        matches.append(np.column_stack([low, high, ends - starts])[low < high])
    return np.concatenate(matched_phrases), np.concatenate(matches)


def _as_word_spans(
    spans: pa.Array, texts: Ragged, words: TokenizedTexts
) -> tuple[np.ndarray, ...]:
    """Convert byte spans to word positions in the indexed text, accounting for each document's terminator."""
    doc_idx = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy())
    boundaries = (
        spans.flatten().field(name).to_numpy() + texts.offsets[doc_idx]
        for name in ("start", "end")
    )
    return tuple(
        np.searchsorted(words.starts, boundary) + doc_idx for boundary in boundaries
    )
