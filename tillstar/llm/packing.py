"""Pack documents into training sequences by best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. The pieces are hash-partitioned into pools of bounded size. Spark
sorts each pool by descending length, and a task assigns each piece to the fullest sequence that can hold it.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillstar.llm.columns import carried, utf8_bytes
from tillstar.llm.ragged import Ragged, concat_ranges
from tillstar.llm.tasks import Batches, Columns, map_batches, map_shards
from tillstar.llm.tokenizing import Vocabulary
from tillstar.operators.sizing import repartition_if_small


class BestFitPacker:
    """Best-fit bin packer that indexes open bins by remaining capacity in a segment tree.

    Leaf ``r`` holds ``r`` while some bin has exactly ``r`` remaining, and an internal node holds the maximum of its
    children. Placing an item is therefore O(log capacity), regardless of the number of open bins.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_bins = 0
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins_with_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that can hold it, or in a new bin. Return the bin id and offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {self.capacity}"
            )
        if self._most_room[1] >= length:
            remaining = self._tightest(length)
            bin_id = self._bins_with_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining, bin_id = self.capacity, self.n_bins
            self.n_bins += 1
        if remaining > length:
            self._bins_with_room[remaining - length].append(bin_id)
            self._refresh(remaining - length)
        return bin_id, self.capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._first_leaf

    def _refresh(self, remaining: int) -> None:
        tree = self._most_room
        node = self._first_leaf + remaining
        value = remaining if self._bins_with_room[remaining] else 0
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    pool_bytes: int = 32 << 20,
) -> DataFrame:
    """Pack documents and return one row per piece: doc_id, piece, start, length, ids, sequence_id and offset.

    Each pool covers about ``pool_bytes`` of text. Packing per pool is nearly as efficient as packing globally,
    since each pool is a random sample of the piece lengths. See ``split_into_pieces`` for edge cases.
    """
    n_bytes = docs.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 1
    pieces = split_into_pieces(docs, vocabulary, capacity)
    return pack_pieces(
        pieces, ["doc_id", "piece", "ids"], capacity, n_pools=ceil(n_bytes / pool_bytes)
    )


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024
) -> DataFrame:
    """Tokenize each ``text`` in full and split it into pieces of ``capacity`` tokens; only the first can be shorter.

    Returns doc_id, piece (zero-based), start (token offset in the document), length, and ``ids`` as little-endian
    unsigned 32-bit integers. A null or empty text yields only the end token. Every row is treated as a document,
    even if its id is null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    return map_shards(
        repartition_if_small(docs).select(
            col("doc_id").cast("long"), utf8_bytes().alias("text")
        ),
        partial(_tokenize_and_split, vocabulary, capacity),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, key_columns: Sequence[str], capacity: int, n_pools: int
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    ``key_columns`` determine a piece's pool and break ties, so task retries are deterministic. The new columns
    replace any with the same names. Rows stream through the task, which keeps only one integer per open sequence.
    """
    partitioned = (
        pieces.repartitionById(
            n_pools, pmod(xxhash64(*key_columns), lit(n_pools)).cast("int")
        )
        .sortWithinPartitions(desc("length"), *key_columns)
        .select(carried(pieces, None, ["sequence_id", "offset"]), "length")
    )
    schema = (
        StructType([partitioned.schema["carried"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return map_batches(partitioned, partial(_pack_pool, capacity), schema).select(
        "carried.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, its concatenated ``ids``, and its pieces' doc_ids and lengths."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _tokenize_and_split(
    vocabulary: Vocabulary, capacity: int, rows: pa.RecordBatch, texts: Ragged
) -> Iterator[Columns]:
    token_ids = vocabulary.encode(texts)
    n_pieces = -(-token_ids.lengths // capacity)
    text_indices = np.repeat(np.arange(len(token_ids)), n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    end = token_ids.lengths[text_indices] - capacity * (
        n_pieces[text_indices] - 1 - piece_indices
    )
    start = np.maximum(end - capacity, 0)
    yield {
        "doc_id": rows["doc_id"].take(text_indices),
        "piece": piece_indices,
        "start": start,
        "length": end - start,
        "ids": Ragged.of_lengths(
            token_ids.values.astype("<u4", copy=False), end - start
        ).to_binary(),
    }


def _pack_pool(capacity: int, batches: Batches) -> Iterator[Columns]:
    packer = BestFitPacker(capacity)
    partition_id = TaskContext.get().partitionId()
    for batch in batches:
        placements = np.array(
            [packer.place(length) for length in batch["length"].to_pylist()]
        ).reshape(-1, 2)
        yield {
            "carried": batch["carried"],
            "sequence_id": (partition_id << 32) + placements[:, 0],
            "offset": placements[:, 1],
        }
