"""Deduplicate embeddings using spherical k-means cells and blockwise cosine similarity (Abbas et al., 2023).

Comparing only vectors with the same home cell would miss pairs that cross a cell boundary, so each vector is
also replicated to every cell whose boundary is within half the match distance. The distances from two matching
vectors to the boundary between their cells sum to at most the match distance, so at least one of them is always
replicated to the other's cell.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillstar.llm.groups import (
    TILE_KEYS,
    replicate_into_tiles,
    find_exact_duplicates,
    select_representatives,
    with_component_ids,
)
from tillstar.llm.ragged import Ragged, concat_ranges
from tillstar.llm.tasks import Batches, Columns, map_batches, map_groups
from tillstar.operators.lookup import lookup_join
from tillstar.sources.scratch import stage, stage_result

_CELL_KEYS = ["label_hash", "dimension", "cell"]


@dataclass(frozen=True)
class CellConfig:
    """Partitioning settings for the similarity search. Only ``reach`` affects the result.

    k-means is fitted on at most ``sample_size`` vectors, with sqrt(n_vectors) / 2 cells, capped at
    ``max_cells``. A task compares two blocks of ``block_rows`` at a time. A ``reach`` of 1 finds every match;
    smaller values probe fewer neighbouring cells and may miss some.
    """

    sample_size: int = 32_768
    max_cells: int = 4096
    iterations: int = 10
    block_rows: int = 512
    reach: float = 1.0


def find_similar_embeddings(
    embeddings: DataFrame, threshold: float = 0.98, config: CellConfig = CellConfig()
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each input vector (vec_id, embedding, label).

    Two vectors are linked if they have the same non-null label, the same dimension, and a double-precision
    cosine similarity of at least ``threshold``. Vectors that are null, empty, zero or contain a null or
    non-finite value have no links. ``component_id`` is the smallest id in the connected component, and that
    vector is marked ``kept``. Rows that share an id count as one vector, and rows with a null id are dropped.
    Other columns are ignored, and empty input returns no rows.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    digest = struct(
        *[
            xxhash64(lit(seed), "label", "embedding").alias(f"h{seed}")
            for seed in (1, 2)
        ]
    )
    vectors = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        when(is_valid, digest).alias("digest"),
        xxhash64("label").alias("label_hash"),
        size("embedding").alias("dimension"),
        "embedding",
    )

    def build_result() -> DataFrame:
        duplicate_map = find_exact_duplicates(vectors)
        members = assign_cells(
            stage(select_representatives(vectors, duplicate_map)), threshold, config
        )
        members = members.withColumn("cell", explode("visited"))
        tiles = replicate_into_tiles(
            members, _CELL_KEYS, col("cell") == col("home"), lit(1 / config.block_rows)
        )
        tile_results = stage(
            map_groups(
                tiles,
                _CELL_KEYS + TILE_KEYS,
                partial(_compare_tile_vectors, threshold),
                "id long, root long, n_links long",
            )
        )
        degrees = tile_results.groupBy(col("id").alias("representative")).agg(
            F.sum("n_links").alias("n_links")
        )
        labelled = with_component_ids(duplicate_map, tile_results.select("id", "root"))
        return lookup_join(
            labelled,
            stage(degrees),
            ["representative"],
            "left",
            keys_from=duplicate_map,
        ).select(
            col("id").alias("vec_id"),
            (zeroifnull("n_links") + col("n_copies") - 1).alias("n_links"),
            "component_id",
            (col("id") == col("component_id")).alias("kept"),
        )

    return stage_result(embeddings.sparkSession, build_result)


def drop_similar_embeddings(
    embeddings: DataFrame, threshold: float = 0.98, config: CellConfig = CellConfig()
) -> DataFrame:
    """Drop the rows that ``find_similar_embeddings`` marks as duplicates, preserving all columns."""
    duplicate_ids = (
        find_similar_embeddings(embeddings, threshold, config)
        .where("NOT kept")
        .select("vec_id")
    )
    return embeddings.join(duplicate_ids, "vec_id", "anti")


def assign_cells(vectors: DataFrame, threshold: float, config: CellConfig) -> DataFrame:
    """Add each vector's nearest cell (``home``) and the cells to probe (``visited``), including the home cell."""
    n_vectors = vectors.count()
    sampled_vectors = vectors.where(
        pmod(xxhash64("id"), lit(ceil(max(n_vectors, 1) / config.sample_size))) == 0
    )
    sample = (
        sampled_vectors.orderBy("id")
        .limit(config.sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    sample = Ragged.of_lists(sample.combine_chunks())
    n_cells = min(ceil(sqrt(n_vectors) / 2), config.max_cells)
    centroids = spherical_kmeans(
        normalize_vectors(sample, sample.lengths.max(initial=1)),
        n_cells,
        config.iterations,
    )
    margin = config.reach * sqrt(max(2 - 2 * threshold, 0)) / 2
    assign = partial(
        _assign_batches_to_cells,
        vectors.sparkSession.sparkContext.broadcast(centroids),
        margin,
        config.block_rows,
    )
    schema = StructType(
        [*vectors.schema, *StructType.fromDDL("home int, visited array<int>")]
    )
    return stage(map_batches(vectors, assign, schema))


def spherical_kmeans(points: np.ndarray, n_cells: int, iterations: int) -> np.ndarray:
    """Cluster unit vectors by cosine similarity and return the unit-norm centroids (always at least one)."""
    if not len(points):
        return np.eye(1, points.shape[1])
    centroids = points[np.random.default_rng(0).permutation(len(points))[:n_cells]]
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        for block in np.array_split(points, ceil(len(points) / 1024)):
            np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def normalize_vectors(vectors: Ragged, dimension: int) -> np.ndarray:
    """L2-normalize non-zero vectors, then truncate or zero-pad them to ``dimension`` elements."""
    matrix = np.zeros((len(vectors), max(dimension, vectors.lengths.max(initial=0))))
    matrix[
        vectors.owners(), concat_ranges(np.zeros(len(vectors), int), vectors.lengths)
    ] = vectors.values
    # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dimension]


def _assign_batches_to_cells(
    shared_centroids: Broadcast, margin: float, block_rows: int, batches: Batches
) -> Iterator[Columns]:
    centroids = shared_centroids.value
    for rows in (
        batch.slice(start, block_rows)
        for batch in batches
        for start in range(0, len(batch), block_rows)
    ):
        similarities = (
            normalize_vectors(Ragged.of_lists(rows["embedding"]), centroids.shape[1])
            @ centroids.T
        )
        home_cells = similarities.argmax(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * centroids[home_cells] @ centroids.T, 0)
        )
        vector_idx, cell_idx = np.nonzero(
            similarities.max(axis=1, keepdims=True) - similarities
            <= margin * centroid_distances + 1e-7
        )
        probed_cells = Ragged.of_owners(cell_idx, vector_idx, len(rows)).to_lists()
        yield {
            **dict(zip(rows.column_names, rows.columns)),
            "home": home_cells,
            "visited": probed_cells,
        }


def _compare_tile_vectors(threshold: float, tile: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the link count and tile-local component root of each vector that has links in this tile."""
    cell, dimension, row_block, column_block = (
        tile[name][0].as_py() for name in ("cell", "dimension", *TILE_KEYS)
    )
    ids, home_cells, block, n_copies = (
        tile[name].to_numpy() for name in ("id", "home", "block", "n_copies")
    )
    rows = np.flatnonzero((block == row_block) & (home_cells == cell))
    columns = np.flatnonzero(block == column_block)
    if not len(rows):
        return
    points = normalize_vectors(Ragged.of_lists(tile["embedding"]), dimension)
    row_idx, column_idx = np.nonzero(points[rows] @ points[columns].T >= threshold)
    if not len(row_idx):
        return
    src, dst = rows[row_idx], columns[column_idx]

    # Count each pair once: keep src < dst if they share a home cell and block, or the lower cell if found in both.
    probed_cells = Ragged.of_lists(tile["visited"])
    is_mutual = np.isin(
        src << 32 | home_cells[dst], probed_cells.owners() << 32 | probed_cells.values
    )
    is_canonical = np.where(
        home_cells[dst] == cell,
        (row_block != column_block) | (src < dst),
        ~is_mutual | (cell < home_cells[dst]),
    )
    src, dst = src[is_canonical], dst[is_canonical]

    n_links = np.bincount(src, n_copies[dst], len(ids)) + np.bincount(
        dst, n_copies[src], len(ids)
    )
    linked_idx = np.flatnonzero(n_links)
    yield {
        "id": ids[linked_idx],
        "root": ids[_find_component_roots(len(ids), src, dst)[linked_idx]],
        "n_links": n_links[linked_idx].astype(np.int64),
    }


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, using union-find with path compression."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
