import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    reference_component_ids,
    with_conflicting_columns,
)
from tillstar.llm.embedding_dedup import (
    CellConfig,
    drop_similar_embeddings,
    find_similar_embeddings,
    spherical_kmeans,
)

SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float64())),
        ("label", pa.int32()),
    ]
)


def embeddings(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def result(df) -> dict[int, tuple]:
    return {row.vec_id: tuple(row[1:]) for row in df.collect()}


@pytest.mark.usefixtures("as_if_large")
def test_finds_each_similar_pair_once_across_cells_and_blocks(spark):
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(900, 4))
    dense_cluster = random_vectors[0] + rng.normal(size=(300, 4)) * 0.08
    vectors = np.vstack(
        [
            random_vectors,
            dense_cluster,
            np.repeat(random_vectors[:3], 40, axis=0),
            3 * random_vectors[:20],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = rng.integers(0, 2, len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    components = reference_component_ids(
        ids, [(ids[i], ids[j]) for i, j in np.argwhere(adjacency)]
    )

    df = embeddings(spark, zip(ids, vectors.tolist(), labels.tolist()))
    expected = {
        vec_id: (degree, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    }
    assert (
        result(
            find_similar_embeddings(
                df, 0.98, CellConfig(sample_size=200, block_rows=32)
            )
        )
        == expected
    )


def test_invalid_vectors_have_no_matches_and_duplicate_rows_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)
    ]
    unmatched_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    matched_rows = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    df = with_conflicting_columns(
        embeddings(spark, [*unmatched_rows, *matched_rows, (None, [1.0, 2.0], 1)])
    )
    expected = {row[0]: (0, row[0], True) for row in unmatched_rows} | {
        30: (2, 30, True),
        31: (2, 30, False),
        32: (2, 30, False),
    }
    assert result(find_similar_embeddings(df)) == expected


def test_dedup_keeps_smallest_id_and_preserves_columns(spark):
    deduplicated = drop_similar_embeddings(
        with_conflicting_columns(
            embeddings(spark, [(2, [1.0], 1), (1, [1.0], 1), (3, [-1.0], 1)])
        )
    )
    assert sorted(row.vec_id for row in deduplicated.collect()) == [1, 3]
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_embeddings(embeddings(spark, [])).count() == 0


def test_kmeans_returns_unit_centroids_and_improves_cosine_similarity():
    points = np.random.default_rng(2).normal(size=(600, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    initial_centroids = spherical_kmeans(points, 8, 0)
    fitted_centroids = spherical_kmeans(points, 8, 10)
    assert np.allclose(np.linalg.norm(fitted_centroids, axis=1), 1)
    assert (points @ fitted_centroids.T).max(axis=1).mean() > (
        points @ initial_centroids.T
    ).max(axis=1).mean()
