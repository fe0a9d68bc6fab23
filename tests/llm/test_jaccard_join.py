import random

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    reference_similar_pairs,
    reference_shingles,
    generate_random_text,
    reference_component_ids,
    with_conflicting_columns,
)
from tillstar.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tillstar.llm.queries import near_duplicates


def reference_groups(
    texts: dict, width: int, threshold_pct: int
) -> dict[int, tuple[int, int]]:
    components = reference_component_ids(
        texts, reference_similar_pairs(texts, width, threshold_pct)
    )
    return {
        doc_id: (len(reference_shingles(text, width)), components[doc_id])
        for doc_id, text in texts.items()
    }


def collect_groups(df) -> dict[int, tuple[int, int]]:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in rows}


@pytest.fixture(scope="module")
def tangled() -> dict[int, str | None]:
    """Build a corpus of chained edits, a near-threshold cluster, boilerplate, a pair at the threshold and edge cases."""
    rng = random.Random(1)
    texts = [generate_random_text(rng, 120)]
    cluster_base = generate_random_text(rng, 80)
    boilerplate = generate_random_text(rng, 100)
    long_text = generate_random_text(rng, 30_000)
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 4)) for _ in range(90)
    ]
    texts += [
        f"{boilerplate} {generate_random_text(rng, rng.randint(5, 30))}"
        for _ in range(30)
    ]
    texts += [
        "a b c d e f g h i j",
        "A  B c d e f g h i j k\nl",
        "b c d e f g h i j k l m n",
        "ONE\ttwo",
        "one",
    ]
    texts += [long_text, apply_random_edits(rng, long_text, 200)] + EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


def test_sample_corpus_matches_brute_force(spark, samples):
    table = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pydict()
    expected = reference_groups(dict(zip(table["doc_id"], table["text"])), 3, 90)
    assert collect_groups(near_duplicates(spark, str(samples / "sf0.001"))) == expected
    assert any(doc_id != component for doc_id, (_, component) in expected.items())


@pytest.mark.usefixtures("as_if_large")
def test_groups_are_exact_when_candidates_exceed_block_size(spark, tangled):
    docs = documents(spark, list(tangled.values()), list(tangled))
    assert collect_groups(
        find_near_duplicate_groups(docs, Similarity(3, 80, block_documents=8))
    ) == reference_groups(tangled, 3, 80)


def test_finds_all_similar_pairs_between_distinct_texts(spark, tangled):
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(tangled.items(), reverse=True)
    }
    expected = reference_similar_pairs(
        {doc_id: text for text, doc_id in min_id_by_text.items()}, 3, 80
    )
    expected |= {
        (min_id_by_text[text], doc_id)
        for doc_id, text in tangled.items()
        if min_id_by_text[text] != doc_id and (text or "").split()
    }
    pairs = find_similar_pairs(
        documents(spark, list(tangled.values()), list(tangled)),
        Similarity(3, 80, block_documents=8),
    ).collect()
    assert sorted(pair[:2] for pair in pairs) == sorted(expected)
    assert min(pair.jaccard for pair in pairs) == 0.8


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(2)
    text = generate_random_text(rng, 200)
    unrelated_text = generate_random_text(rng, 200)
    docs = documents(
        spark,
        [
            text,
            text,
            apply_random_edits(rng, text, 1),
            unrelated_text,
            None,
            None,
            text,
        ],
        [3, 3, 5, 7, 8, 9, None],
    )
    deduplicated = drop_near_duplicates(with_conflicting_columns(docs))
    assert sorted(row.doc_id or 0 for row in deduplicated.collect()) == [0, 3, 7, 8, 9]
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
