import random
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    reference_benchmark_overlap,
    generate_random_text,
    with_conflicting_columns,
)
from tillstar.llm.decontamination import find_contamination, remove_contamination
from tillstar.llm.queries import benchmark_overlap


def benchmark(spark, items: list[tuple]):
    return documents(
        spark, [text for _, text in items], [item_id for item_id, _ in items]
    ).toDF("item_id", "text")


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in zip(
            sample_texts, reference_benchmark_overlap(sample_texts.values(), items, 10)
        )
    ]
    assert (
        sorted(map(tuple, benchmark_overlap(spark, sample_dir).collect())) == expected
    )
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 300, "block_bytes": 250}], ids=["whole", "in blocks"]
)
def test_dense_overlaps_and_edge_cases_match_brute_force(spark, sizes):
    rng = random.Random(1)

    def generate_small_vocab_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "c", "É", "é", "7"])
            + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [(i % 25, generate_small_vocab_text(rng.randint(2, 9))) for i in range(30)]
    items += [
        (40, None),
        (41, "?!"),
        (None, "one two"),
        (42, "ab ab"),
        (42, "ab ab"),
        (43, "ab AB"),
        (44, "absent a"),
        (45, "x ünïcödé"),
    ]
    texts = (
        EDGE_CASE_TEXTS * 2
        + [generate_small_vocab_text(rng.randint(0, 40)) for _ in range(100)]
        + [generate_random_text(rng, 50_000) + " one two"]
    )
    result = find_contamination(
        documents(spark, texts), benchmark(spark, items), window=4, **sizes
    ).orderBy("doc_id")
    assert [
        (row.n_words, row.n_hit, row.item_ids) for row in result.collect()
    ] == reference_benchmark_overlap(texts, items, 4)


def test_contaminated_spans_are_merged_and_removed(spark):
    items = benchmark(spark, [(1, "red fox"), (2, "fox runs"), (3, "far")])
    docs = with_conflicting_columns(
        documents(spark, ["É: Red-fox RUNS, far! A red fox.", None] * 2, [1, None] * 2)
    )
    cleaned = remove_contamination(docs, items).orderBy("doc_id")
    assert [row.text for row in cleaned.collect()] == [
        None,
        None,
        "É: ! A .",
        "É: ! A .",
    ]
    assert_conflicting_columns_preserved(cleaned)
    assert_conflicting_columns_preserved(find_contamination(docs, items), but=["spans"])


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
    [row] = find_contamination(
        documents(spark, ["a b"]), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.spans) == (2, 0, [], [])
