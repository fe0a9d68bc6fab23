import random
from hashlib import sha256

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    reference_repeat_spans,
    generate_random_text,
    with_conflicting_columns,
)
from tillstar.llm.queries import repeated_substrings
from tillstar.llm.substring_dedup import find_repeats, remove_repeats


def collect_spans(df) -> dict[int, list[tuple[int, int]]]:
    return {
        row.doc_id: [tuple(span) for span in row.spans]
        for row in df.select("doc_id", "spans").collect()
    }


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    expected = {}
    for doc_id, spans in reference_repeat_spans(sample_texts, 100).items():
        content = sample_texts[doc_id].encode()
        boundaries = [0, *(offset for span in spans for offset in span), len(content)]
        cleaned = b"".join(
            content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        expected[doc_id] = (
            len(content),
            len(content) - len(cleaned),
            len(spans),
            sha256(cleaned).hexdigest(),
        )
    assert {
        row[0]: row[1:] for row in repeated_substrings(spark, sample_dir).collect()
    } == expected


def test_edge_case_periodic_and_long_texts_match_brute_force(spark):
    rng = random.Random(1)
    long_text = generate_random_text(rng, 40_000)
    boundary_text = generate_random_text(rng, 40, "abcdef")
    texts = EDGE_CASE_TEXTS * 2 + [
        long_text,
        apply_random_edits(rng, long_text, 30),
        "z" * 101,
        "y" * 100,
        "qr" * 1_000_000,
    ]
    texts += [
        f"<{boundary_text[:100]}>",
        f"[{boundary_text[:100]}]",
        f"({boundary_text[:99]})",
        boundary_text[100:160],
        boundary_text[160:],
        boundary_text[100:],
    ]
    ids = rng.sample(range(-(10**12), 10**12), len(texts))
    assert collect_spans(
        find_repeats(documents(spark, texts, ids))
    ) == reference_repeat_spans(dict(zip(ids, texts)), 100)


@pytest.mark.usefixtures("as_if_large")
def test_frequent_passage_split_across_buckets_matches_brute_force(spark):
    rng = random.Random(2)
    passage = generate_random_text(rng, 30)
    line = generate_random_text(rng, 4)
    contexts = [generate_random_text(rng, 6) for _ in range(150)]
    texts = [
        " ".join(
            [rng.choice(contexts), rng.choice([passage, line]), rng.choice(contexts)]
        )
        for _ in range(400)
    ]
    result = find_repeats(documents(spark, texts), min_bytes=40, bucket_bytes=4096)
    assert collect_spans(result) == reference_repeat_spans(dict(enumerate(texts)), 40)


def test_duplicate_rows_count_as_one_document_and_null_ids_are_ignored(spark):
    text = generate_random_text(random.Random(3), 50, "abc")
    result = find_repeats(
        with_conflicting_columns(documents(spark, [text] * 5, [None, 1, 1, 2, 2]))
    )
    assert sorted((row.doc_id or 0, len(row.spans)) for row in result.collect()) == [
        (0, 0),
        (1, 0),
        (1, 0),
        (2, 1),
        (2, 1),
    ]
    assert_conflicting_columns_preserved(result, but=["spans"])


def test_span_removal_does_not_split_multibyte_characters(spark):
    # On each side, the two texts have different characters that share the UTF-8 byte adjacent to the passage.
    passage = generate_random_text(random.Random(4), 40, "abcdefgh")
    cleaned = remove_repeats(
        with_conflicting_columns(
            documents(spark, [f"é{passage}é", f"©{passage}è", None])
        )
    )
    assert [row.text for row in cleaned.orderBy("doc_id").collect()] == [
        f"é{passage}é",
        "©è",
        None,
    ]
    assert_conflicting_columns_preserved(cleaned)


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).count() == 0
