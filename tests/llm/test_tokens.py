"""Tests for tokenization, the token store and packing, compared with full-text output of the tokenizers library."""

import json
import os
import random
from collections import defaultdict
from itertools import accumulate
from math import ceil
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    reference_token_ids,
    generate_random_text,
    with_conflicting_columns,
)
from tillstar.llm.packing import assemble_sequences, pack_documents, pack_pieces
from tillstar.llm.queries import packed_sequences, token_store
from tillstar.llm.ragged import Ragged
from tillstar.llm.token_store import read_tokens, write_tokens
from tillstar.llm.tokenizing import Vocabulary

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def generate_edge_case_texts() -> list[str | None]:
    fragments = [
        *" " * 6,
        *"\n\n\t\r\x0b\x1c\x85\xa0  　",
        *".,.,'!-&<",
        *"abZ7éΣİ語😀́",
        "'s",
        "'re",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    return EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(4000)
    ]


def encode_texts(vocabulary: Vocabulary, texts: list) -> list[list[int]]:
    return [
        ids.tolist()
        for ids in vocabulary.encode(
            Ragged.of_binary(pa.array(texts, pa.string()).cast(pa.binary()))
        )
    ]


@pytest.mark.parametrize("file", [WORD_BPE, BYTE_BPE])
def test_per_word_tokenization_matches_full_text_tokenization(spark, file):
    code_point_texts = [f"{chr(code)} {chr(code)}a{chr(code)}" for code in range(0x180)]
    for texts in (
        code_point_texts,
        generate_edge_case_texts(),
        generate_edge_case_texts(),
        [],
    ):
        assert encode_texts(
            Vocabulary.load(spark, file, 1), texts
        ) == reference_token_ids(file, texts, 1)


def test_falls_back_to_full_text_when_tokens_can_span_words(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], BYTE_BPE).read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"].update(use_regex=False, add_prefix_space=True)
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    vocabulary = Vocabulary.load(spark, "other.json", 1, folder=str(tmp_path))
    assert encode_texts(vocabulary, generate_edge_case_texts()) == reference_token_ids(
        str(tmp_path / "other.json"), generate_edge_case_texts(), 1
    )


def test_token_store_round_trips_corpus_and_dictionary_improves_compression(
    spark, sample_dir, sample_texts, tmp_path
):
    ids = reference_token_ids(WORD_BPE, sample_texts.values(), 1)
    expected = [
        (doc_id, start, len(doc_tokens), crc32(packed(doc_tokens)))
        for doc_id, start, doc_tokens in zip(
            sample_texts, accumulate(map(len, ids), initial=0), ids
        )
    ]
    assert (
        sorted(map(tuple, token_store(spark, sample_dir, str(tmp_path)).collect()))
        == expected
    )

    stored_bytes = sum(file.stat().st_size for file in tmp_path.glob("*.ids"))
    assert stored_bytes < 0.9 * sum(
        len(zstandard.compress(np.array(doc_tokens, "<u2").tobytes()))
        for doc_tokens in ids
    )
    [row] = read_tokens(spark, str(tmp_path), where="doc_id = 500").collect()
    assert (row.start, row.ids) == (expected[500][1], packed(ids[500]))


def test_token_store_round_trips_edge_cases_with_ids_over_16_bits(spark, tmp_path):
    texts = [
        "no id",
        *EDGE_CASE_TEXTS,
        generate_random_text(random.Random(2), 60_000),
        "twice",
        "twice",
    ]
    docs = documents(spark, texts, [None, *range(len(texts) - 3), 99, 99])
    write_tokens(
        with_conflicting_columns(docs).repartition(3),
        str(tmp_path),
        Vocabulary.load(spark, WORD_BPE, 70_000),
    )
    (tmp_path / "part-000000-abandoned.ids").write_bytes(
        b"made up: what a lost attempt left behind"
    )
    rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.ids for row in rows] == list(
        map(packed, reference_token_ids(WORD_BPE, texts, 70_000))
    )
    assert [row.start for row in rows[1:]] == list(
        accumulate(row.n_tokens for row in rows[:-1])
    )


def test_token_store_rejects_overwrite_and_mismatched_dictionary(spark, tmp_path):
    docs = documents(spark, [])
    vocabulary = Vocabulary.load(spark, WORD_BPE, 1)
    write_tokens(docs, str(tmp_path), vocabulary)
    assert read_tokens(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_tokens(docs, str(tmp_path), vocabulary)
    (tmp_path / "dictionary.bin").write_bytes(b"corrupted for this test")
    with pytest.raises(ValueError, match="dictionary"):
        read_tokens(spark, str(tmp_path))


def assert_contiguous_packing(rows: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert [
            piece.offset for piece in pieces
        ] == offsets and total_length <= capacity
    return len(sequences)


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, sample_dir, sample_texts
):
    expected = []
    for doc_id, ids in zip(
        sample_texts, reference_token_ids(BYTE_BPE, sample_texts.values(), 2)
    ):
        boundaries = [0, *reversed(range(len(ids), 0, -1024))]
        expected += [
            (doc_id, n, a, b - a, crc32(packed(ids[a:b])))
            for n, (a, b) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    rows = packed_sequences(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == expected
    assert assert_contiguous_packing(rows, 1024) <= 1.01 * ceil(
        sum(row.length for row in rows) / 1024
    )


def test_packing_edge_cases_across_pools_preserves_token_ids(spark):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_random_text(random.Random(3), 20_000)]
        + ["the same row again"] * 50
    )
    docs = with_conflicting_columns(
        documents(spark, texts, [None, *range(len(EDGE_CASE_TEXTS)), *[99] * 50])
    )
    pieces_df = pack_documents(
        docs, Vocabulary.load(spark, BYTE_BPE, 2), capacity=16, pool_bytes=20_000
    )
    rows = pieces_df.collect()
    assert_contiguous_packing(rows, 16)
    sorted_rows = sorted(
        rows, key=lambda row: (row.doc_id is not None, row.doc_id, row.piece)
    )
    assert b"".join(row.ids for row in sorted_rows) == b"".join(
        map(packed, reference_token_ids(BYTE_BPE, texts, 2))
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_pack_pieces_accepts_any_dataframe_with_length_column(spark):
    pieces_df = with_conflicting_columns(spark.range(1, 9).toDF("k"))
    packed_df = pack_pieces(
        pieces_df.withColumn("length", pieces_df.k), ["k"], capacity=9, n_pools=1
    )
    assert assert_contiguous_packing(packed_df.collect(), 9) == 4
    assert_conflicting_columns_preserved(packed_df, but=["length", "offset"])


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            documents(spark, []), Vocabulary.load(spark, BYTE_BPE, 2)
        ).count()
        == 0
    )
