"""End-to-end pipeline tests on the sample corpus with injected duplicates, repeated passages and invalid texts."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support import list_data_files
from tillstar.sources.scratch import get_shared_folder, stage


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.001")


def test_each_stage_removes_injected_bad_data_and_preserves_valid_data(spark, data_dir):
    corpus = spark.read.parquet(f"{data_dir}/documents.parquet")
    rng = random.Random(1)
    words = " ".join(row.text for row in corpus.where("lang = 'en'").collect()).split()

    def generate_text(n_words: int) -> str:
        return " ".join(rng.choices(words, k=n_words))

    original = generate_text(300)
    passage = generate_text(60)
    question = max(
        pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist(), key=len
    )
    injected_texts = {
        1001: original,
        1002: original,
        1003: f"{original} {generate_text(5)}",
        1004: f"{generate_text(200)} {passage}",
        1005: f"{passage}|{generate_text(200)}",
        1006: f"{generate_text(100)} {question.replace(' ', '  ')} {generate_text(100)}",
        1007: "1234 5678 !!!",
        1008: generate_text(60_000),
        **dict(enumerate(EDGE_CASE_TEXTS, start=2000)),
    }
    injected_docs = documents(
        spark,
        [*injected_texts.values(), original, generate_text(50)],
        [*injected_texts, 1001, None],
    )
    docs = with_conflicting_columns(
        corpus.unionByName(
            injected_docs.withColumn("n_chars", length("text")),
            allowMissingColumns=True,
        )
    )

    texts_by_stage = {}
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        result = stage(stage_fn(spark, docs, data_dir))
        assert (
            result.dtypes == docs.dtypes
            and result.where("n_chars != length(text)").isEmpty()
        )
        assert_conflicting_columns_preserved(result)
        texts_by_stage[name], docs = (
            dict(result.select("doc_id", "text").collect()),
            result,
        )

    assert injected_texts.keys() - texts_by_stage["language_id"].keys() >= {
        1007,
        2000,
        2001,
        2002,
        2003,
        2004,
    }
    assert {
        row.doc_id for row in corpus.where("n_chars > 200").collect()
    } <= texts_by_stage["language_id"].keys()
    assert [
        doc_id
        for doc_id in range(1001, 1009)
        if doc_id in texts_by_stage["jaccard_join"]
    ] == [1001, 1004, 1005, 1006, 1008]
    assert texts_by_stage["substring_dedup"][1005] == injected_texts[1005].removeprefix(
        passage
    )
    assert (
        1006 in texts_by_stage["substring_dedup"]
        and 1006 not in texts_by_stage["decontamination"]
    )
    assert all(
        texts_by_stage["decontamination"][doc_id] == injected_texts[doc_id]
        for doc_id in (1001, 1004, 1008)
    )

    chunks = (
        corpus_pipeline.pack_into_sequences(spark, docs, data_dir)
        .orderBy("piece")
        .collect()
    )
    expected = reference_token_ids(
        corpus_pipeline.TOKENIZER_FILE,
        texts_by_stage["decontamination"].values(),
        corpus_pipeline.END_ID,
    )
    for doc_id, token_ids in zip(texts_by_stage["decontamination"], expected):
        assert (
            b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id)
            == np.array(token_ids, "<u4").tobytes()
        )


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_files(
    spark, data_dir, tmp_path
):
    for table in ("documents", "benchmark"):
        pq.write_table(
            pq.read_table(f"{data_dir}/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )
    stage(spark.range(1))
    files_before = list_data_files(get_shared_folder(spark))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert (
        len(
            {
                file.parent
                for file in list_data_files(get_shared_folder(spark)) - files_before
            }
        )
        == 1
    )
