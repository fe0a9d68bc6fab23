from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, when

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tillstar.llm.byte_cnn import TrainingSchedule
from tillstar.llm.language_id import identify_languages, train_language_model
from tillstar.llm.queries import document_languages


@pytest.fixture(scope="module")
def corpus(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet")


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(corpus)


def test_classifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    true_labels = {
        row.doc_id: row.lang for row in corpus.where(length("text") >= 100).collect()
    }
    held_out_ids = [
        doc_id
        for doc_id in range(corpus.count())
        if crc32(str(doc_id).encode()) % 5 == 0
    ]
    relabelled = corpus.withColumn(
        "lang", when(col("doc_id").isin(held_out_ids), "leaked").otherwise(col("lang"))
    )
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")

    rows = document_languages(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows if row.held_out) == held_out_ids
    assert all(row.lang_pred != "leaked" and 0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        >= 0.98
    )


def test_prediction_uses_full_text_of_long_document(spark, corpus, model):
    english, german = (
        " ".join(row.text for row in corpus.where(corpus.lang == lang).collect())
        for lang in ("en", "de")
    )
    [row] = identify_languages(
        documents(spark, [english[:100_000] + german[:150_000] * 2]), model
    ).collect()
    assert row.lang_pred == "de" and 0.6 < row.score < 0.85


def test_texts_without_letters_are_undetermined_and_duplicates_get_same_prediction(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = ☃"]
    result = identify_languages(
        with_conflicting_columns(documents(spark, texts * 2, [None] * 2 * len(texts))),
        model,
    )
    predictions = {(row.text, row.lang_pred, row.score) for row in result.collect()}
    assert len(predictions) == len(texts)
    for text, language, score in predictions:
        assert (
            language in model.languages
            if any(map(str.isalpha, text or ""))
            else (language, score) == ("und", 0)
        )
    assert_conflicting_columns_preserved(result, but=["score"])


def test_model_is_independent_of_partitioning(corpus):
    baseline_model, repartitioned_model = (
        train_language_model(docs, 20, schedule=TrainingSchedule(steps=5))
        for docs in (corpus, corpus.repartition(7))
    )
    assert all(
        np.array_equal(baseline_model.network.weights[name], weights)
        for name, weights in repartitioned_model.network.weights.items()
    )


def test_handles_unlabelled_and_empty_input(spark, model):
    unlabelled = documents(spark, ["some text"]).withColumn(
        "lang", lit(None).cast("string")
    )
    assert (
        identify_languages(unlabelled, train_language_model(unlabelled))
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).count() == 0
