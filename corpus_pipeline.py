"""Convert raw documents into packed training sequences in five stages, each reading the previous stage's output.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, regardless of their
names. See each stage for how it handles null and empty texts, duplicate rows and empty tables.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillstar.llm.columns import carried
from tillstar.llm.decontamination import find_contamination
from tillstar.llm.jaccard_join import Similarity, drop_near_duplicates
from tillstar.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from tillstar.llm.packing import pack_documents
from tillstar.llm.substring_dedup import remove_repeats
from tillstar.llm.tokenizing import Vocabulary
from tillstar.session import build_session
from tillstar.sources.scratch import stage_result
from tillstar.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.4
NEAR_DUPLICATE_SIMILARITY = Similarity(width=5, percent=80)
MIN_REPEAT_BYTES = 100
BENCHMARK_WINDOW = 10
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and filter out texts that match no known language.

    Drops null texts, texts with no letters, and texts whose top language score is below ``MIN_LANGUAGE_SCORE``.
    If no document is labelled there is no training data, so only null texts and texts with no letters are dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(_wrap_docs(docs), model, keep=["doc"])
    return _filter_and_unwrap_docs(
        predictions,
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group. Texts with no words are kept."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings after their first occurrence, then drop documents whose text is null or blank."""
    deduplicated = remove_repeats(docs, MIN_REPEAT_BYTES).where(
        col("text").rlike(r"\S")
    )
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop entire documents that overlap the benchmark, since an answer often appears near its question."""
    overlap = find_contamination(
        _wrap_docs(docs),
        read_table(spark, sf_dir, "benchmark"),
        BENCHMARK_WINDOW,
        keep=["doc"],
    )
    return _filter_and_unwrap_docs(overlap, col("n_hit") == 0)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row into chunks of token ids with sequence positions. Null or empty text yields only ``END_ID``."""
    return pack_documents(
        docs, Vocabulary.load(spark, TOKENIZER_FILE, END_ID), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared scratch folder."""

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage_fn = STAGES[n_stages - 1]
        # Materialize the input inside this stage's scope so it is cleaned up as soon as the output is written.
        return stage_result(
            spark, lambda: stage_fn(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a document corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents and benchmark"
    )
    parser.add_argument("out_dir", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.out_dir)


def _wrap_docs(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct alongside ``text`` so operator output cannot overwrite input columns."""
    return docs.select(carried(docs, None, []).alias("doc"), "text")


def _filter_and_unwrap_docs(wrapped_docs: DataFrame, condition: Column) -> DataFrame:
    return wrapped_docs.where(condition).select("doc.*")


if __name__ == "__main__":
    main()
