"""Corpus operators configured with production settings, each run on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tillstar.llm.columns import utf8_bytes
from tillstar.llm.decontamination import find_contamination
from tillstar.llm.embedding_dedup import find_similar_embeddings
from tillstar.llm.jaccard_join import Similarity, find_near_duplicate_groups
from tillstar.llm.language_id import identify_languages, train_language_model
from tillstar.llm.licences import (
    build_training_paragraphs,
    scan_licences,
    train_licence_model,
)
from tillstar.llm.packing import pack_documents
from tillstar.llm.sharding import assign_shards
from tillstar.llm.spans import remove_byte_spans
from tillstar.llm.substring_dedup import find_repeats
from tillstar.llm.token_store import read_tokens, write_tokens
from tillstar.llm.tokenizing import Vocabulary
from tillstar.llm.warc import (
    assemble_captures,
    metadata_value,
    resolve_revisits,
    write_pages,
)
from tillstar.llm.warc_files import read_records
from tillstar.operators.sizing import repartition_if_small
from tillstar.sources.scratch import scratch_path, stage
from tillstar.sources.tables import read_table


def warc_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC transactions, read them back, and return one row per assembled capture."""
    warc_dir = out_dir or scratch_path(spark, "warc")
    write_pages(read_table(spark, data_dir, "pages"), warc_dir, min_revisit_bytes=100)
    records = read_records(spark, warc_dir).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "fields",
        "payload_bytes",
        "payload_digest",
    )
    return resolve_revisits(assemble_captures(records)).select(
        metadata_value("metadata", "page-id").try_cast("long").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        metadata_value("original_metadata", "page-id")
        .try_cast("long")
        .alias("refers_to"),
        size("requests").alias("n_requests"),
        size("metadata").alias("n_metadata"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, ordered so that identical texts are adjacent."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(utf8_bytes()).cast("long") + 8).alias("size"),
        crc32(utf8_bytes()).alias("text_crc32"),
    )
    return assign_shards(
        stage(records), 24, key=["text_crc32", "doc_id"], size="size"
    ).select(
        *records.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard")
    )


def token_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids to a dictionary-compressed store, then read back and summarize its entries."""
    store_dir = out_dir or scratch_path(spark, "tokens")
    vocabulary = Vocabulary.load(spark, "word_bpe_49k.json", end_id=1)
    write_tokens(read_table(spark, data_dir, "documents"), store_dir, vocabulary)
    return read_tokens(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the sequence and offset of each piece."""
    vocabulary = Vocabulary.load(spark, "byte_bpe_50k.json", end_id=2)
    return pack_documents(
        read_table(spark, data_dir, "documents"), vocabulary, capacity=1024
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's declared licence, with the classifier probability and template similarity."""
    docs = read_table(spark, data_dir, "documents")
    scanned = scan_licences(
        repartition_if_small(docs), train_licence_model(build_training_paragraphs(docs))
    )
    matching_notices = F.filter(
        "notices",
        lambda notice: notice["confirmed"] & (notice["family"] == col("licence")),
    )
    return scanned.select(
        "doc_id",
        "licence",
        F.round(array_max(matching_notices["probability"]), 3).alias("probability"),
        F.round(array_max(matching_notices["similarity"]), 3).alias(
            "template_similarity"
        ),
        array_min(matching_notices["paragraph"]).alias("paragraph"),
        array_join("families", ",").alias("families"),
        size(F.filter("notices", lambda notice: ~notice["confirmed"])).alias(
            "n_unconfirmed"
        ),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by a benchmark 10-gram and the benchmark items matched."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window=10, keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings at a cosine similarity threshold of 0.98, keeping one per group."""
    return find_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing every 100-byte substring that occurred earlier in the corpus."""
    repeats = find_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=100
    )
    return repeats.select(
        "doc_id",
        octet_length(utf8_bytes()).cast("long").alias("n_bytes"),
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(remove_byte_spans(utf8_bytes(), col("spans")), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), Similarity(width=3, percent=90)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier with 20% of the documents held out, then predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~_is_held_out()))
    predictions = identify_languages(docs, model, keep=["doc_id"])
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
