import random
from collections import defaultdict
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import least, lit, struct

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import get_query_plan
from tillstar.llm.queries import balanced_shards
from tillstar.llm.sharding import assign_shards, split_into_ranges, write_shards


def assert_balanced(rows: list, n_shards: int) -> None:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert set(shards) <= set(range(n_shards))
    sizes = [max(row.size or 0, 0) for row in rows]
    for shard_id in range(n_shards):
        assert sorted(row.slot for row in shards[shard_id]) == list(
            range(len(shards[shard_id]))
        )
        assert abs(
            sum(max(row.size or 0, 0) for row in shards[shard_id])
            - sum(sizes) / n_shards
        ) <= max(sizes)


def test_sample_corpus_is_balanced_across_24_shards_without_python_udfs(
    spark, sample_dir, sample_texts
):
    result = balanced_shards(spark, sample_dir)
    rows = result.collect()
    assert_balanced(rows, 24)
    expected = {
        doc_id: (len(text.encode()) + 8, crc32(text.encode()))
        for doc_id, text in sample_texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    assert "Python" not in get_query_plan(result)


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_spans_shards_in_order_regardless_of_sampling(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "hot", None, "a", "z"], k=3000)
    df = spark.createDataFrame(
        pa.table(
            {
                "source": sources,
                "n": range(3000),
                "size": [int(rng.paretovariate(2)) for _ in sources],
            }
        )
    )
    rows = (
        assign_shards(df, 10, ["source", "n"], "size").orderBy("source", "n").collect()
    )
    assert_balanced(rows, 10)
    assert [(row.shard, row.slot) for row in rows] == sorted(
        (row.shard, row.slot) for row in rows
    )
    resharded = assign_shards(
        df.repartition(5), 10, ["source", "n"], "size", samples_per_range=1
    )
    assert resharded.orderBy("source", "n").collect() == rows


def test_oversized_ranges_are_split_until_only_hot_keys_exceed_limit(spark):
    keyed = spark.range(4000).select(
        struct(least("id", lit(3000))).alias("key"),
        lit(1).alias("size"),
        lit(0.02).alias("load"),
    )
    _, ranges = split_into_ranges(keyed, samples_per_range=1)
    assert [row.n_rows for row in ranges.where("load > 2.001").collect()] == [1000]


def test_handles_duplicate_keys_nulls_and_conflicting_columns(spark):
    df = spark.createDataFrame(
        pa.table(
            {
                "k": [1] * 50 + [None] * 3,
                "size": [4] * 50 + [None, -5, 0],
                "shard": ["old"] * 53,
            }
        )
    )
    sharded = assign_shards(with_conflicting_columns(df), 5, ["k"], "size")
    assert_balanced(sharded.collect(), 5)
    assert_conflicting_columns_preserved(sharded)


def test_assigns_shards_to_edge_case_and_long_texts(spark, tmp_path):
    documents(spark, EDGE_CASE_TEXTS + ["long " * 1_000_000]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = balanced_shards(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert_balanced(rows, 24)
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1 and (
        rows[0].size,
        rows[0].text_crc32,
    ) == (8, 0)


def test_each_shard_is_written_as_one_file_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90), 3, ["id"], lit(1)), str(tmp_path / "shards"), 3
    )
    for shard in range(3):
        [file] = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        assert pq.read_table(file)["id"].to_pylist() == list(
            range(30 * shard, 30 * shard + 30)
        )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(spark.range(0), 24, ["id"], "id").count() == 0
