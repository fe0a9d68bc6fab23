"""Test operators against brute-force references, including skewed data with a third of the rows on one key."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import (
    assert_same_rows,
    list_data_files,
    get_query_plan,
    collect_rows,
    run_sql,
    settings,
)
from tillstar.operators.baskets import (
    Baskets,
    find_frequent_pairs,
    page_rank,
    count_co_occurring_items,
)
from tillstar.operators.bloom import bloom_anti_join
from tillstar.operators.components import connected_components
from tillstar.operators.lookup import lookup_join
from tillstar.operators.ordering import add_row_numbers, add_running_sums
from tillstar.operators.rows import first_per_key
from tillstar.reports.queries import co_purchase_rank
from tillstar.sources.scratch import get_shared_folder


@pytest.fixture
def skewed(spark):
    """Return IDs 0 to 11999, a third with a null key and the rest spread across 500 keys."""
    return spark.range(0, 12_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id % 500) AS key"
    )


def get_max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_first_per_key_applies_group_limit_before_shuffle(skewed):
    deduplicated_df = first_per_key(skewed, ["key"], desc("id"))
    plan_tree = get_query_plan(deduplicated_df).split("\n\n")[0]
    assert "WindowGroupLimit" in plan_tree.split("Exchange")[-1]
    assert_same_rows(
        deduplicated_df,
        skewed.groupBy("key").agg(F.max("id").alias("id")).select("id", "key"),
    )


@pytest.mark.parametrize("null_safe", [True, False])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how, null_safe):
    lookup_df = spark.range(400).selectExpr("nullif(id % 300, 7) AS key", "id AS value")
    condition = (
        skewed.key.eqNullSafe(lookup_df.key)
        if null_safe
        else skewed.key == lookup_df.key
    )
    expected_df = skewed.join(lookup_df, condition, how).drop(lookup_df.key)
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how, null_safe=null_safe), expected_df
    )


@pytest.mark.parametrize("split_size", ["128m", "8k"], ids=["counted", "sampled"])
def test_lookup_salts_hot_key_when_it_cannot_broadcast(
    spark, skewed, as_if_large, split_size
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        joined_df = lookup_join(
            skewed,
            spark.range(501).selectExpr("nullif(id, 500) AS key"),
            ["key"],
            null_safe=True,
        )
    assert "Broadcast" not in get_query_plan(joined_df)
    assert get_max_partition_rows(joined_df) < 4_000


def test_salted_lookup_recovers_from_lost_shuffle_output(spark, skewed, as_if_large):
    lookup_df = spark.range(501).selectExpr("nullif(id, 500) AS key")
    joined_df = lookup_join(
        skewed.repartition(7, "id"), lookup_df, ["key"], null_safe=True
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    seen_ids = []
    for row in joined_df.toLocalIterator():
        seen_ids.append(row.id)
        if len(seen_ids) % 1000 == 0:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(seen_ids) == list(range(12_000))


def test_lookup_broadcasts_small_table(spark, skewed):
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(skewed, spark.range(500).toDF("key"), ["key"])
    )


def test_row_numbers_are_consecutive_across_range_partitions(skewed, as_if_large):
    numbered_df = add_row_numbers(skewed, "n", [desc("key"), "id"], after=2**40)
    assert_same_rows(
        numbered_df,
        skewed.selectExpr(
            f"{2**40} + row_number() OVER (ORDER BY key DESC, id) AS n", "*"
        ),
    )


def test_running_sums_match_window_function_on_skewed_data(skewed, as_if_large):
    sums_df = add_running_sums(skewed, ["id"], ["key"], so_far="id - 5000")
    expected_df = skewed.selectExpr(
        "*",
        "sum(id - 5000) OVER (PARTITION BY key) AS total_so_far",
        "sum(id - 5000) OVER (PARTITION BY key ORDER BY id) AS so_far",
    )
    assert_same_rows(sums_df, expected_df)


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(501, 700)],
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    ignored_edges = [(900, 900), (901, None), *edges[:5]]
    components = defaultdict(set)
    edges_df = spark.createDataFrame(edges + ignored_edges, "node int, neighbour int")
    for node, component in collect_rows(connected_components(edges_df)):
        components[component].add(node)
    assert sorted(components.values(), key=min) == [
        {-1, -2, -3},
        set(range(200)),
        set(range(500, 700)),
    ]
    assert all(component in nodes for component, nodes in components.items())


def test_bloom_anti_join_materializes_few_false_positives(spark, as_if_large):
    df = spark.range(50_000).selectExpr("id", "nullif(string(id), '7') AS key")
    keys_df = df.where("id < 500").select("key")
    files_before = list_data_files(get_shared_folder(spark))
    assert_same_rows(
        bloom_anti_join(df, keys_df, ["key"]).selectExpr("min(id)", "count(*)"),
        [(500, 49_500)],
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(get_shared_folder(spark)) - files_before
        )
        < 700
    )


@pytest.fixture(scope="module")
def orders() -> dict[str, set[int]]:
    """Return small orders sharing a best seller, five overlapping bulk orders, and products only ever sold alone."""
    rng = random.Random(4)
    products = [*range(-70, 70), 2**62]
    item_sets = [{5, *rng.sample(products, rng.randint(0, 4))} for _ in range(200)]
    item_sets += [set(rng.sample(products, size)) for size in (120, 90, 90, 40, 20)] + [
        {1000},
        {1001},
    ]
    return {f"O{number}": items for number, items in enumerate(item_sets)}


@pytest.fixture(
    scope="module", params=[16, 256], ids=["bulk orders in tiles", "all orders small"]
)
def baskets(request, spark, orders) -> Baskets:
    rows = [
        (order, product) for order, products in orders.items() for product in products
    ]
    duplicate_and_null_rows = [*rows[:50], (None, 5), ("O1", None)]
    lines_df = spark.createDataFrame(
        rows + duplicate_and_null_rows, "name string, product bigint"
    )
    return Baskets.of(lines_df, "name", "product", tile=request.param)


def count_product_pairs(orders) -> Counter:
    return Counter(pair for products in orders for pair in permutations(products, 2))


def reference_pagerank(orders, iterations: int) -> dict[int, float]:
    edge_weights = count_product_pairs(orders)
    out_weights = Counter()
    for (source, _), weight in edge_weights.items():
        out_weights[source] += weight
    products = set().union(*orders)
    scores = dict.fromkeys(products, 1 / len(products))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            products,
            sum(scores[p] for p in products if not out_weights[p]) / len(products),
        )
        for (source, target), weight in edge_weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            product: 0.15 / len(products) + 0.85 * contributions[product]
            for product in products
        }
    return scores


@pytest.mark.parametrize("min_shared", [1, 3])
def test_frequent_pairs_match_brute_force(baskets, orders, min_shared):
    item_counts = Counter(
        product for products in orders.values() for product in products
    )
    pair_counts = Counter(
        pair
        for products in orders.values()
        for pair in combinations(sorted(products), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    ]
    assert_same_rows(find_frequent_pairs(baskets, min_shared), expected)


def test_co_occurring_item_counts_match_brute_force(baskets, orders):
    degrees = Counter(source for source, _ in count_product_pairs(orders.values()))
    assert_same_rows(
        count_co_occurring_items(baskets),
        [(p, degrees[p]) for p in set().union(*orders.values())],
    )


def test_page_rank_matches_reference_implementation(baskets, orders):
    assert_same_rows(
        page_rank(baskets, 5, 0.85),
        list(reference_pagerank(orders.values(), 5).items()),
    )


def test_huge_order_avoids_pair_explosion(spark):
    """Enumerating all pairs of a million products would produce half a trillion rows."""
    bulk_df = spark.range(1_000_000).selectExpr("-1L AS name", "id AS product")
    baskets = Baskets.of(
        bulk_df.union(spark.range(4).selectExpr("id div 2", "id % 2")),
        "name",
        "product",
    )
    assert_same_rows(find_frequent_pairs(baskets, 3), [(0, 1, 3, 3, 3)])
    assert_same_rows(
        count_co_occurring_items(baskets).groupBy("n_partners").count(),
        [(999_999, 1_000_000)],
    )


def test_overlapping_huge_orders_with_sparse_keys_avoid_pair_explosion(spark):
    """Enumerating all product pairs in both orders would produce twenty billion rows."""
    bulk_dfs = [
        spark.range(start, start + 100_000).selectExpr(
            f"{start}L AS name", "64 * id AS product"
        )
        for start in (0, 40_000)
    ]
    small_df = spark.createDataFrame(
        [(-1, 0), (-1, 64 * 139_999), (-1, 7), (-2, 64 * 50_000), (-2, 64 * 60_000)]
    )
    baskets = Baskets.of(
        bulk_dfs[0].union(bulk_dfs[1]).union(small_df), "name", "product"
    )
    expected = [(99_999, 79_998), (100_001, 2), (139_999, 60_000), (2, 1)]
    assert_same_rows(
        count_co_occurring_items(baskets).groupBy("n_partners").count(), expected
    )
    assert_same_rows(
        find_frequent_pairs(baskets, 3), [(64 * 50_000, 64 * 60_000, 3, 3, 3)]
    )


def test_many_large_orders_do_not_materialize_candidate_pairs(spark):
    rng = random.Random(6)
    orders = [rng.sample(range(2000), 40) for _ in range(100)]
    lines_df = spark.createDataFrame(
        [
            (order_id, product)
            for order_id, order in enumerate(orders)
            for product in order
        ]
    )
    baskets = Baskets.of(lines_df, "_1", "_2", tile=16)
    files_before = list_data_files(get_shared_folder(spark))
    pair_counts = Counter(
        pair for order in orders for pair in combinations(sorted(order), 2)
    )
    assert find_frequent_pairs(baskets, 3).count() == sum(
        n >= 3 for n in pair_counts.values()
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(get_shared_folder(spark)) - files_before
        )
        < 3 * 4000
    )


def test_co_purchase_rank_matches_brute_force(spark, awkward_dir):
    orders_sql = "SELECT list(product_key) FROM wh_fact_orders WHERE order_id || product_key IS NOT NULL GROUP BY order_id"
    orders = [
        set(products) for (products,) in collect_rows(run_sql(awkward_dir, orders_sql))
    ]
    degrees = Counter(source for source, _ in count_product_pairs(orders))
    expected = [
        (product, degrees[product], score)
        for product, score in reference_pagerank(orders, 20).items()
    ]
    assert_same_rows(co_purchase_rank(spark, awkward_dir), expected)
