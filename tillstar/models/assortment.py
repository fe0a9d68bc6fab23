"""Product assortment models: frequent itemset mining and sub-category classification."""

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tillstar.functions.text import fold_case_and_accents
from tillstar.operators.lookup import lookup_join
from tillstar.operators.rows import top_per_key
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import stage
from tillstar.warehouse.star import Star


def find_frequent_itemsets(
    star: Star, min_orders: int = 5, min_support_pct: float = 0.5
) -> DataFrame:
    """Find the sub-category itemsets that meet both support thresholds, using parallel FP-growth.

    Basket size is bounded by the number of sub-categories, regardless of how many lines an order has.
    """
    baskets = stage(
        star.lines("sub_category")
        .where("order_id IS NOT NULL AND sub_category IS NOT NULL")
        .groupBy("order_id")
        .agg(expr("collect_set(sub_category) AS items"))
        .select("items")
    )
    n_baskets = baskets.count()
    min_count = max(min_orders, ceil(n_baskets * min_support_pct / 100))
    # Subtract half an order so that rounding the support fraction cannot raise the threshold.
    min_support = (min_count - 0.5) / max(n_baskets, min_count)
    model = FPGrowth(
        minSupport=min_support, numPartitions=get_shuffle_partitions(star.spark)
    ).fit(baskets)
    return model.freqItemsets.where(f"freq >= {min_count}").selectExpr(
        "array_join(sort_array(items), ' | ') AS members",
        "size(items) AS set_size",
        "freq AS orders",
        f"try_divide(100 * freq, {n_baskets}) AS support_pct",
    )


def suggest_sub_categories(products: DataFrame) -> DataFrame:
    """Suggest a sub-category for each named product from the most predictive word in its name.

    Uses a decision list (Yarowsky, 1994). The model is count-based, so subtracting a product's own count
    gives an exact leave-one-out prediction. That can only promote a word's second-ranked label, so the
    top two are kept. Names with no known words fall back to the empty token, which is added to every name.
    """
    words_sql = rf"regexp_extract_all({fold_case_and_accents('product_name')}, r'\p{{L}}{{2,}}', 0)"
    product_words = stage(
        products.where("product_name IS NOT NULL").selectExpr(
            "product_key",
            "sub_category",
            f"explode(array_union({words_sql}, array(''))) AS word",
        )
    )
    label_counts = (
        product_words.where("sub_category IS NOT NULL")
        .groupBy("word", "sub_category")
        .count()
    )
    top_labels = top_per_key(
        label_counts, ["word"], [desc("count"), "sub_category"], 2, "place"
    )
    rules = stage(
        top_labels.selectExpr("word", "sub_category AS label", "count AS n_label").join(
            label_counts.groupBy("word").agg(expr("sum(count) AS n_word")), "word"
        )
    )
    suggestions = (
        lookup_join(product_words, rules, ["word"])
        .selectExpr(
            "product_key",
            "label",
            "word = '' AS is_fallback",
            "n_label - int(sub_category <=> label) AS n_label",
            "n_word - int(sub_category IS NOT NULL) AS n_word",
        )
        .where("n_label > 0")
        .groupBy("product_key")
        .agg(
            expr(
                "min(struct(is_fallback, -n_label / (n_word + 2) AS doubt, label)).label AS suggested"
            )
        )
    )
    return products.join(suggestions, "product_key", "left").selectExpr(
        "product_key", "sub_category", "suggested", "suggested = sub_category AS agrees"
    )
