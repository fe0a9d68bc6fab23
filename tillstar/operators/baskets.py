"""Exact item co-occurrence statistics that avoid generating every pair in an oversized basket.

A basket of n items produces n * n pairs, so one bulk order could dominate the job. PageRank never
generates pairs. The pair and co-occurrence counts encode the largest baskets as bitmaps instead of
expanding them, and join the remaining rows in tiles of bounded size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillstar.operators.lookup import Salting, lookup_join
from tillstar.operators.ordering import add_row_numbers
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import stage

# Side length of a join tile. Baskets with more items than this are considered "large".
TILE_SIZE = 256

# Number of bits in a positive long. Any further oversized baskets fall back to the tiled join.
_MAX_OVERSIZED_BASKETS = 63

_ITERATIONS_PER_PLAN = 4


@dataclass(frozen=True)
class Baskets:
    """Basket membership of integer item IDs: ``members`` has distinct (basket, size, item) rows."""

    members: DataFrame
    n_baskets: int
    largest: int
    tile: int

    @classmethod
    def of(
        cls, rows: DataFrame, basket_col: str, item_col: str, tile: int = TILE_SIZE
    ) -> "Baskets":
        """Build baskets from the distinct non-null (``basket_col``, ``item_col``) pairs and assign basket IDs."""
        basket_items = stage(
            rows.selectExpr(f"{basket_col} AS name", f"{item_col} AS item")
            .dropna()
            .distinct()
        )
        sizes = stage(
            basket_items.groupBy("name")
            .count()
            .selectExpr(
                "name", "monotonically_increasing_id() AS basket", "count AS size"
            )
        )
        n_baskets, max_size = sizes.selectExpr(
            "count(*)", "coalesce(max(size), 0)"
        ).first()
        return cls(
            stage(
                lookup_join(basket_items, sizes, ["name"]).select(
                    "basket", "size", "item"
                )
            ),
            n_baskets,
            max_size,
            tile,
        )

    @property
    def has_large(self) -> bool:
        return self.largest > self.tile

    @property
    def large(self) -> DataFrame:
        """The membership rows of baskets with more than ``tile`` items."""
        return self.members.where(f"size > {self.tile}")


def find_frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Return pairs (item < partner) sharing at least ``min_support`` baskets, with n_shared, n_item and n_partner.

    Pairs are counted in one aggregation and never materialized. Oversized baskets are counted by bitmask instead:
    each item has one bit per oversized basket, and a pair's count includes the bits set in both. A pair found only
    in oversized baskets needs ``min_support`` common bits, so it is enough to look in its last shared basket, among
    the items with enough earlier bits set (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
    """
    bit_cases = " ".join(
        f"WHEN {basket} THEN {1 << position}L"
        for position, basket in enumerate(_find_oversized_baskets(baskets))
    )
    members_with_bit = baskets.members.selectExpr(
        "*", f"CASE basket {bit_cases} ELSE 0L END AS bit" if bit_cases else "0L AS bit"
    )
    support = stage(
        members_with_bit.groupBy("item")
        .agg(F.expr("count(*) AS n_item"), F.expr("bit_or(bit) AS giants"))
        .where(f"n_item >= {min_support}")
    )
    members = lookup_join(members_with_bit.where("size > 1"), support, ["item"])
    members = members.where(
        f"bit = 0 OR bit_count(giants & (bit - 1)) >= {min_support - 1}"
    )
    partners = members.selectExpr(
        "basket", "size", "item AS partner", "n_item AS n_partner", "giants AS also_in"
    )
    return (
        _join_within_baskets(baskets, members, partners)
        .where("item < partner")
        .groupBy("item", "partner", "n_item", "n_partner")
        .agg(F.expr("count_if(bit = 0) + max(bit_count(giants & also_in)) AS n_shared"))
        .where(f"n_shared >= {min_support}")
        .select("item", "partner", "n_shared", "n_item", "n_partner")
    )


def count_co_occurring_items(baskets: Baskets) -> DataFrame:
    """Return (item, n_partners): the number of distinct other items that share a basket with each item.

    Baskets are encoded as bitmaps with 64 items per word. Items in the same large baskets form an equivalence
    class, whose bitmap union is computed once. Each item's small baskets then add any bits missing from that union.
    """

    def union_bitmaps_per_item(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
        return (
            _join_within_baskets(baskets, rows, bitmaps)
            .groupBy("item", "partner")
            .agg(F.expr("bit_or(bits) AS reached"))
        )

    def build_bitmaps(members: DataFrame, index_col: str) -> DataFrame:
        word_index = F.expr(f"shiftright({index_col}, 6) AS partner")
        return members.groupBy("basket", "size", word_index).agg(
            F.expr(f"bit_or(shiftleft(1L, int({index_col} & 63))) AS bits")
        )

    if not baskets.has_large:
        counts = union_bitmaps_per_item(
            baskets.members, build_bitmaps(baskets.members, "item")
        ).selectExpr("item", "bit_count(reached) size")
    else:
        items = _build_equivalence_classes(baskets)
        members = stage(lookup_join(baskets.members, items, ["item"]))
        bitmaps = stage(build_bitmaps(members, "number"))
        is_large = col("size") > baskets.tile
        class_bitmaps = stage(
            union_bitmaps_per_item(
                members.where(is_large).where("item = leader"), bitmaps
            ).toDF("leader", "partner", "known")
        )
        class_bit_counts = stage(
            class_bitmaps.groupBy("leader").agg(F.expr("sum(bit_count(known)) AS size"))
        )
        small_basket_bitmaps = stage(
            lookup_join(
                union_bitmaps_per_item(members.where(~is_large), bitmaps),
                items,
                ["item"],
                keys_from=members,
            )
        )
        counts = (
            lookup_join(
                small_basket_bitmaps, class_bitmaps, ["leader", "partner"], "left"
            )
            .selectExpr("item", "bit_count(reached & ~coalesce(known, 0L)) AS size")
            .union(
                lookup_join(items, class_bit_counts, ["leader"]).select("item", "size")
            )
        )
    return counts.groupBy("item").agg(F.expr("sum(size) - 1 AS n_partners"))


def page_rank(baskets: Baskets, iterations: int, damping: float) -> DataFrame:
    """Return (item, score): PageRank on the graph with one edge between two items per basket they share.

    An item contributes an equal share of its score to each edge, so it receives the total contributions of its
    baskets minus its own. Each iteration makes two passes over the memberships and never enumerates edges.
    """
    items = stage(
        baskets.members.groupBy("item")
        .agg(
            F.expr("sum(size - 1) AS links"), F.expr("count_if(size > 1) AS n_baskets")
        )
        .selectExpr("*", "-1 - monotonically_increasing_id() AS own_basket")
    )
    n_items, n_isolated = items.selectExpr(
        "greatest(count(*), 1)", "count_if(links = 0)"
    ).first()
    connected_items = items.where("links > 0")

    # A synthetic basket with negative weight cancels each item's own contributions, which keeps the query plan linear.
    memberships = connected_items.selectExpr(
        "own_basket AS basket", "item", "-n_baskets AS weight", "0L AS links"
    ).union(
        baskets.members.where("size > 1").selectExpr("basket", "item", "1L", "size - 1")
    )

    # Isolated items (dangling nodes) all have the same score, which is redistributed uniformly.
    base_score = 1 / n_items
    scores = connected_items.selectExpr("item", "links", f"{base_score!r}D AS score")
    with _Pinned(memberships.select("basket", "item"), "item") as by_item, _Pinned(
        memberships, "basket"
    ) as by_basket:
        for iteration in range(1, iterations + 1):
            base_score = (1 - damping + damping * n_isolated * base_score) / n_items
            contributions = by_item.join(
                scores.selectExpr("item", "score / links AS offer")
            )
            basket_contributions = by_basket.join(
                contributions.groupBy("basket").agg(F.expr("sum(offer) AS pool"))
            )
            scores = basket_contributions.groupBy("item").agg(
                F.expr("sum(links) AS links"),
                F.expr(f"{base_score!r}D + {damping!r}D * sum(weight * pool) AS score"),
            )
            if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
                scores = stage(scores)
    return scores.select("item", "score").union(
        items.where("links = 0").selectExpr("item", f"{base_score!r}D")
    )


class _Pinned:
    """A DataFrame salted, partitioned by join key and cached once, so repeated joins shuffle only the other side."""

    def __init__(self, rows: DataFrame, key: str):
        self._salting = Salting.measure(rows, [key])
        self._keys = [key, *self._salting.columns]
        self._rows = self._salting.spread(rows).repartition(
            get_shuffle_partitions(rows.sparkSession), *self._keys
        )

    def __enter__(self) -> "_Pinned":
        self._rows.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self._rows.unpersist()

    def join(self, lookup_df: DataFrame) -> DataFrame:
        return self._rows.join(
            self._salting.replicate(lookup_df).hint("shuffle_hash"), self._keys
        )


def _find_oversized_baskets(baskets: Baskets) -> list[int]:
    """Return the largest baskets' IDs, down to the last one that produces more pairs than all smaller ones combined."""
    if not baskets.has_large:
        return []
    remaining_pairs = baskets.members.selectExpr("sum(double(size))").first()[0]
    largest_baskets = (
        baskets.large.select("basket", "size")
        .distinct()
        .orderBy(desc("size"), "basket")
        .take(_MAX_OVERSIZED_BASKETS)
    )
    n_oversized = 0
    for rank, (_, size) in enumerate(largest_baskets, start=1):
        remaining_pairs -= size * size
        if size * size > remaining_pairs:
            n_oversized = rank
    return [basket for basket, _ in largest_baskets[:n_oversized]]


def _build_equivalence_classes(baskets: Baskets) -> DataFrame:
    """Group items that belong to the same set of large baskets and return (number, item, leader).

    ``leader`` is the smallest item in the class, or the item itself if it is in no large basket. ``number`` is
    gapless and contiguous within each class, so bitmaps are dense regardless of the original item IDs.
    """
    # Two hash sums fingerprint a set of baskets without collecting it into a list.
    signature_exprs = {
        f"hash_{seed}": f"sum(CAST(xxhash64({seed}, basket) AS DECIMAL(20, 0)))"
        for seed in (1, 2)
    }
    signatures = stage(
        baskets.large.groupBy("item").agg(
            *[F.expr(f"{expr} AS {name}") for name, expr in signature_exprs.items()]
        )
    )
    representatives = stage(
        signatures.groupBy(*signature_exprs).agg(F.expr("min(item) AS leader"))
    )
    items = (
        baskets.members.select("item")
        .distinct()
        .join(
            lookup_join(signatures, representatives, list(signature_exprs)),
            "item",
            "left",
        )
    )
    return add_row_numbers(
        items.selectExpr("item", "coalesce(leader, item) AS leader"),
        "number",
        ["leader", "item"],
    )


def _join_within_baskets(
    baskets: Baskets, items: DataFrame, partners: DataFrame
) -> DataFrame:
    """Join ``items`` to ``partners`` on basket, splitting large baskets into tiles."""
    is_small = f"size <= {baskets.tile}"
    small_basket_pairs = items.where(is_small).join(
        partners.where(is_small).drop("size"), "basket"
    )
    if not baskets.has_large:
        return small_basket_pairs

    # Size the tile grid from actual row counts, since the inputs may hold few or none of a large basket's rows.
    items = stage(items.where(f"NOT {is_small}"))
    partners = stage(partners.where(f"NOT {is_small}").drop("size"))
    n_tiles_expr = f"ceil(count(*) / {baskets.tile})"
    heights = items.groupBy("basket").agg(F.expr(f"{n_tiles_expr} AS height"))
    grids = stage(
        heights.join(
            partners.groupBy("basket").agg(F.expr(f"{n_tiles_expr} AS width")), "basket"
        )
    )
    tiled_items = lookup_join(items, grids, ["basket"]).selectExpr(
        *items.columns,
        "pmod(xxhash64(item), height) AS y",
        "explode(sequence(0L, width - 1)) AS x",
    )
    tiled_partners = lookup_join(partners, grids, ["basket"]).selectExpr(
        *partners.columns,
        "explode(sequence(0L, height - 1)) AS y",
        "pmod(xxhash64(partner), width) AS x",
    )
    # Spark cannot estimate a tile's join output; by default it would broadcast the tiles or coalesce their partitions.
    tile_keys = ["basket", "y", "x"]
    partitions = get_shuffle_partitions(items.sparkSession)
    return small_basket_pairs.unionByName(
        tiled_items.repartition(partitions, *tile_keys)
        .join(tiled_partners.hint("merge"), tile_keys)
        .drop("y", "x")
    )
