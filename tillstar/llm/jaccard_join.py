"""An exact Jaccard self-join of documents on their word shingles, by T-occurrence search.

The inverted index of a whole corpus is too large for one task, so Spark first narrows the search to candidate
groups (neighbourhoods), in steps that provably produce no false negatives:

1. Deduplicate exact copies, using the smallest id as their representative.
2. Prune documents that have too many unshared shingles to reach the similarity threshold.
3. Apply the prefix filter (Chaudhuri et al., 2006): with shingles ordered by ascending frequency in the remaining
   documents, similar sets must share a shingle in their prefixes. A shingle's anchor is the smallest id in its
   posting list, and a document is assigned to the neighbourhood of every anchor in its prefix.

Within each neighbourhood, a task builds an inverted index and runs DivideSkip to find the similar pairs (links).
Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillstar.llm.columns import carried, utf8_bytes
from tillstar.llm.divide_skip import all_links, find_component_roots
from tillstar.llm.groups import (
    TILE_KEYS,
    replicate_into_tiles,
    find_exact_duplicates,
    select_representatives,
    with_component_ids,
)
from tillstar.llm.ragged import Ragged
from tillstar.llm.shingles import count_shingles, with_shingles
from tillstar.llm.tasks import Columns, map_groups
from tillstar.operators.lookup import lookup_join
from tillstar.sources.scratch import stage, stage_result


@dataclass(frozen=True)
class Similarity:
    """Documents match when their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, with A to Z lower-cased. A text shorter than ``width`` words forms a single
    shingle. A null or blank text has no shingles and matches nothing.

    Neighbourhoods are searched in blocks limited by ``block_documents`` or ``block_shingles``, whichever is
    reached first. These limits bound a task's memory and run time and do not affect the result.
    """

    width: int = 5
    percent: int = 80
    block_documents: int = 256
    block_shingles: int = 500_000


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each document's doc_id, n_shingles and ``component_id``, the smallest id in its connected component.

    Rows that share an id count as one document, and rows with a null id are dropped. Other columns are ignored,
    and empty input returns no rows. Pairs that are already connected are not compared.
    """

    def build() -> DataFrame:
        search = _SimilaritySearch(docs, similarity)
        sizes = search.sizes.selectExpr("id AS representative", "n_shingles")
        components = with_component_ids(search.copies, search.spanning_links())
        with_sizes = lookup_join(
            components, sizes, ["representative"], "left", keys_from=search.copies
        )
        return with_sizes.select(
            col("id").alias("doc_id"),
            zeroifnull("n_shingles").alias("n_shingles"),
            "component_id",
        )

    return stage_result(docs.sparkSession, build)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row with the smallest doc_id from each near-duplicate group. Rows with a null id are all kept."""
    representative_ids = (
        find_near_duplicate_groups(docs, similarity)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    representatives = docs.select(carried(docs, None, []), "doc_id").join(
        representative_ids, "doc_id", "semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(col("carried.text").desc())
    )
    return (
        representatives.withColumn("once", row_number)
        .where("once = 1")
        .select("carried.*")
        .union(docs.where("doc_id IS NULL"))
    )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Find all similar pairs of distinct texts, and pair each exact duplicate with its representative.

    Returns doc_id, other_id (the greater id) and jaccard. Null and duplicate ids are handled as in
    ``find_near_duplicate_groups``. The output is quadratic in the size of a near-duplicate group, so prefer that
    function when you only need the groups.
    """

    def build() -> DataFrame:
        search = _SimilaritySearch(docs, similarity)
        exact_duplicates = search.copies.where("id != representative")
        return search.all_links().union(
            exact_duplicates.selectExpr("representative", "id", "1D")
        )

    return stage_result(docs.sparkSession, build)


class _SimilaritySearch:
    """Stages the candidate neighbourhoods and searches them for either spanning links or all links."""

    def __init__(self, docs: DataFrame, similarity: Similarity):
        self._similarity = similarity
        has_words = col("text").rlike(r"[^\x20\x09-\x0D]")
        digest = when(has_words, unhex(sha2(utf8_bytes(), 256)))
        hashed_docs = docs.select(
            col("doc_id").cast("long").alias("id"),
            digest.alias("digest"),
            utf8_bytes().alias("text"),
        )
        total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0

        self.copies = find_exact_duplicates(hashed_docs)
        self.sizes = stage(
            count_shingles(
                select_representatives(hashed_docs, self.copies),
                similarity.width,
                total_bytes,
            )
        )
        candidates = self.sizes.where(
            col("n_shingles") - col("n_own") >= self._least_overlap()
        )
        self._sets = stage(
            with_shingles(
                select_representatives(
                    hashed_docs, self.copies.join(candidates, "id", "semi")
                ),
                similarity.width,
            )
        )
        self._members = stage(self._neighbourhoods(candidates))

    def spanning_links(self) -> DataFrame:
        """Return enough links to produce the same connected components as the full similarity graph.

        A large neighbourhood usually holds near duplicates of one text. Each of its blocks is first searched with
        a shared leader, the member with the highest centrality. Only members still not connected to the leader
        are then compared with all the others, so the work stays linear for a densely connected group.
        """
        skewed_anchors = self._members.groupBy("anchor").agg(
            ceil(F.sum("load")).alias("n_blocks"),
            F.max(struct("centrality", "id"))["id"].alias("leader"),
        )
        skewed_anchors = stage(skewed_anchors.where("n_blocks > 1"))
        is_leader = col("id").eqNullSafe(col("leader"))
        assigned_block = array(zeroifnull(pmod(xxhash64("id"), "n_blocks")))
        blocks = explode(
            when(is_leader, sequence(lit(0), col("n_blocks") - 1)).otherwise(
                assigned_block
            )
        )
        members = lookup_join(
            self._members, skewed_anchors, ["anchor"], "left"
        ).withColumns({"joined": is_leader, "block": blocks})
        block_components = self._components(members, ["anchor", "block"])
        if skewed_anchors.isEmpty():
            return block_components.select("id", "root")

        skewed_members = (
            lookup_join(block_components, skewed_anchors, ["anchor"])
            .selectExpr("anchor", "id", "load", "root = leader AS joined")
            .distinct()
        )
        tiles = replicate_into_tiles(
            stage(skewed_members), ["anchor"], ~col("joined"), col("load")
        )
        return block_components.union(
            self._components(tiles, ["anchor", *TILE_KEYS])
        ).select("id", "root")

    def all_links(self) -> DataFrame:
        tiles = replicate_into_tiles(
            self._members, ["anchor"], lit(True), col("load")
        ).join(self._sets, "id")
        search = partial(_find_tile_pairs, self._similarity.percent)
        links = map_groups(
            tiles,
            ["anchor", *TILE_KEYS],
            search,
            "doc_id long, other_id long, jaccard double",
            ["id"],
        )
        return links.distinct()

    def _least_overlap(self) -> Column:
        return expr(f"(n_shingles * {self._similarity.percent} + 99) div 100")

    def _neighbourhoods(self, sizes: DataFrame) -> DataFrame:
        """Return (id, anchor) rows with ``load`` (fraction of a block) and ``centrality`` (shingle commonness)."""
        postings = self._sets.select("id", explode("shingles").alias("shingle"))
        shingle_stats = postings.groupBy("shingle").agg(
            count("*").alias("length"), F.min("id").alias("anchor")
        )
        # Breaking frequency ties by anchor lets us count a document's shingles per (length, anchor), not list them.
        shared_postings = postings.join(
            stage(shingle_stats.where("length > 1")).hint("shuffle_hash"), "shingle"
        )
        shingle_counts = (
            shared_postings.groupBy("id", "length", "anchor").count().join(sizes, "id")
        )
        cumulative_count = F.sum("count").over(
            Window.partitionBy("id").orderBy(desc("length"), desc("anchor"))
        )
        load = greatest(
            col("n_shingles") / self._similarity.block_shingles,
            lit(1 / self._similarity.block_documents),
        )
        centrality = expr(
            "sum(count * (1 - 1 / length)) OVER (PARTITION BY id) / n_shingles"
        )
        return (
            shingle_counts.withColumns(
                {
                    "in_prefix": cumulative_count >= self._least_overlap(),
                    "centrality": centrality,
                }
            )
            .where("in_prefix")
            .groupBy("id", "anchor")
            .agg(
                least(F.max(load), lit(0.5)).alias("load"),
                F.max("centrality").alias("centrality"),
            )
        )

    def _components(self, members: DataFrame, group_keys: list[str]) -> DataFrame:
        """Find each member's component ``root`` within its group. Members flagged as ``joined`` are sorted first."""
        member_shingles = members.select(*group_keys, "id", "load", "joined").join(
            self._sets, "id"
        )
        search = partial(_find_block_components, self._similarity.percent)
        return stage(
            map_groups(
                member_shingles,
                group_keys,
                search,
                "anchor long, id long, load double, root long",
                [desc("joined"), "id"],
            )
        )


def _find_block_components(percent: int, block: pa.RecordBatch) -> Iterator[Columns]:
    root_indices = find_component_roots(
        Ragged.of_lists(block["shingles"]), percent, block["joined"].true_count
    )
    yield {
        "anchor": block["anchor"],
        "id": block["id"],
        "load": block["load"],
        "root": block["id"].take(root_indices),
    }


def _find_tile_pairs(percent: int, tile: pa.RecordBatch) -> Iterator[Columns]:
    shingle_sets = Ragged.of_lists(tile["shingles"])
    ids = tile["id"].to_numpy()
    left, right, overlap = (
        np.array(list(all_links(shingle_sets, percent)), np.int64).reshape(-1, 3).T
    )
    union_size = shingle_sets.lengths[left] + shingle_sets.lengths[right] - overlap
    yield {"doc_id": ids[left], "other_id": ids[right], "jaccard": overlap / union_size}
