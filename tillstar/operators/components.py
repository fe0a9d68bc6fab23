"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstar.operators.lookup import lookup_join
from tillstar.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node that ``edges`` (node, neighbour) connects to another node.

    ``component`` is the ID of one of the component's nodes and is deterministic across runs. Each iteration
    merges nodes that share the same minimum-hash node within two hops. A star graph contracts in one iteration
    and a path shrinks by a constant factor, so the iteration count is logarithmic and each is cheaper than the last.
    """
    edges = _symmetrize_edges(edges)
    labels_by_level = []
    while not edges.isEmpty():
        labels = stage(_label_by_two_hop_min(edges, seed=len(labels_by_level)))
        labels_by_level.append(labels)
        edges = _symmetrize_edges(_contract_edges(edges, labels))

    components = (
        labels_by_level.pop() if labels_by_level else edges.toDF("node", "component")
    )
    for labels in reversed(labels_by_level):
        merged = lookup_join(
            labels, components.toDF("component", "merged_into"), ["component"], "left"
        )
        components = stage(
            merged.selectExpr("node", "coalesce(merged_into, component) AS component")
        )
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions_expr = "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    return stage(
        edges.where("node != neighbour").selectExpr(both_directions_expr).distinct()
    )


def _label_by_two_hop_min(edges: DataFrame, seed: int) -> DataFrame:
    def build_rank_expr(column: str) -> str:
        return f"struct(xxhash64({seed}, {column}) AS rank, {column} AS id)"

    one_hop_min = edges.groupBy("neighbour").agg(
        expr(
            f"min(least({build_rank_expr('node')}, {build_rank_expr('neighbour')})) AS lowest"
        )
    )
    return (
        lookup_join(edges, one_hop_min, ["neighbour"])
        .groupBy("node")
        .agg(expr("min(lowest).id AS component"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    with_source_label = lookup_join(edges.where("node < neighbour"), labels, ["node"])
    with_both_labels = lookup_join(
        with_source_label,
        labels.toDF("neighbour", "other"),
        ["neighbour"],
        keys_from=edges,
    )
    return with_both_labels.selectExpr("component AS node", "other AS neighbour")
