"""Entity resolution for products and customers.

To avoid pairwise comparison, each record is linked to the top-ranked record that shares a match key
with it. Connected components then resolve transitive matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tillstar.functions.text import (
    fold_case_and_accents,
    to_sql_literals,
    missing_to_null,
)
from tillstar.operators.components import connected_components
from tillstar.operators.lookup import lookup_join
from tillstar.sources.scratch import stage
from tillstar.warehouse.cleaning import normalize_nulls

# Ignored in name matching because they describe the type of business rather than identify the customer.
LEGAL_SUFFIXES = (
    "and",
    "co",
    "company",
    "corp",
    "gmbh",
    "inc",
    "limited",
    "llc",
    "ltd",
    "partners",
    "plc",
    "sons",
)


def cluster_product_ids(raw: DataFrame) -> DataFrame:
    """Cluster product ids that are linked, directly or transitively, by shared names."""
    id_name_pairs = stage(
        normalize_nulls(raw, "product_id", "product_name")
        .selectExpr("product_id AS node", "product_name AS name")
        .where("node IS NOT NULL")
        .distinct()
    )
    min_id_by_name = (
        id_name_pairs.where("name IS NOT NULL")
        .groupBy("name")
        .agg(expr("min(node) AS neighbour"))
    )
    edges = stage(
        lookup_join(id_name_pairs, min_id_by_name, ["name"], "left").drop("name")
    )

    # Count each name only at its lowest product id to avoid double counting.
    products = edges.groupBy("node").agg(expr("count_if(node = neighbour) AS n_names"))
    assignments = stage(
        products.join(connected_components(edges), "node", "left").selectExpr(
            "node AS product_id", "coalesce(component, node) AS component", "n_names"
        )
    )
    clusters = assignments.groupBy("component").agg(
        expr("min(product_id) AS cluster_id"),
        expr("count(*) AS cluster_size"),
        expr("sum(n_names) AS n_names"),
    )
    return lookup_join(assignments.drop("n_names"), clusters, ["component"]).drop(
        "component"
    )


def resolve_customer_identities(
    stored_customers: DataFrame, raw: DataFrame
) -> DataFrame:
    """Map every stored customer and every distinct raw id/name pair to a resolved customer.

    Id matching ignores case, punctuation and zero padding; name matching ignores case, accents, word
    order and legal suffixes. The record with an id's most frequent name is that id's primary record.
    ``matched_by`` gives the rule that linked a record to another:

    * 'id': its name is missing or is a fuzzy match for that of its id's primary record;
    * 'name': its id is missing or belongs to another customer, and exactly one primary record has its name;
    * 'miskeyed_id': it is not stored, and its id is one edit from that of a higher-ranked record that has the
      same name and keeps its own id.

    Otherwise, records that share only a name or only an id stay separate. All records of a resolved customer
    share ``buyer``, their lowest stored key, and the id and name of the surviving record.
    """
    records = stage(_build_customer_records(stored_customers, raw))
    identities = stage(
        records.groupBy("node", "id_key", "name_key").agg(
            expr("sum(n_lines) AS n_lines"),
            expr("bool_or(customer_key IS NOT NULL) AS is_stored"),
        )
    )
    edges = stage(_find_fuzzy_matches(identities).where("node != neighbour"))
    components = stage(
        connected_components(edges.drop("matched_by")).join(edges, "node", "left")
    )
    assignments = stage(
        lookup_join(records, components, ["node"], "left").withColumn(
            "component", coalesce("component", "node")
        )
    )

    survivorship_order = (
        "matched_by IS NOT NULL, customer_key IS NULL, -n_lines, customer_key"
    )
    survivors = assignments.groupBy("component").agg(
        expr(
            f"min(struct({survivorship_order}, customer_id, customer_name, node)) AS survivor"
        ),
        expr("min(customer_key) AS merged_customer_key"),
    )
    return lookup_join(assignments, survivors, ["component"]).selectExpr(
        "IF(customer_key IS NULL, 'landed', 'stored') AS origin",
        "customer_key",
        "customer_id",
        "customer_name",
        "n_lines",
        "matched_by",
        "md5(survivor.node) AS buyer",
        "merged_customer_key",
        "survivor.customer_id AS merged_customer_id",
        "survivor.customer_name AS merged_customer_name",
    )


def _build_customer_records(stored_customers: DataFrame, raw: DataFrame) -> DataFrame:
    """Union stored customers with raw id/name pairs and add match keys. Records with equal keys share a ``node``."""
    raw_customers = (
        normalize_nulls(raw, "customer_id", "customer_name")
        .groupBy("customer_id", "customer_name")
        .agg(expr("count(*) AS n_lines"))
    )
    alphanumeric_id = rf"regexp_replace(upper({missing_to_null('customer_id')}), r'[^\p{{L}}\p{{N}}]+', '')"
    name = fold_case_and_accents(missing_to_null("customer_name"))
    tokens = rf"array_except(regexp_extract_all({name}, r'[\p{{L}}\p{{N}}\x27]+', 0), array({to_sql_literals(LEGAL_SUFFIXES)}))"
    return (
        stored_customers.selectExpr(
            "customer_key", "customer_id", "customer_name", "0L AS n_lines"
        )
        .unionByName(raw_customers, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"nullif(regexp_replace({alphanumeric_id}, '(?<![0-9])0+(?=[0-9])', ''), '') AS id_key",
            f"nullif(array_join(sort_array({tokens}), ' '), '') AS name_key",
        )
        # Identify stored rows without an id by surrogate key, since different customers can share a name.
        .selectExpr(
            "*",
            "concat_ws('|', coalesce(id_key, concat('#', customer_key), ''), name_key) AS node",
        )
    )


def _find_fuzzy_matches(identities: DataFrame) -> DataFrame:
    """Return at most one (node, neighbour, matched_by) per identity, so an ambiguous one cannot merge two customers."""
    rank_expr = (
        "struct(name_key IS NOT NULL AS is_named, n_lines, is_stored, name_key, node)"
    )
    primaries = stage(
        identities.where("id_key IS NOT NULL")
        .groupBy("id_key")
        .agg(expr(f"max({rank_expr}) AS holder"))
    )
    named_primaries = primaries.selectExpr("id_key", "holder.*").where("is_named")
    name_lookup = named_primaries.groupBy("name_key").agg(
        expr("IF(count(*) = 1, min(node), NULL) AS namesake")
    )

    tokens = "split(name_key, ' ')"
    primary_tokens = "split(holder.name_key, ' ')"
    matches_primary = (
        "name_key IS NULL OR levenshtein(name_key, holder.name_key, int(least(2, length(name_key) div 6))) >= 0"
        f" OR size(array_intersect({tokens}, {primary_tokens})) = least(size({tokens}), size({primary_tokens}))"
    )
    with_primary = lookup_join(identities, primaries, ["id_key"], "left").selectExpr(
        "*", f"holder IS NOT NULL AND ({matches_primary}) AS is_holder"
    )
    id_or_name_matches = lookup_join(
        with_primary, name_lookup, ["name_key"], "left", keys_from=identities
    ).selectExpr(
        "node",
        "IF(is_holder, holder.node, namesake) AS neighbour",
        "IF(is_holder, 'id', 'name') AS matched_by",
    )
    return id_or_name_matches.union(_find_id_typo_matches(named_primaries))


def _find_id_typo_matches(primaries: DataFrame) -> DataFrame:
    """Link same-name records whose ids differ by one substitution, insertion, deletion or adjacent transposition.

    Each id is expanded into patterns: a wildcard replacing each character, a wildcard inserted at each position, and
    each adjacent pair in sorted order. Two ids share a pattern only if they are exactly one edit apart. An id that
    is itself merged into another cannot be a match target, or chained edits would link dissimilar ids.
    """
    prefix = "left(id_key, at)"
    char = "substr(id_key, at + 1, 1)"
    next_char = "substr(id_key, at + 2, 1)"
    edit_exprs = (
        f"concat({prefix}, '?', substr(id_key, at + 2))",
        f"concat({prefix}, '?', substr(id_key, at + 1))",
        f"concat({prefix}, '~', least({char}, {next_char}), greatest({char}, {next_char}), substr(id_key, at + 3))",
    )
    patterns = f"array_distinct(flatten(transform(sequence(0, length(id_key)), at -> array({', '.join(edit_exprs)}))))"
    variants = stage(
        primaries.selectExpr(
            "struct(is_stored, n_lines, node) AS claim",
            "name_key",
            f"explode({patterns}) AS variant",
        )
    )
    variant_stats = variants.groupBy("name_key", "variant").agg(
        expr("max(claim) AS strongest"), expr("count(*) AS n")
    )
    edges = stage(
        lookup_join(
            variants.where("NOT claim.is_stored"),
            stage(variant_stats.where("n > 1")),
            ["name_key", "variant"],
        )
        .groupBy("claim.node")
        .agg(
            expr("max(strongest).node AS neighbour"),
            expr("'miskeyed_id' AS matched_by"),
        )
        .where("node != neighbour")
    )
    return edges.join(
        edges.selectExpr("node AS absorbed"), expr("neighbour = absorbed"), "anti"
    )
