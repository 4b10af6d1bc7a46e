"""Near-duplicate detection using MinHash with locality-sensitive hashing (LSH).

1. Collapse all documents with the same shingle set into one node.
2. Bucket nodes by LSH band, and pair each node only with its bucket's most central member.
3. Verify pairs by signature and then by exact Jaccard similarity, and compute connected components of those edges.
4. If a bucket's non-centre members still span several components, an edge may have been missed. Run an exact
   similarity join on their sets, across components only, with prefix and positional filtering (Xiao et al., 2008).

This avoids capping buckets or enumerating all their pairs, and only documents that share a bucket are shingled twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlake.llm import minhash
from roamlake.llm.columns import exactly
from roamlake.llm.documents import (
    broadcast_if_small,
    document_key,
    deduplicate_by_key,
    look_up,
)
from roamlake.llm.minhash import SimilarityConfig
from roamlake.llm.stars import connected_components
from roamlake.operators.skew import lookup_join, pair_join
from roamlake.scratch import materialize, materialize_all

PAIRS_PER_SALT = 128


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept``.

    Text is split on ASCII whitespace, with A to Z lowercased, and is never truncated. Null or blank text has no
    shingles and matches nothing. Every row is returned and evaluated on its own text, even with a duplicate id;
    ``component_id`` is null only if all ids in the component are null. Empty input gives empty output. Other columns
    pass through unless their names collide with an output column.
    """
    rows = _assign_groups(
        docs,
        docs.drop("text", "n_shingles", "component_id", "kept").columns,
        similarity,
    )
    component_id = F.col("leader.doc_id").alias("component_id")
    return rows.select(
        "row.*",
        "n_shingles",
        component_id,
        F.expr("doc.doc_id <=> leader.doc_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row with the minimum id from each group found by ``near_duplicate_groups``."""
    keep_flags = _assign_groups(docs, ["doc_id"], similarity).selectExpr(
        "doc", "doc = leader AS kept"
    )
    return deduplicate_by_key(docs, document_key(), keep_flags)


def _assign_groups(
    docs: DataFrame, passthrough_cols: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Return ``row`` (passthrough columns), ``doc`` (key), ``n_shingles`` and ``leader`` (group representative's key)."""
    row = F.struct(*map(exactly, passthrough_cols)).alias("row")
    sketches = docs.select(
        row, document_key().alias("doc"), minhash.sketch(similarity).alias("sketch")
    )
    rows = materialize(sketches.select("row", "doc", "sketch.*"))
    min_doc_key = F.min_by("doc", F.struct(F.isnull("doc.doc_id"), "doc"))
    nodes = materialize(
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(min_doc_key.alias("doc"), F.any_value("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    labelled = materialize(
        _with_component_labels(
            nodes.drop("signature"), _find_components(docs, nodes, similarity)
        )
    )
    representatives = lookup_join(
        labelled,
        labelled.groupBy("component").agg(min_doc_key.alias("leader")),
        ["component"],
    )
    keys = rows.select("digest", "doc")
    joined = lookup_join(
        rows.drop("signature"),
        representatives.select("digest", "leader"),
        ["digest"],
        "left",
        like=keys,
    )
    return joined.withColumn("leader", F.coalesce("leader", "doc"))


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    members = _bucket_members(nodes, similarity)
    candidate_nodes = materialize(_filter_to_nodes(nodes.drop("digest"), members))
    signatures = candidate_nodes.select("node", "signature")
    sets, centre_pairs = materialize_all(
        _shingle_sets(docs, candidate_nodes, similarity),
        _pair_with_bucket_centres(members),
    )
    pairs = materialize(centre_pairs.select("node", "other").distinct())
    labels = connected_components(_confirmed(pairs, signatures, sets, similarity))
    unresolved_sets = _filter_to_nodes(
        sets, _cross_component_bucket_members(centre_pairs, labels)
    )
    cross_component_pairs = _cross_component_candidates(
        _with_component_labels(unresolved_sets, labels), similarity
    )
    missed_edges = materialize(
        _confirmed(cross_component_pairs, signatures, unresolved_sets, similarity)
    )
    return (
        labels
        if missed_edges.isEmpty()
        else connected_components(labels.union(missed_edges))
    )


def _filter_to_nodes(df: DataFrame, members: DataFrame) -> DataFrame:
    return df.join(
        broadcast_if_small(materialize(members.select("node").distinct())),
        "node",
        "left_semi",
    )


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(labels), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``node``, ``bucket`` and the bucket size ``count`` for LSH buckets with more than one node."""
    entries = nodes.select(
        "node",
        F.explode(minhash.buckets(F.col("signature"), similarity)).alias("bucket"),
    )
    shared_buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    return materialize(lookup_join(entries, shared_buckets, ["bucket"]))


def _pair_with_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair each non-centre member with its bucket's centre (``other``), the node with the largest total bucket size."""
    with_centrality = members.withColumn(
        "company", F.sum("count").over(Window.partitionBy("node"))
    )
    centres = with_centrality.groupBy("bucket").agg(
        F.max_by("node", F.struct("company", "node")).alias("other")
    )
    return (
        lookup_join(members, materialize(centres), ["bucket"])
        .filter("node != other")
        .drop("count")
    )


def _shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    node_lookup = broadcast_if_small(nodes.select("doc", "node"))
    texts = look_up(
        docs.select("doc_id", "text"),
        document_key(),
        node_lookup,
        lambda match: {"node": match["node"]},
    )
    distinct_texts = texts.filter("node IS NOT NULL").select("node", "text").distinct()
    return distinct_texts.select("node", minhash.shingles(similarity).alias("shingles"))


def _confirmed(
    pairs: DataFrame,
    signatures: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Filter the materialized candidate pairs by signature agreement and then by exact Jaccard similarity."""

    def join_both_sides(candidates: DataFrame, lookup: DataFrame) -> DataFrame:
        with_left = lookup_join(
            candidates, lookup.toDF("node", "ours"), ["node"], "left", PAIRS_PER_SALT
        )
        return lookup_join(
            with_left,
            lookup.toDF("other", "theirs"),
            ["other"],
            "left",
            PAIRS_PER_SALT,
            like=candidates,
        )

    left, right = F.col("ours"), F.col("theirs")
    signature_matches = join_both_sides(pairs, signatures).filter(
        minhash.is_candidate_pair(left, right, similarity)
    )
    meets_threshold = similarity.is_reached(
        F.size(F.array_intersect(left, right)), F.size(left), F.size(right)
    )
    return (
        join_both_sides(materialize(signature_matches.select("node", "other")), sets)
        .filter(meets_threshold)
        .select("node", "other")
    )


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("mixed")


def _cross_component_bucket_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components."""
    bucket_flags = (
        _with_component_labels(members, labels)
        .groupBy("bucket")
        .agg(_has_multiple_components())
    )
    return lookup_join(
        members, materialize(bucket_flags.filter("mixed")), ["bucket"], "left_semi"
    )


def _cross_component_candidates(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find pairs of shingle sets from different components that could meet the similarity threshold.

    With shingles sorted rarest first, the overlap of two sets is bounded by the number remaining in either (``left``),
    counting from their first common shingle. For each shingle, only sets outside its largest component go on the probe
    side of the join, which avoids self-joining a large cluster of near duplicates.
    """
    with_sizes = sets.withColumn("size", F.size("shingles"))
    postings = with_sizes.select(
        "node", "component", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("count"), _has_multiple_components()
    )
    shared_postings = lookup_join(
        postings, materialize(shingle_stats.filter("mixed")), ["shingle"]
    )
    remaining, size = F.col("left"), F.col("size")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    ranked = shared_postings.withColumn(
        "left", F.row_number().over(frequency_window)
    ).drop("count", "mixed")
    prefixes = materialize(
        ranked.filter(similarity.is_reached(remaining, size, remaining))
    )
    largest_components = materialize(
        prefixes.groupBy("shingle", "component")
        .agg(F.count("*").alias("count"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.max_by("component", F.struct("count", "component")).alias("crowd"),
            F.min("size").alias("least_size"),
        )
    )
    is_probe = (F.col("component") != F.col("crowd")) & similarity.is_reached(
        remaining, size, F.col("least_size")
    )
    probes = materialize(
        lookup_join(prefixes, largest_components, ["shingle"])
        .filter(is_probe)
        .select(prefixes.columns)
    )
    prefix_index = prefixes.toDF(
        "shingle", "other", "other_component", "other_size", "other_left"
    )
    can_meet_threshold = similarity.is_reached(
        F.least("left", "other_left"), size, F.col("other_size")
    )
    pairs = pair_join(probes, prefix_index, ["shingle"], PAIRS_PER_SALT).filter(
        "component != other_component"
    )
    canonical_pairs = pairs.filter(can_meet_threshold).select(
        F.greatest("node", "other"), F.least("node", "other")
    )
    return materialize(canonical_pairs.toDF("node", "other").distinct())
