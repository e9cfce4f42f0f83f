"""Near-duplicate detection using MinHash LSH, with candidates verified against full shingle sets.

1. Documents with identical sets collapse into one *node*, so exact duplicates add no further work.
2. Each bucket of n members generates a star graph: n - 1 candidate edges to its most representative member.
3. Candidate edges are verified against the full sets, and verified edges merge nodes into clusters.
4. A star misses an edge between two members that are both dissimilar to the center. Nodes in buckets that still
   span multiple clusters therefore go through an exact, prefix-filtered search for edges to other clusters.

No step generates all pairs within a bucket or cluster, and no step drops any members.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    struct,
)

from tallyweave.llm.clusters import merge_clusters
from tallyweave.llm.columns import columns_except
from tallyweave.llm.minhash import MinHash
from tallyweave.operators.grouping import count_by, join_skewed_lookup
from tallyweave.sources.scratch import materialize, materialize_with_count

_MAY_LINK = "a <> b and size <= partner_reach and partner_size <= reach"


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), percent: int = 80
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are connected if their word shingle sets, after ASCII lowercasing, have a Jaccard similarity of
    at least ``percent``. ``component_id`` is the minimum id in the connected component, and that document is kept.

    Documents with no words or a null id never match and are always kept. Rows with the same id are treated as
    one document, and each receives that document's result.
    """
    summaries = materialize(minhash.summaries(docs))
    representatives = (
        summaries.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    doc_nodes = join_skewed_lookup(
        summaries, representatives, ["digest"], "left"
    ).withColumn("node", expr("nvl2(doc_id, node, null)"))
    members = materialize(_find_shared_buckets(doc_nodes.filter("doc_id = node")))
    nodes = materialize(
        members.groupBy("node").agg(F.sum(col("n") - 1).alias("company"))
    )
    members = materialize(_with_bucket_centres(members, nodes))

    candidate_ids = nodes.selectExpr("node as doc_id").hint("shuffle_hash")
    sets = materialize(
        minhash.sets(
            docs.select("doc_id", "text").join(candidate_ids, "doc_id", "left_semi")
        )
    )

    star_edges = members.filter(f"node <> centre and sizes_agree >= {percent}")
    star_edges = star_edges.selectExpr(
        "node", "centre as partner", "node as a", "centre as b"
    )
    clusters = merge_clusters(
        nodes.selectExpr("node", "node as cluster"),
        _confirmed(star_edges, sets, percent),
    )
    clusters = _add_missed_links(
        clusters, _find_unresolved_nodes(members, clusters), sets, percent
    )

    min_ids = clusters.groupBy("cluster").agg(F.min("node").alias("least"))
    clustered_docs = join_skewed_lookup(
        doc_nodes, join_skewed_lookup(clusters, min_ids, ["cluster"]), ["node"], "left"
    )
    component_id = coalesce("least", "node", "doc_id")
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return clustered_docs.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), percent: int = 80
) -> DataFrame:
    """Deduplicate ``docs`` using :func:`near_duplicate_groups`, keeping one row per group and all null-id rows."""
    groups = near_duplicate_groups(docs, minhash, percent).filter("doc_id is not null")
    id_stats = groups.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    duplicates = materialize(id_stats.filter("not kept or n > 1"))
    deduplicated = docs.join(
        duplicates.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti"
    )
    if not (repeated_ids := duplicates.filter("kept").select("doc_id")).isEmpty():
        deduplicated = deduplicated.union(
            docs.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        )
    return deduplicated.select(*columns_except(docs))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, n_shingles, n)`` for members of multi-node buckets, where ``n`` is the bucket size."""
    entries = nodes.select(explode("buckets").alias("bucket"), "node", "n_shingles")
    return join_skewed_lookup(
        entries, count_by(entries, ["bucket"]).filter("n > 1"), ["bucket"]
    )


def _with_bucket_centres(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, centre, sizes_agree)``, where ``centre`` is the bucket's most representative member.

    The center is the member with the most collisions (``company``) across all its buckets. Among edited copies
    this is the original, which they resemble more than they do each other. ``sizes_agree`` is the smaller set's
    size as a percentage of the larger's, an upper bound on their Jaccard similarity.
    """
    center = F.max(struct("company", "node", "n_shingles")).alias("centre")
    centers = members.join(nodes, "node").groupBy("bucket").agg(center)
    size_ratio_sql = "100 * least(n_shingles, centre.n_shingles) div greatest(n_shingles, centre.n_shingles)"
    with_centers = join_skewed_lookup(members, centers, ["bucket"])
    return with_centers.selectExpr(
        "bucket", "node", "centre.node as centre", f"{size_ratio_sql} as sizes_agree"
    )


def _confirmed(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return cluster pairs ``(a, b)`` for candidates ``(node, partner, a, b)`` whose full sets meet the threshold."""
    with_node_set = join_skewed_lookup(
        candidates.select("node", "partner", "a", "b").distinct(),
        sets.toDF("node", "own"),
        ["node"],
    )
    with_both_sets = join_skewed_lookup(
        with_node_set, sets.toDF("partner", "other"), ["partner"]
    )
    overlap = F.size(array_intersect("own", "other")).cast("bigint")
    return with_both_sets.filter(
        F.size("other") <= _max_match_size(overlap, F.size("own"), percent)
    ).select("a", "b")


def _max_match_size(overlap: Column, size: Column, percent: int) -> Column:
    """Return the largest set size that meets the Jaccard threshold against a set of ``size``, given ``overlap``."""
    return floor(overlap * (100 + percent) / percent) - size


def _find_unresolved_nodes(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``(node, cluster)`` for each bucket's non-center members if they span multiple clusters."""
    clustered_members = members.filter("node <> centre").join(clusters, "node")
    split_buckets = (
        clustered_members.groupBy("bucket")
        .agg(expr("min(cluster) < max(cluster) as divided"))
        .filter("divided")
    )
    return (
        join_skewed_lookup(clustered_members, split_buckets, ["bucket"], "left_semi")
        .select("node", "cluster")
        .distinct()
    )


def _add_missed_links(
    clusters: DataFrame, unresolved_nodes: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Merge all clusters connected by an edge between two ``unresolved_nodes``.

    Each prefix shingle first generates a star centered on its node with the largest ``reach``. Clusters that remain
    separate are joined as one row per shingle and cluster, and their nodes are compared only where the size bounds
    still allow a match.
    """
    unresolved_sets = materialize(
        sets.toDF("node", "shingles").join(unresolved_nodes, "node")
    )
    prefixes, n_prefix_rows = materialize_with_count(
        _prefix_shingles(unresolved_sets, percent).withColumnRenamed("cluster", "a")
    )
    if not n_prefix_rows:
        return clusters
    sets = unresolved_sets.drop("cluster")
    best_partner = F.max(struct("partner_reach", "partner", "partner_size", "b")).alias(
        "best"
    )
    centers = (
        _filter_index_prefix(prefixes)
        .groupBy("shingle")
        .agg(best_partner)
        .select("shingle", "best.*")
    )
    clusters = merge_clusters(
        clusters,
        _confirmed(
            join_skewed_lookup(prefixes, centers, ["shingle"]).filter(_MAY_LINK),
            sets,
            percent,
        ),
    )

    prefixes = materialize(prefixes.drop("a").join(clusters.toDF("node", "a"), "node"))
    bounds = prefixes.groupBy("shingle", "a").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    partner_bounds = bounds.filter("reach >= size").toDF(
        "shingle", "b", "partner_size", "partner_reach"
    )
    cluster_pairs = (
        join_skewed_lookup(bounds, partner_bounds, ["shingle"])
        .filter(_MAY_LINK)
        .drop("partner_size", "partner_reach")
    )
    candidate_partners = (
        join_skewed_lookup(
            cluster_pairs, _filter_index_prefix(prefixes), ["shingle", "b"]
        )
        .filter(_MAY_LINK)
        .drop("size", "reach")
    )
    node_pairs = join_skewed_lookup(candidate_partners, prefixes, ["shingle", "a"])
    node_pairs = node_pairs.filter(
        f"{_MAY_LINK} and (partner_size, partner) < (size, node)"
    )
    return merge_clusters(clusters, _confirmed(node_pairs, sets, percent))


def _filter_index_prefix(prefixes: DataFrame) -> DataFrame:
    """Select rows that can be the smaller set in a matching pair, which requires ``reach >= size``."""
    return prefixes.filter("reach >= size").selectExpr(
        "shingle",
        "node as partner",
        "a as b",
        "size as partner_size",
        "reach as partner_reach",
    )


def _prefix_shingles(nodes: DataFrame, percent: int) -> DataFrame:
    """Return ``(shingle, node, cluster, size, reach)`` for shingles that can be the rarest in a cross-cluster match.

    Applies prefix and positional filtering (Xiao et al., "Efficient similarity joins for near duplicate detection").
    If a shingle is the rarest that two sets share, their overlap is limited to it and more frequent shingles.
    ``reach`` is the largest partner size for which that overlap meets the threshold. Texts that share only
    boilerplate produce no rows.
    """
    postings = nodes.select(
        explode("shingles").alias("shingle"),
        "node",
        "cluster",
        F.size("shingles").alias("size"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("n"), expr("min(cluster) < max(cluster) as crosses")
    )
    cross_cluster_postings = join_skewed_lookup(
        postings, shingle_stats.filter("crosses"), ["shingle"]
    )

    frequency_window = Window.partitionBy("node").orderBy(desc("n"), "shingle")
    max_overlap = dense_rank().over(frequency_window).cast("bigint")
    max_partner_size = _max_match_size(max_overlap, col("size"), percent).alias("reach")
    return cross_cluster_postings.select(
        "shingle", "node", "cluster", "size", max_partner_size
    ).filter(f"100 * reach >= {percent} * size")
