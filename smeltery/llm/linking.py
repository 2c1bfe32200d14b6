"""Cluster texts from candidate buckets by verified Jaccard similarity.

The result is the same as verifying every pair in every bucket, without generating all those pairs:

1. Identical shingle sets are deduplicated to one representative.
2. Members of hot buckets are rebucketed by their rarest shingles. This separates texts that share
   only boilerplate, and the prefix filtering principle guarantees that no similar pair is lost.
3. Each bucket's members are compared with one pivot. A bucket is resolved once its other members
   are in one cluster, so a group of near-duplicates costs a few comparisons per member.
4. In unresolved buckets, only members of different clusters are compared: pairwise if the bucket
   has few outsiders (members outside its largest cluster), and otherwise in blocks of bounded size.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from smeltery.llm.buckets import (
    HOT_BUCKET_THRESHOLD,
    exclude_first_per_key,
    find_bucket_collisions,
)
from smeltery.llm.components import connected_components, with_component
from smeltery.llm.rare_shingles import bucket_by_rarest_shingles
from smeltery.llm.similarity import (
    JaccardSimilarity,
    find_edges_between_blocks,
    filter_similar_pairs,
)
from smeltery.storage.scratch import materialize_lookup, materialize

# Adds each node's `text` to rows with a `node` column. May return duplicate rows.
TextLookup = Callable[[DataFrame], DataFrame]
# Prefilters (`node`, `other`) pairs. Must only drop pairs that cannot be similar.
PairFilter = Callable[[DataFrame], DataFrame]

# Pivot rounds continue while the average comparisons per member exceed the first value and each
# round cuts the remaining pairs to below the second, as a fraction of the previous count.
_MANY_PARTNERS, _WORTHWHILE_SHRINK = 4096, 0.7
# Target number of shingles per block, and the minimum number that each text counts as.
_BLOCK_SHINGLES, _LEAST_SHINGLES = 2**16, 2**7
_PAIRS_PER_SHARE = 2**8
_MEMBER_COLUMNS = "node", "size", "reach", "component"


def explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two rows, each with the `pair` struct and one endpoint as `node`."""
    endpoint_columns = "node", "other"
    return pairs.select(
        struct(*endpoint_columns).alias("pair"),
        explode(array(*endpoint_columns)).alias("node"),
    )


def look_up_pair_nodes(
    pairs: DataFrame, lookup_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return `explode_pair_nodes(pairs)` with the columns that `lookup_fn` adds for each `node`.

    A pivot appears in one pair per member of its group, which skews the join: a single task would
    emit its text for every pair. Such hot nodes are looked up once, their pairs are salted, and
    the lookup result is replicated for each salt value.
    """
    endpoints = explode_pair_nodes(materialize(pairs))
    num_salts = ceil(count("*") / _PAIRS_PER_SHARE).alias("shares")
    hot_nodes = materialize_lookup(
        endpoints.groupBy("node").agg(num_salts).filter("shares > 1")
    )
    if hot_nodes.isEmpty():
        return lookup_fn(endpoints)
    replicated = lookup_fn(hot_nodes).withColumn(
        "share", explode(sequence(lit(1), "shares"))
    )
    salted = endpoints.join(hot_nodes, "node").withColumn(
        "share", pmod(xxhash64("pair"), "shares") + 1
    )
    # The join has small inputs but a large output, so Spark must not coalesce or broadcast it.
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["node", "share"]
    hot_endpoints = (
        salted.repartition(num_partitions, *join_keys)
        .hint("merge")
        .join(replicated, join_keys)
        .drop("share", "shares")
    )
    return lookup_fn(endpoints.join(hot_nodes, "node", "left_anti")).unionByName(
        hot_endpoints
    )


@dataclass(frozen=True)
class SimilarityLinker:
    """Finds similar texts among `items`.

    `items` is a materialized DataFrame with a unique `node`, the `size` and `digest` of its shingle
    set, and the `buckets` it belongs to.
    """

    items: DataFrame
    with_texts: TextLookup
    similarity: JaccardSimilarity
    screen: PairFilter | None = None

    def components(self) -> DataFrame:
        """Map each `node` to its `component`, the smallest node reachable through similar pairs.

        The smallest node of each component is omitted from the result.
        """
        components, members = self._copies_and_members()
        pivot_order = col("size")
        previous_pairs = float("inf")
        while True:
            pairs, members = _pair_with_pivots(members, pivot_order, self.similarity)
            components = connected_components(components.union(self._verified(pairs)))
            unresolved = _find_unresolved_members(members, components)
            num_unresolved, remaining_pairs, max_outsiders = unresolved.agg(
                count("*"), F.sum(col("outsiders").cast("double")), F.max("outsiders")
            ).first()
            if not num_unresolved:
                return components
            if (
                not _MANY_PARTNERS * num_unresolved
                < remaining_pairs
                < _WORTHWHILE_SHRINK * previous_pairs
            ):
                break
            members = unresolved.select(*members.columns)
            pivot_order = xxhash64("bucket", "node")
            previous_pairs = remaining_pairs

        edges = self._links_by_pairs(unresolved)
        if max_outsiders > HOT_BUCKET_THRESHOLD:
            edges = materialize(edges).union(
                self._links_by_blocks(unresolved, spanning=True)
            )
        return connected_components(components.union(edges))

    def all_links(self) -> DataFrame:
        """Return every similar pair of distinct sets as (`node`, `other`), each set's smallest node.

        Pivots can't be used to skip comparisons here, so `n` near-duplicates produce
        `n * (n - 1) / 2` rows.
        """
        duplicates, members = self._copies_and_members()
        unresolved = _find_unresolved_members(members, duplicates)
        block_edges = self._links_by_blocks(unresolved, spanning=False)
        return self._links_by_pairs(unresolved).union(block_edges).distinct()

    def _copies_and_members(self) -> tuple[DataFrame, DataFrame]:
        """Deduplicate nodes with identical shingle sets.

        Returns a mapping from each duplicate to the first node with its set, and the bucket
        memberships of the remaining nodes.
        """
        duplicates = materialize(
            exclude_first_per_key(self.items, "digest", "node").select("node", "first")
        )
        representatives = self.items.join(
            materialize_lookup(duplicates), "node", "left_anti"
        )
        postings = representatives.select(
            "node", "size", explode("buckets").alias("bucket")
        )
        collisions = materialize(find_bucket_collisions(postings, "node"))
        return duplicates.toDF("node", "component"), _prune_postings(
            collisions, self.with_texts, self.similarity
        )

    def _links_by_pairs(self, unresolved: DataFrame) -> DataFrame:
        """Find edges in buckets with few outsiders by pairing each outsider with every member."""
        members = unresolved.filter(col("outsiders") <= HOT_BUCKET_THRESHOLD)
        others = members.select("bucket", struct(*_MEMBER_COLUMNS).alias("other"))
        candidates = members.filter("is_outsider").join(others, "bucket")
        return self._verified(_filter_candidate_pairs(candidates, self.similarity))

    def _links_by_blocks(self, unresolved: DataFrame, spanning: bool) -> DataFrame:
        block_pairs = _build_block_pairs(
            unresolved.filter(col("outsiders") > HOT_BUCKET_THRESHOLD), self.with_texts
        )
        return find_edges_between_blocks(block_pairs, self.similarity, spanning)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        endpoints = look_up_pair_nodes(
            self.screen(pairs) if self.screen else pairs, self.with_texts
        )
        text_pairs = endpoints.groupBy("pair").agg(
            F.min("text").alias("left"), F.max("text").alias("right")
        )
        return filter_similar_pairs(text_pairs, self.similarity)


def _prune_postings(
    postings: DataFrame, with_texts: TextLookup, similarity: JaccardSimilarity
) -> DataFrame:
    """Rebucket the members of hot buckets and return all members with their `reach`.

    `reach` is an upper bound on the number of shingles shared by a pair matched in that bucket.
    """
    hot_texts = with_texts(postings.filter("crowded").select("node").distinct())
    rebucketed = bucket_by_rarest_shingles(hot_texts, similarity)
    regular_postings = postings.filter("NOT crowded").selectExpr(
        "bucket", "node", "size", "size AS reach"
    )
    return materialize(regular_postings.union(rebucketed)).withColumn(
        "component", col("node")
    )


def _pair_with_pivots(
    members: DataFrame, order: Column, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs with each bucket's pivot, and the members that remain to be compared.

    The pivot is the bucket's first member by `order`. Members that can't reach the similarity
    threshold even against a set of the bucket's smallest size are dropped.
    """
    pivots = members.groupBy("bucket").agg(
        F.min(struct(order.alias("order"), *_MEMBER_COLUMNS)).alias("pivot"),
        F.min("size").alias("smallest"),
    )
    non_pivots = materialize(
        members.join(materialize(pivots), "bucket")
        .filter(col("node") != col("pivot.node"))
        .filter(similarity.reached(col("reach"), col("size") + col("smallest")))
        .select(*members.columns, col("pivot").dropFields("order").alias("other"))
    )
    return _filter_candidate_pairs(non_pivots, similarity), non_pivots.drop("other")


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters.

    Each row has its bucket's counts of `members` and `outsiders` (members outside the bucket's
    largest cluster) and an `is_outsider` flag.
    """
    labelled = with_component(members.drop("component"), materialize_lookup(components))
    cluster_sizes = labelled.groupBy("bucket", "component").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.sum("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        max_by("component", "count").alias("largest"),
    )
    unresolved = labelled.join(
        materialize_lookup(bucket_stats.filter("outsiders > 0")), "bucket"
    )
    is_outsider = col("component") != col("largest")
    return materialize(
        unresolved.withColumn("is_outsider", is_outsider).drop("largest")
    )


def _build_block_pairs(unresolved: DataFrame, with_texts: TextLookup) -> DataFrame:
    """Return the pairs of text blocks (`left`, `right`) that hold an outsider and a member of its bucket.

    Each text is assigned to one block, based on its largest bucket and whether it is an outsider
    there, so the many buckets of a near-duplicate group map to the same few block pairs.
    """
    primary_buckets = unresolved.groupBy("node", "size", "component").agg(
        F.max(struct("members", "bucket", "is_outsider", "outsiders")).alias("home")
    )
    primary_bucket = col("home")
    group_size = when(
        primary_bucket["is_outsider"], primary_bucket["outsiders"]
    ).otherwise(primary_bucket["members"])
    num_blocks = ceil(
        group_size * greatest("size", lit(_LEAST_SHINGLES)) / _BLOCK_SHINGLES
    )
    block_id = xxhash64(primary_bucket, pmod(xxhash64("node"), num_blocks)).alias(
        "block"
    )
    block_assignments = materialize(
        primary_buckets.select("node", "component", block_id)
    )

    bucket_blocks = materialize(
        unresolved.join(materialize_lookup(block_assignments), "node")
        .groupBy("bucket", "block")
        .agg(bool_or("is_outsider").alias("has_outsider"))
    )
    other_blocks = bucket_blocks.select("bucket", col("block").alias("other"))
    ordered_ids = least("block", "other").alias("a"), greatest("block", "other").alias(
        "b"
    )
    pairs = (
        bucket_blocks.filter("has_outsider")
        .join(other_blocks, "bucket")
        .select(*ordered_ids)
        .distinct()
    )
    block_texts = collect_set(struct("component", "text"))
    # Rebalancing lets Spark split a skewed block's many pairs across tasks.
    blocks = (
        with_texts(block_assignments)
        .groupBy("block")
        .agg(block_texts.alias("texts"))
        .hint("rebalance")
    )
    joined = pairs.join(blocks.toDF("a", "left"), "a").join(
        blocks.toDF("b", "right"), "b"
    )
    return joined.select("left", "right")


def _filter_candidate_pairs(
    candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the distinct pairs of a member and its `other` struct that could merge two clusters."""
    max_overlap = least("reach", "other.reach")
    endpoint_columns = ("node", "other.node")
    return (
        candidates.filter(col("component") != col("other.component"))
        .filter(similarity.reached(max_overlap, col("size") + col("other.size")))
        .select(
            greatest(*endpoint_columns).alias("node"),
            least(*endpoint_columns).alias("other"),
        )
        .distinct()
    )
