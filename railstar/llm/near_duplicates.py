"""Near-duplicate detection using SuperMinHash LSH, exact Jaccard verification and union-find.

Buckets are never truncated, collected into a single task or expanded into all pairs:

1. Documents with identical shingle sets are deduplicated into a single node.
2. The member with the most bucket collisions becomes the bucket's leader, and every other member
   (follower) is verified against it. A near-duplicate group costs about one comparison per member.
3. Buckets whose followers all end up in one group need no further work. Followers in the remaining
   buckets go through an exact prefix filter that generates only cross-group candidate pairs.

To handle skew, groups are reduced with partial aggregation and materialized before being joined
back, so adaptive query execution can split joins on a hot set, bucket, leader or shingle.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railstar.llm.batches import map_texts
from railstar.llm.frames import (
    hint_lookup_join,
    select_inputs,
    select_with_passthrough,
    restore_with_results,
)
from railstar.llm.minhash import LshBanding, compute_shingle_sets, compute_signatures
from railstar.llm.union_find import find_component_roots
from railstar.workspace import intermediate_results, materialize

Materializer = Callable[[DataFrame], DataFrame]


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per integer ID with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum
    ID in the component) and ``kept`` (whether this document has that ID).

    Two documents are connected if the Jaccard similarity of their word shingle sets is at least
    ``threshold``. Every edge is verified on the full sets, regardless of text length. The LSH false
    negative rate is at most ``miss_rate`` at the threshold, and much lower for more similar pairs.

    Null, empty and blank texts have no shingles and never match. Rows with a null ID are dropped.
    Rows with the same ID are deduplicated, keeping the text with the highest hash. Other columns
    are ignored. Empty input produces an empty DataFrame.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must be in (0, 1] and a shingle needs a word")
    similarity = Fraction(threshold).limit_denominator(10**6)
    texts = select_inputs(docs, node=id_column, text=text_column).dropna(subset="node")
    texts = texts.withColumn("node", F.col("node").cast("long"))

    with intermediate_results(docs.sparkSession) as save:
        sketch = _compute_sketch(
            shingle_words, LshBanding.for_threshold(threshold, miss_rate)
        )
        sketches = save(_deduplicate_by_node(texts, sketch).select("node", "value.*"))
        distinct_sketches = save(
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("node").alias("node"), F.first("buckets").alias("buckets"))
        )
        followers = save(_get_bucket_followers(distinct_sketches, save))
        shingle_sets = save(
            _compute_candidate_shingles(texts, followers, shingle_words, save)
        )

        edges = save(
            _verified(
                followers.select("node", "leader").distinct(), shingle_sets, similarity
            )
        )
        roots = find_component_roots(edges, save)
        unresolved_sets = save(
            shingle_sets.join(
                _find_nodes_in_mixed_buckets(followers, roots, save), "node"
            )
        )
        if not unresolved_sets.isEmpty():
            candidate_pairs = _find_cross_group_candidates(
                unresolved_sets, similarity, save
            )
            new_edges = save(_verified(candidate_pairs, unresolved_sets, similarity))
            roots = (
                roots
                if new_edges.isEmpty()
                else find_component_roots(roots.union(new_edges), save)
            )

        groups = _with_group(distinct_sketches, roots).select("digest", "group")
        component_id = F.coalesce("group", "node")
        return materialize(
            sketches.join(groups, "digest", "left").select(
                F.col("node").alias("doc_id"),
                F.col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                (component_id == F.col("node")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Keep the rows with the minimum ID in each near-duplicate group, preserving all columns.

    ``options`` are passed to ``find_near_duplicate_groups``. Rows with a null ID are kept, and rows
    with the same ID are kept or dropped together.
    """
    groups = find_near_duplicate_groups(docs, id_column=id_column, **options)
    duplicate_ids = materialize(
        groups.filter("NOT kept").select(F.col("doc_id").alias("id"))
    )
    deduplicated = select_with_passthrough(docs, id=id_column).join(
        hint_lookup_join(duplicate_ids), "id", "left_anti"
    )
    return restore_with_results(docs, deduplicated, {})


def _deduplicate_by_node(texts: DataFrame, value: Column) -> DataFrame:
    versions = texts.select(
        "node", value.alias("value"), F.xxhash64("text").alias("version")
    )
    return versions.groupBy("node").agg(F.max_by("value", "version").alias("value"))


def _compute_sketch(shingle_words: int, banding: LshBanding) -> Column:
    def sketch_batch(texts: list[str]) -> list[tuple]:
        shingle_sets = compute_shingle_sets(texts, shingle_words)
        buckets = banding.buckets(compute_signatures(shingle_sets))
        return [
            (len(hashes), xxhash.xxh3_128_digest(hashes), keys)
            for hashes, keys in zip(shingle_sets, buckets)
        ]

    return map_texts(
        "text", sketch_batch, "struct<size: long, digest: binary, buckets: array<long>>"
    )


def _get_bucket_followers(
    distinct_sketches: DataFrame, save: Materializer
) -> DataFrame:
    """Return each non-leader ``node`` with its ``bucket`` and that bucket's ``leader``."""
    postings = distinct_sketches.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = save(postings.groupBy("bucket").count().filter("count > 1"))
    collision_score = F.sum("count").over(Window.partitionBy("node"))
    members = save(
        postings.join(shared_buckets, "bucket")
        .withColumn("company", collision_score)
        .drop("count")
    )
    leader_node = F.min_by("node", F.struct(-F.col("company"), "node"))
    leaders = save(members.groupBy("bucket").agg(leader_node.alias("leader")))
    return members.join(leaders, "bucket").filter("node != leader").drop("company")


def _compute_candidate_shingles(
    texts: DataFrame, followers: DataFrame, shingle_words: int, save: Materializer
) -> DataFrame:
    """Compute ``shingles`` only for nodes that share a bucket, as they are larger than the texts."""
    candidate_nodes = save(
        followers.select(F.explode(F.array("node", "leader")).alias("node")).distinct()
    )
    candidate_texts = _deduplicate_by_node(
        texts.join(hint_lookup_join(candidate_nodes), "node", "left_semi"),
        F.col("text"),
    )

    def shingle_batch(batch: list[str]) -> list[np.ndarray]:
        return [
            hashes.view(np.int64)
            for hashes in compute_shingle_sets(batch, shingle_words)
        ]

    return candidate_texts.select(
        "node", map_texts("value", shingle_batch, "array<long>").alias("shingles")
    )


def _meets_similarity_threshold(
    overlap: Column, sizes: Column, similarity: Fraction
) -> Column:
    """Check the Jaccard threshold in integer arithmetic; ``sizes`` is the sum of both set sizes."""
    numerator, denominator = similarity.as_integer_ratio()
    return (
        overlap.cast("long") * (numerator + denominator)
        >= sizes.cast("long") * numerator
    )


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the pairs whose shingle sets meet the similarity threshold.

    The second node's set is shuffled once rather than once per pair.
    """
    pairs_with_shingles = (
        pairs.toDF("node", "other")
        .join(sets.select("node", "shingles"), "node")
        .join(sets.selectExpr("node AS other", "shingles AS others"), "other")
    )
    overlap = F.size(F.array_intersect("shingles", "others"))
    is_similar = _meets_similarity_threshold(
        overlap, F.size("shingles") + F.size("others"), similarity
    )
    return pairs_with_shingles.filter(is_similar).select("node", "other")


def _with_group(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "group", F.coalesce("root", "node")
    )


def _find_multi_group_keys(df: DataFrame, key: str) -> DataFrame:
    has_multiple_groups = (F.min("group") < F.max("group")).alias("mixed")
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("count"), has_multiple_groups)
        .filter("mixed")
        .drop("mixed")
    )


def _find_nodes_in_mixed_buckets(
    followers: DataFrame, roots: DataFrame, save: Materializer
) -> DataFrame:
    """Return ``node`` and ``group`` for followers in buckets whose followers span multiple groups."""
    followers_with_group = _with_group(followers, roots)
    mixed_buckets = save(_find_multi_group_keys(followers_with_group, "bucket"))
    return (
        followers_with_group.join(mixed_buckets, "bucket", "left_semi")
        .select("node", "group")
        .distinct()
    )


def _find_cross_group_candidates(
    sets: DataFrame, similarity: Fraction, save: Materializer
) -> DataFrame:
    """Return a superset of the similar cross-group pairs using prefix and positional filtering.

    Only shingles that occur in multiple groups can contribute to a cross-group overlap. With these
    ordered by ascending frequency, the overlap of two sets is bounded by the number of shingles
    remaining in each (``left``) at their first common shingle. Sets that only quote the same
    passage have too few remaining shingles and are pruned before the join.
    """
    postings = sets.select(
        "node",
        "group",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    cross_group_shingles = save(_find_multi_group_keys(postings, "shingle"))
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    position = F.row_number().over(frequency_window)
    ranked = postings.join(cross_group_shingles, "shingle").withColumn("left", position)
    remaining, size = F.col("left"), F.col("size")
    prefixes = save(
        ranked.filter(
            _meets_similarity_threshold(remaining, size + remaining, similarity)
        ).drop("count")
    )

    # The smaller set in a pair can use a shorter prefix because the other set is at least as large.
    index_prefixes = prefixes.filter(
        _meets_similarity_threshold(remaining, 2 * size, similarity)
    )
    index_prefixes = index_prefixes.toDF(
        *(c if c == "shingle" else f"other_{c}" for c in index_prefixes.columns)
    )
    other_remaining = F.col("other_left")
    other_size = F.col("other_size")
    can_match = (other_size <= size) & _meets_similarity_threshold(
        F.least(remaining, other_remaining), size + other_size, similarity
    )
    # Join against per-group summaries first to avoid generating pairs within a large group.
    join_keys = ["shingle", "other_group"]
    group_summaries = save(
        index_prefixes.groupBy(*join_keys).agg(
            F.min(other_size).alias("other_size"),
            F.max(other_remaining).alias("other_left"),
        )
    )
    probes = (
        prefixes.join(group_summaries, "shingle")
        .filter("group != other_group")
        .filter(can_match)
    )
    candidate_pairs = (
        probes.drop("other_size", "other_left")
        .join(index_prefixes, join_keys)
        .filter(can_match)
    )
    node_columns = ("node", "other_node")
    return candidate_pairs.select(
        F.least(*node_columns), F.greatest(*node_columns)
    ).distinct()
