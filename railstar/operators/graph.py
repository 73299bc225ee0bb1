"""Iterative graph algorithms on edge lists with ``source`` and ``target`` columns.

Each iteration runs a few joins and aggregations and checkpoints its result to shared storage, so
losing an executor recomputes at most one step. Checkpoints also give Spark accurate sizes: it
broadcasts results below its threshold and shuffles the rest, splitting skewed keys.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstar import files
from railstar.operators.sizing import fits_broadcast
from railstar.workspace import intermediate_results, materialize, get_checkpoint_dir

LINKS_PER_BLOCK = 1_000_000
CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``label`` that uniquely identifies its connected component.

    A node with only a self-loop forms its own component. Edges containing a null are ignored.

    Each iteration maps every node to its minimum-hash neighbour, follows that mapping twice, and
    contracts nodes with the same label, keeping the edges between different labels. The graph
    shrinks each time, and hash ordering keeps the iteration count logarithmic even on long chains.
    """
    with intermediate_results(edges.sparkSession) as checkpoint:
        edges, mappings = checkpoint(_to_undirected(edges.dropna())), []
        while not mappings or not edges.isEmpty():
            min_neighbours = checkpoint(_label_by_min_neighbour(edges))
            mappings.append(
                checkpoint(_relabel(min_neighbours, "label", min_neighbours))
            )
            contracted = _relabel(
                _relabel(edges, "source", mappings[-1]), "target", mappings[-1]
            )
            edges = checkpoint(_to_undirected(contracted.filter("source != target")))
        # Compose the mappings in reverse, smallest first, so that each is joined only once.
        labels = mappings.pop()
        for mapping in reversed(mappings):
            labels = _relabel(mapping, "label", labels)
        return materialize(labels)


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    return edges.selectExpr(*endpoints).distinct()


def _label_by_min_neighbour(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    ranked = (
        F.expr(f"struct(xxhash64({name}) AS rank, {name} AS node)")
        for name in endpoints
    )
    candidates = edges.select(
        F.explode(F.array(*endpoints)).alias("node"), F.least(*ranked).alias("first")
    )
    return candidates.groupBy("node").agg(F.expr("min(first).node AS label"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.selectExpr(f"node AS {column}", "label AS _label")
    relabelled = df.join(lookup, column, "left")
    return relabelled.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )


def shortest_path_costs(
    start_nodes: DataFrame, expand_frontier: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute the minimum ``cost`` of every ``node`` reachable from ``start_nodes``.

    ``expand_frontier`` takes the nodes whose cost just improved and returns a candidate ``cost``
    for each ``node`` one hop away. Iteration stops when no cost improves. Edges are implicit, so
    they can far outnumber the rows that define them.

    The frontier is written to its own partition, so Spark can broadcast it whenever it is small,
    regardless of how many nodes have been visited.
    """
    spark = start_nodes.sparkSession
    best_costs = start_nodes.select("node", "cost", F.lit(True).alias("improved"))
    with files.staging_folder(spark, get_checkpoint_dir(spark)) as folder:
        for path in (f"{folder}/{step}" for step in count()):
            best_costs.write.partitionBy("improved").parquet(path)
            reader = spark.read.schema(best_costs.drop("improved").schema)
            known_costs = reader.parquet(path).select("node", "cost")
            if not files.exists(spark, f"{path}/improved=true"):
                return materialize(known_costs)
            candidates = expand_frontier(reader.parquet(f"{path}/improved=true"))
            known_costs = known_costs.withColumn("known", F.col("cost"))
            best_costs = (
                known_costs.unionByName(candidates, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.min("cost").alias("cost"),
                    (~F.min("cost").eqNullSafe(F.min("known"))).alias("improved"),
                )
            )


def page_rank(
    edges: DataFrame,
    *,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_block: int = LINKS_PER_BLOCK,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from distinct edges weighted by ``weight``.

    Scores start uniform and always sum to 1; dangling nodes distribute their score evenly to all
    nodes. Teleport and dangling mass pass through a virtual teleport node, so each iteration is one
    join and one sum, with no global total to collect. Nodes with more than ``links_per_block``
    outgoing edges are salted into multiple blocks for the join.
    """
    with intermediate_results(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges)
        nodes = checkpoint(_compute_outflows(edges, damping, links_per_block))
        num_nodes, mean_teleport_prob = nodes.agg(F.count("*"), F.avg("leak")).first()
        if num_nodes == 0:
            return materialize(nodes.select("node", F.lit(0.0).alias("score")))
        teleport_blocks = -(-num_nodes // links_per_block)
        transitions = checkpoint(
            _build_transitions(edges, nodes, num_nodes, damping, teleport_blocks)
        )

        one_row = nodes.sparkSession.range(1, numPartitions=1)
        teleport_node = one_row.select(
            F.lit(None), F.lit(teleport_blocks), F.lit(mean_teleport_prob)
        )
        scores = nodes.select(
            "node", "blocks", F.lit(1 / num_nodes).alias("score")
        ).union(teleport_node)
        scores = scores.withColumn("node", F.struct("node"))
        join_hint = "broadcast" if fits_broadcast(nodes) else "merge"
        for iteration in range(1, iterations + 1):
            scores = _propagate_scores(
                scores, transitions, join_hint, split=teleport_blocks > 1
            )
            if iteration % CHECKPOINT_INTERVAL == 0 and iteration < iterations:
                scores = checkpoint(scores)
        return materialize(scores.select("node.node", "score").dropna(subset="node"))


def _compute_outflows(
    edges: DataFrame, damping: float, links_per_block: int
) -> DataFrame:
    """Compute each node's outgoing weight, block count and teleport probability (``leak``)."""
    endpoints = edges.select(F.col("source").alias("node"), "weight").unionByName(
        edges.select(F.col("target").alias("node")), allowMissingColumns=True
    )
    return endpoints.groupBy("node").agg(
        F.sum("weight").alias("outflow"),
        F.greatest(F.ceil(F.count("weight") / links_per_block), F.lit(1)).alias(
            "blocks"
        ),
        F.when(F.count("weight") == 0, 1.0).otherwise(1 - damping).alias("leak"),
    )


def _build_transitions(
    edges: DataFrame,
    nodes: DataFrame,
    num_nodes: int,
    damping: float,
    teleport_blocks: int,
) -> DataFrame:
    """Build the transition weights between nodes, including the virtual teleport node (null).

    The teleport node holds the mass to be redistributed in the next iteration. It is updated along
    with the other nodes by receiving each share scaled by its target's teleport probability.
    """
    sources = nodes.select(
        F.col("node").alias("source"), "outflow", F.col("blocks").alias("split")
    )
    targets = nodes.select(F.col("node").alias("target"), "blocks", "leak")
    edge_transitions = (
        edges.join(sources, "source")
        .join(targets, "target")
        .withColumn("share", damping * F.col("weight") / F.col("outflow"))
    )
    from_teleport = targets.withColumns(
        {"split": F.lit(teleport_blocks), "share": F.lit(1 / num_nodes)}
    )
    to_nodes = edge_transitions.unionByName(from_teleport, allowMissingColumns=True)
    to_teleport = to_nodes.groupBy("source", "split").agg(
        F.lit(teleport_blocks).alias("blocks"),
        F.sum(F.col("share") * F.col("leak")).alias("share"),
    )
    # Wrap node IDs in a struct so that the teleport node's null ID works as a join key.
    return to_nodes.unionByName(to_teleport, allowMissingColumns=True).select(
        F.struct(F.col("source").alias("node")).alias("node"),
        F.pmod(F.xxhash64("target"), "split").alias("block"),
        F.struct(F.col("target").alias("node")).alias("target"),
        F.col("blocks").alias("target_blocks"),
        "share",
    )


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, join_hint: str, *, split: bool
) -> DataFrame:
    if split:
        scores = scores.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
    contributions = transitions.join(
        scores.hint(join_hint), ["node", "block"] if split else "node"
    )
    return contributions.groupBy(F.col("target").alias("node")).agg(
        F.max("target_blocks").alias("blocks"),
        F.sum(F.col("score") * F.col("share")).alias("score"),
    )
