"""Connected components using union-find within partitions and pointer jumping across them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODES_PER_FOREST = 500_000


def find_component_roots(
    edges: DataFrame,
    save: Callable[[DataFrame], DataFrame],
    *,
    nodes_per_forest: int = NODES_PER_FOREST,
) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest id in its connected component.

    ``edges`` has two id columns. Each iteration runs union-find on the existing partitions, which
    reduces skew from high-degree nodes, and again after repartitioning by node. Each edge is then
    redirected to its root's parent. These are the small-star and large-star steps of Kiveris et al.
    (2014): the edge count never grows, and a chain converges in logarithmically many iterations.
    No task holds more than twice ``nodes_per_forest`` nodes.
    """

    def run_local_union_find(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            lambda batches: _build_forests(batches, nodes_per_forest),
            "node long, root long",
        )

    while True:
        forest_df = save(
            run_local_union_find(
                run_local_union_find(edges)
                .repartition("node")
                .sortWithinPartitions("node")
            )
        )
        parents_df = save(
            forest_df.groupBy("node").agg(
                F.min("root").alias("parent"),
                (F.min("root") < F.max("root")).alias("torn"),
            )
        )
        jumps_df = forest_df.join(
            parents_df.select(F.col("node").alias("root"), "parent"), "root", "left"
        )
        unconverged_df = (
            parents_df.filter("torn")
            .select("node")
            .union(jumps_df.dropna().select("node"))
        )
        if unconverged_df.count() == 0:
            return parents_df.select("node", F.col("parent").alias("root"))
        edges = jumps_df.select("node", F.coalesce("parent", "root").alias("root"))


def _build_forests(
    batches: Iterator[pa.RecordBatch], flush_threshold: int
) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        root = node
        while root in parents:
            root = parents[root]
        while node != root:
            parents[node], node = root, parents[node]
        return root

    def flush() -> pa.RecordBatch:
        nodes = list(parents)
        columns = [pa.array(ids, pa.int64()) for ids in (nodes, list(map(find, nodes)))]
        parents.clear()
        return pa.record_batch(columns, ["node", "root"])

    previous_node = None
    for batch in batches:
        for node, neighbor in zip(*(column.to_pylist() for column in batch.columns)):
            # Keep a node's edges in the same forest where possible, or they might never be merged.
            if len(parents) >= (
                2 * flush_threshold if node == previous_node else flush_threshold
            ):
                yield flush()
            min_root, max_root = sorted((find(node), find(neighbor)))
            if min_root != max_root:
                parents[max_root] = min_root
            previous_node = node
    yield flush()
