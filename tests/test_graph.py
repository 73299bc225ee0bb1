"""Tests that check the graph algorithms against their textbook versions."""

import random
from collections import defaultdict

import numpy as np
import pytest

from railstar.operators.graph import (
    connected_components,
    shortest_path_costs,
    page_rank,
)
from railstar.sources.inline import create_local_dataframe
from tests.support import assert_rows, get_physical_plan, settings

EDGES_SCHEMA = "source int, target int"
WEIGHTED_EDGES_SCHEMA = f"{EDGES_SCHEMA}, weight int"


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = [(n, n + 1) for n in range(299)]
    star = [(n, 1000) for n in range(1001, 1100)]
    corner_cases = [
        (2000, 2000),
        (2001, 2002),
        (2002, 2001),
        (2001, None),
        (None, 2000),
    ]
    edges_df = create_local_dataframe(spark, chain + star + corner_cases, EDGES_SCHEMA)
    components = defaultdict(list)
    for node, label in connected_components(edges_df).collect():
        components[label].append(node)
    expected = [list(range(300)), list(range(1000, 1100)), [2000], [2001, 2002]]
    assert sorted(map(sorted, components.values())) == expected


def test_shortest_path_prefers_cheaper_multi_hop_path_to_direct_edge(spark):
    edges = [
        (0, 3, 9),
        (0, 1, 1),
        (1, 2, 1),
        (2, 3, 1),
        (3, 4, 0),
        (4, 0, 0),
        (5, 0, 1),
    ]
    edges_df = create_local_dataframe(spark, edges, "node int, target int, price int")

    def expand(frontier_df):
        return frontier_df.join(edges_df, "node").selectExpr(
            "target AS node", "cost + price AS cost"
        )

    costs_df = shortest_path_costs(
        create_local_dataframe(spark, [(0, 0)], "node int, cost int"), expand
    )
    assert_rows(costs_df, [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)])


@pytest.mark.parametrize(
    ("links_per_block", "broadcast_limit"),
    [(1000, "10m"), (4, "-1")],
    ids=["small", "large"],
)
def test_page_rank_with_hub_and_dangling_nodes(spark, links_per_block, broadcast_limit):
    rng, num_nodes = random.Random(1), 30
    weights = {(0, target): 1 for target in range(2, num_nodes)} | {(1, 0): 2}
    for _ in range(40):
        weights[rng.randrange(20), rng.randrange(2, num_nodes)] = rng.randint(1, 9)

    adjacency = np.zeros((num_nodes, num_nodes))
    for edge, weight in weights.items():
        adjacency[edge] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        expected = 0.15 / num_nodes + 0.85 * expected @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    edges_df = create_local_dataframe(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        WEIGHTED_EDGES_SCHEMA,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        scores = page_rank(
            edges_df, iterations=7, links_per_block=links_per_block
        ).collect()
    assert [score for _, score in sorted(scores)] == pytest.approx(expected, rel=1e-12)


def test_small_frontier_is_broadcast_regardless_of_visited_node_count(spark):
    # The hub has edges to 20,000 nodes, the last of which has an edge to one more node.
    edges_df = spark.range(1, 20_002).selectExpr(
        "if(id > 20000, 20000, 0) AS node", "id AS target"
    )
    used_broadcast = []

    def expand(frontier_df):
        candidates_df = edges_df.join(frontier_df, "node").selectExpr(
            "target AS node", "cost + 1 AS cost"
        )
        used_broadcast.append("BroadcastHashJoin" in get_physical_plan(candidates_df))
        return candidates_df

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        costs_df = shortest_path_costs(
            create_local_dataframe(spark, [(0, 0)], "node long, cost int"), expand
        )
    assert used_broadcast == [True, False, True]
    assert_rows(costs_df.groupBy("cost").count(), [(0, 1), (1, 20_000), (2, 1)])
