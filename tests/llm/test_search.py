"""Check pivot-table vector search against brute-force pairwise scoring."""

import numpy as np
import pytest

from railstar.llm.search import PivotBlock, build_pivot_table, search_top_k
from railstar.sources.inline import create_local_dataframe
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def make_clustered_vectors(count):
    rng = np.random.default_rng(3)
    centroids = rng.integers(-200, 200, (12, 8))
    return centroids[rng.integers(0, 12, count)] + rng.integers(-6, 7, (count, 8))


def test_top_k_is_exact_across_blocks_with_duplicate_vectors(spark):
    matrix = make_clustered_vectors(600)
    matrix[::3] = matrix[0]
    vectors_df = with_conflicting_columns(
        create_local_dataframe(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    )
    result_df = search_top_k(
        build_pivot_table(vectors_df),
        vectors_df.filter("vec_id < 130"),
        4,
        block_rows=100,
    )

    expected = []
    for query_id in range(130):
        scores = (matrix @ matrix[query_id]).tolist()
        top_ids = sorted(
            set(range(600)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert_rows(result_df, expected)


def test_upper_bounds_hold_and_prune_most_clustered_vectors(spark, monkeypatch):
    table = build_pivot_table(
        create_local_dataframe(
            spark, enumerate(make_clustered_vectors(3000).tolist()), VECTORS_SCHEMA
        )
    )
    block = PivotBlock(table.rows.toArrow(), 0)
    scored_rows = []
    score_fn = PivotBlock.scores
    monkeypatch.setattr(
        PivotBlock,
        "scores",
        lambda *args: scored_rows.extend(args[1]) or score_fn(*args),
    )
    for row in range(20):
        query = block.integers[row]
        distances = block.distances[:, row]
        assert (
            block.ceilings(block.squares[row], distances) >= block.integers @ query
        ).all()
        block.best(query, distances, 5, None)
    assert len(scored_rows) < 0.2 * 20 * 3000


def test_handles_null_ragged_duplicate_and_overflowing_vectors(spark):
    rows = [(1, [2, 1]), (2, [3]), (3, []), (4, None), (5, [9, None]), (None, [9, 9])]
    rows += [
        (6, [0, 1, 7]),
        (6, [0, 1, 7]),
        (6, [-5]),
        (7, [2**60 + 1, 1]),
        (8, [2**63 - 1]),
    ]
    vectors_df = create_local_dataframe(spark, rows, VECTORS_SCHEMA)
    result_df = search_top_k(
        build_pivot_table(vectors_df), vectors_df.filter("vec_id IN (1, 4, 5)"), 9
    )
    expected = [(8, 2**63 - 1), (7, 2**61 + 3), (2, 6), (6, 1), (3, 0)]
    assert_rows(result_df, [(1, rank, *hit) for rank, hit in enumerate(expected, 1)])


def test_rejects_unquantized_float_embeddings(spark):
    with pytest.raises(TypeError, match="quantize"):
        build_pivot_table(
            create_local_dataframe(
                spark, [(1, [0.5])], "vec_id long, embedding array<float>"
            )
        )
