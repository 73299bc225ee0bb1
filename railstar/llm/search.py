"""Exact top-k inner product search, using a pivot table to prune candidates.

By the triangle inequality, d(q, x) >= |d(q, p) - d(x, p)| for any pivot p. The tightest such bound
gives an upper bound on the score, because 2 * dot(q, x) = |q|^2 + |x|^2 - d(q, x)^2. Candidates are
scored in descending order of that upper bound until it falls below the k-th best score.

Rows and queries are both hash-partitioned into blocks, and a task searches one row block for one
query block. Neither side is broadcast, and task memory doesn't depend on the size of either.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from railstar import files
from railstar.functions.columns import ColumnOrName
from railstar.llm.frames import bounded_sample, select_inputs
from railstar.llm.model_files import read_model, write_model
from railstar.workspace import intermediate_results, materialize, new_scratch_path

MAX_SCORE = 2**63 - 1
INITIAL_BATCH_SIZE = 64
PIVOT_TABLE_SCHEMA = "id long, vector array<long>, distances array<float>"


@dataclass(frozen=True)
class PivotTable:
    """A search index: the ``pivots``, stored ``rows`` (id, vector, distances) and row count."""

    pivots: np.ndarray
    rows: DataFrame
    size: int


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Convert each component x to the integer floor(scale * x), or null if x isn't finite."""

    def quantize_component(value: Column) -> Column:
        return F.when(
            F.abs(value) < float("inf"), F.floor(value.cast("double") * scale)
        )

    return F.transform(vector, quantize_component)


def build_pivot_table(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    pivots: int = 32,
    sample_rows: int = 2048,
    path: str | None = None,
) -> PivotTable:
    """Write each integer vector and its distances to up to ``pivots`` pivots to ``path``.

    Pivots are selected farthest-first from ``sample_rows`` vectors; they affect speed, not results.
    Rows with a null id, vector or component are dropped. Duplicate ids are resolved by keeping the
    greatest vector. Short and empty vectors are zero-padded, and other columns are ignored.
    ``path`` must not exist; use ``open_pivot_table`` to reload the table from it.
    """
    spark = vectors.sparkSession
    path = path or new_scratch_path(spark, "pivots")
    with intermediate_results(spark) as save:
        cleaned_df = save(_clean_vectors(vectors, id_column, vector_column))
        sample = bounded_sample(cleaned_df.select("vector"), sample_rows).toArrow()[
            "vector"
        ]
        pivot_vectors = _select_farthest_pivots(
            _to_padded_matrix(sample).astype(np.float64), pivots
        )
        _with_distances(cleaned_df, pivot_vectors).write.parquet(path)
        metadata = {"pivots": pivot_vectors.tolist(), "size": cleaned_df.count()}
    write_model(spark, f"{path}/_pivots.json", "pivot table", metadata)
    return open_pivot_table(spark, path)


def open_pivot_table(spark: SparkSession, path: str) -> PivotTable:
    """Load the pivot table at ``path``. Raise an error if its build never completed."""
    metadata = read_model(spark, f"{path}/_pivots.json", "pivot table")
    rows_df = spark.read.schema(PIVOT_TABLE_SCHEMA).parquet(files.literal(path))
    return PivotTable(np.array(metadata["pivots"]), rows_df, metadata["size"])


def search_top_k(
    table: PivotTable,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query as ``query_id, rank, vec_id, score``.

    Ties are broken by ascending id, and scores are clamped to the 64-bit range. Queries are cleaned
    in the same way as the table's rows. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df = materialize(
        _with_distances(_clean_vectors(queries, id_column, vector_column), table.pivots)
    )
    num_row_blocks, num_query_blocks = (
        size // block_rows + 1 for size in (table.size, queries_df.count())
    )

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def search(row_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_block(row_block, query_block, k, skip_own_id)

    group_keys = ("row_block", "query_block")
    rows_df = table.rows.withColumns(
        dict(
            zip(
                group_keys,
                (hash_to_block(num_row_blocks), explode_blocks(num_query_blocks)),
            )
        )
    )
    queries_df = queries_df.withColumns(
        dict(
            zip(
                group_keys,
                (explode_blocks(num_row_blocks), hash_to_block(num_query_blocks)),
            )
        )
    )
    candidates_df = (
        rows_df.groupBy(*group_keys)
        .cogroup(queries_df.groupBy(*group_keys))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = candidates_df.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _clean_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    df = select_inputs(vectors, id=id_column, vector=vector_column)
    if not isinstance(df.schema["vector"].dataType.elementType, IntegralType):
        raise TypeError("exact scores need integer vectors; see quantize")
    valid_df = df.filter(F.col("id").isNotNull() & F.forall("vector", F.isnotnull))
    return valid_df.groupBy(F.col("id").cast("long").alias("id")).agg(
        F.max("vector").cast("array<long>").alias("vector")
    )


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Return one row per list, zero-padded to the longest list and to at least ``min_width``."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    value_mask = np.arange(lengths.max(initial=min_width)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape, values.dtype)
    matrix[value_mask] = values
    return matrix


def _pad_to_width(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _select_farthest_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, with the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _with_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<float>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        matrix = _to_padded_matrix(vectors, pivots.shape[1]).astype(np.float64)
        columns = [
            np.linalg.norm(matrix - p, axis=1)
            for p in _pad_to_width(pivots, matrix.shape[1])
        ]
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(pivots)
        return pa.ListArray.from_arrays(
            offsets, np.stack(columns, 1).astype(np.float32).ravel()
        )

    return df.withColumn("distances", compute_distances("vector"))


class PivotBlock:
    """One block of a pivot table, loaded into task memory."""

    def __init__(self, rows: pa.Table, min_width: int) -> None:
        self.ids = rows["id"].to_numpy()
        self.integers = _to_padded_matrix(rows["vector"], min_width)
        self.vectors = self.integers.astype(np.float64)
        self.squares = np.square(self.vectors).sum(axis=1)
        self.distances = np.ascontiguousarray(_to_padded_matrix(rows["distances"]).T)
        self.farthest = self.distances.max(axis=0).astype(np.float64)

    def ceilings(self, squared_norm: float, distances: np.ndarray) -> np.ndarray:
        """Return each row's score upper bound, given a query's squared norm and pivot distances."""
        diffs = self.distances - distances[:, None]
        # The margins absorb rounding error in the stored distances and squared norms.
        margin = 1e-6 * (self.farthest + distances.max())
        min_distance = np.maximum(np.abs(diffs, out=diffs).max(axis=0) - margin, 0)
        upper_bounds = (
            (squared_norm + self.squares) * (1 + 1e-9) - np.square(min_distance)
        ) / 2
        return np.maximum(upper_bounds, -float(MAX_SCORE))

    def scores(
        self, row_indices: np.ndarray, query: np.ndarray, squared_norm: float
    ) -> np.ndarray:
        """Compute exact inner products, in float64 if no sum can reach 2^53, else Python ints."""
        if squared_norm * self.squares[row_indices].max(initial=0) < 2.0**104:
            return (
                self.vectors.take(row_indices, axis=0) @ query.astype(np.float64)
            ).astype(np.int64)
        exact_scores = self.integers[row_indices].astype(object) @ query.astype(object)
        return np.clip(exact_scores, -MAX_SCORE, MAX_SCORE).astype(np.int64)

    def best(
        self, query: np.ndarray, distances: np.ndarray, k: int, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores, scoring growing batches in upper-bound order."""
        squared_norm = np.square(query.astype(np.float64)).sum()
        upper_bounds = self.ceilings(squared_norm, distances)
        candidates = np.argsort(-upper_bounds)
        if excluded_id is not None:
            candidates = candidates[self.ids[candidates] != excluded_id]
        ids = scores = np.empty(0, np.int64)
        batch_size = INITIAL_BATCH_SIZE
        threshold = -MAX_SCORE
        while len(candidates) and upper_bounds[candidates[0]] >= threshold:
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            batch = batch[upper_bounds[batch] >= threshold]
            batch_scores = self.scores(batch, query, squared_norm)
            ids = np.concatenate([ids, self.ids[batch[batch_scores >= threshold]]])
            scores = np.concatenate([scores, batch_scores[batch_scores >= threshold]])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            threshold = scores[-1] if len(scores) == k else threshold
        return ids, scores


def _search_block(
    rows: pa.Table, queries: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(rows) and len(queries):
        vectors = _to_padded_matrix(queries["vector"])
        block = PivotBlock(rows, vectors.shape[1])
        vectors = _pad_to_width(vectors, block.vectors.shape[1])
        distances = _to_padded_matrix(queries["distances"])
        for query_id, *query_args in zip(queries["id"].to_numpy(), vectors, distances):
            ids, scores = block.best(*query_args, k, query_id if skip_own_id else None)
            results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )
