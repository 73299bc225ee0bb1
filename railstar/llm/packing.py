"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

Document pieces are processed longest first, and each goes into the open sequence with the tightest
fit, regardless of sequence length. If none has room, a new sequence is opened using the length with
the lowest cost per token that fits the piece. Finally, each sequence is shrunk to the cheapest
length that fits its contents.

Pieces are hash-partitioned into pools of a fixed target size, which are packed independently. This
makes the result independent of the input partitioning and prevents a single source or group of
duplicates from overloading a task.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstar.llm.frames import select_inputs
from railstar.workspace import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PLACEMENT_SCHEMA = "doc_id long, doc_offset long, n_tokens long, sequence_id long, offset long, capacity long"


def compute_training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    *,
    overhead: int = 256,
    attention_parity: int = 16384,
) -> dict[int, float]:
    """Return the training cost, in tokens, for each sequence length.

    The cost is the token count plus a fixed ``overhead`` and a quadratic attention term. The
    attention term equals the token count at a length of ``attention_parity``.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    *,
    pieces_per_pool: int = 10_000,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
) -> DataFrame:
    """Assign all document tokens to sequences; ``costs`` maps each allowed length to its cost.

    Returns one row per piece: ``doc_id``, ``doc_offset`` and ``n_tokens`` identify the piece, and
    ``sequence_id``, ``offset`` and ``capacity`` give its placement. Only documents that exceed the
    maximum length are split, into full sequences plus a remainder.

    Pieces of equal length are placed in ID order, nulls first. Duplicate rows are packed like any
    other row. A null, zero or negative length produces one zero-token piece with a null placement.
    Other columns are ignored. Empty input produces an empty DataFrame.
    """
    costs = dict(compute_training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    max_length = max(costs)
    doc_lengths = select_inputs(docs, doc_id=id_column, length=length_column).select(
        F.col("doc_id").cast("long"),
        F.greatest("length", F.lit(0)).cast("long").alias("length"),
    )
    length = F.col("length")
    zero = F.lit(0).cast("long")
    # Count duplicate rows and number them block by block so they also spread across pools.
    block_starts = F.explode(
        F.sequence(zero, F.col("count") - 1, zero + pieces_per_pool)
    )
    blocks = (
        doc_lengths.groupBy("doc_id", "length")
        .count()
        .withColumn("first_copy", block_starts)
    )
    doc_lengths = materialize(blocks.repartition("doc_id", "length", "first_copy"))
    last_copy = F.least("count", F.col("first_copy") + pieces_per_pool) - 1
    split_offsets = F.sequence(zero, F.greatest(length - 1, zero), zero + max_length)
    pieces = (
        doc_lengths.withColumn("copy", F.explode(F.sequence("first_copy", last_copy)))
        .withColumn("doc_offset", F.explode(split_offsets))
        .withColumn(
            "n_tokens", F.least(length - F.col("doc_offset"), F.lit(max_length))
        )
    )
    num_pools = pieces.count() // pieces_per_pool + 1
    pool_id = F.pmod(
        F.xxhash64("doc_id", "length", "copy", "doc_offset"), F.lit(num_pools)
    )
    pieces = pieces.select("doc_id", "doc_offset", "n_tokens", pool_id.alias("pool"))

    def pack(pool_pieces: pa.Table) -> pa.Table:
        return _pack_pool(pool_pieces, costs)

    placements = (
        pieces.filter("n_tokens > 0")
        .groupBy("pool")
        .applyInArrow(pack, PLACEMENT_SCHEMA)
    )
    return placements.unionByName(
        pieces.filter("n_tokens = 0").drop("pool"), allowMissingColumns=True
    )


def assemble_sequences(
    placements: DataFrame,
    docs: DataFrame,
    *,
    pad_id: int,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Build the padded ``token_ids`` and piece start ``offsets`` for each ``sequence_id``.

    ``docs`` provides the token IDs of the packed documents, which must have unique document IDs.
    """
    placement_struct = F.struct(
        "doc_offset", "n_tokens", "sequence_id", "offset", "capacity"
    )
    assigned_placements = placements.dropna(subset="sequence_id")
    placements_by_doc = assigned_placements.groupBy("doc_id").agg(
        F.collect_list(placement_struct).alias("spots")
    )
    token_slices = F.transform(
        "spots",
        lambda piece: piece.withField(
            "ids", F.slice("ids", piece.doc_offset + 1, piece.n_tokens)
        ),
    )
    docs_with_placements = select_inputs(docs, doc_id=id_column, ids=ids_column).join(
        placements_by_doc, "doc_id"
    )
    sequences = (
        docs_with_placements.select(F.inline(token_slices))
        .groupBy("sequence_id", "capacity")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
    )
    token_ids = F.flatten("pieces.ids")
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("capacity") - F.size(token_ids)).cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.concat(token_ids, padding).alias("token_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack ``sizes`` in order; return each item's bin and offset, and each bin's final capacity."""
    capacities_by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    capacities_by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    bin_ids, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = next(c for c in capacities_by_unit_cost if c >= size)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        bin_ids,
        offsets,
        [next(c for c in capacities_by_cost if c >= load) for load in loads],
    )


def _pack_pool(pieces: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    sort_keys = [
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("doc_offset", "ascending"),
    ]
    pieces = pieces.sort_by(sort_keys, null_placement="at_start")
    bin_ids, offsets, capacities = map(
        np.array, pack_best_fit(pieces["n_tokens"].to_pylist(), costs)
    )
    return (
        pieces.drop_columns("pool")
        .append_column(
            "sequence_id", pa.array((pieces["pool"][0].as_py() << 32) + bin_ids)
        )
        .append_column("offset", pa.array(offsets))
        .append_column("capacity", pa.array(capacities[bin_ids]))
    )
