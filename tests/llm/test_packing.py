"""Tests for best-fit packing with multiple sequence lengths."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from railstar.llm.packing import (
    SEQUENCE_LENGTHS,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from railstar.sources.inline import create_local_dataframe
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, collect_row_counts

LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def test_bins_open_at_lowest_unit_cost_fill_by_best_fit_and_shrink():
    costs = {4: 6, 8: 9, 16: 24}
    bins, offsets, capacities = pack_best_fit([11, 6, 5, 4, 2], costs)
    assert bins == [0, 1, 0, 2, 1]
    assert offsets == [0, 0, 11, 0, 6]
    assert capacities == [16, 8, 4]


def test_packs_every_token_exactly_once_with_little_padding(spark):
    rng = random.Random(1)
    lengths = {
        n: 700 if n % 3 == 0 else int(rng.lognormvariate(6, 1.3)) + 1
        for n in range(6000)
    }
    lengths[6000] = 1_000_000
    docs = with_conflicting_columns(
        create_local_dataframe(spark, lengths.items(), LENGTHS_SCHEMA)
    )
    packed = pack_documents(docs, pieces_per_pool=2000)

    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    capacities = {}
    pieces = packed.collect()
    for piece in sorted(pieces, key=lambda piece: piece.doc_offset):
        assert piece.doc_offset == tokens_per_doc[piece.doc_id]
        assert piece.n_tokens == min(lengths[piece.doc_id] - piece.doc_offset, 8192)
        tokens_per_doc[piece.doc_id] += piece.n_tokens
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_per_sequence[piece.sequence_id]
        assert (
            capacities.setdefault(piece.sequence_id, piece.capacity) == piece.capacity
        )
        tokens_per_sequence[piece.sequence_id] += piece.n_tokens
    assert tokens_per_doc == lengths
    assert capacities == {
        s: min(c for c in SEQUENCE_LENGTHS if c >= n)
        for s, n in tokens_per_sequence.items()
    }
    assert sum(tokens_per_sequence.values()) > 0.98 * sum(capacities.values())
    assert collect_row_counts(
        pack_documents(docs.repartition(7), pieces_per_pool=2000)
    ) == collect_row_counts(packed)


def test_preserves_edge_case_rows(spark):
    rows = [(1, None), (2, 0), (3, -5), (None, 3), (4, 3), (4, 3), (5, 8)]
    assert_rows(
        pack_documents(
            create_local_dataframe(spark, rows, LENGTHS_SCHEMA), {4: 5, 8: 8}
        ),
        [(doc_id, 0, 0, None, None, None) for doc_id in (1, 2, 3)]
        + [
            (5, 0, 8, 0, 0, 8),
            (None, 0, 3, 1, 0, 8),
            (4, 0, 3, 1, 3, 8),
            (4, 0, 3, 2, 0, 4),
        ],
    )


def test_duplicate_rows_are_distributed_across_all_pools(spark):
    packed = pack_documents(
        create_local_dataframe(spark, [(1, 300)] * 1050, LENGTHS_SCHEMA),
        pieces_per_pool=100,
    )
    pool_sizes = collect_row_counts(packed.select(F.shiftright("sequence_id", 32)))
    assert (
        pool_sizes.total() == 1050
        and len(pool_sizes) == 11
        and max(pool_sizes.values()) < 140
    )


def test_assembles_padded_sequences_from_placements(spark):
    rows = [(1, [1, 2, 3, 4, 5, 6, 7]), (2, [8, 9]), (3, [])]
    docs = create_local_dataframe(spark, rows, "doc_id long, token_ids array<int>")
    placements = pack_documents(
        docs.withColumn("n_tokens", F.size("token_ids")), {4: 5, 6: 6}
    )
    sequences = (
        assemble_sequences(placements, docs, pad_id=0).orderBy("sequence_id").collect()
    )
    assert [row[1:] for row in sequences] == [
        ([1, 2, 3, 4, 5, 6], [0]),
        ([8, 9, 7, 0], [0, 2]),
    ]
