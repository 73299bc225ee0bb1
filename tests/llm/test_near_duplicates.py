"""Tests for SuperMinHash, connected components and near-duplicate search against brute force."""

import random

import numpy as np
import pytest

from railstar.llm import minhash, near_duplicates
from railstar.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from railstar.llm.union_find import find_component_roots
from railstar.sources.inline import create_local_dataframe
from railstar.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, settings


def reference_signature(elements):
    """Compute a signature by evaluating every slot for every element, without early stopping."""
    slots, bits = minhash.SLOTS, minhash.FRACTION_BITS
    signature = [slots << bits] * slots
    for element in elements:
        order = list(range(slots))
        for rank, hash_value in enumerate(
            minhash.mix64(minhash._odd_constants(slots) + element).tolist()
        ):
            swap_index = rank + ((hash_value >> bits) * (slots - rank) >> (64 - bits))
            order[rank], order[swap_index] = order[swap_index], order[rank]
            signature[order[rank]] = min(
                signature[order[rank]], rank << bits | hash_value % (1 << bits)
            )
    return signature


def test_early_stopping_and_batching_do_not_change_signatures(monkeypatch):
    monkeypatch.setattr(minhash, "ELEMENTS_PER_STEP", 300)
    rng = np.random.default_rng(1)
    sets = [rng.integers(0, 2**64, size, np.uint64) for size in (700, 1, 0, 40, 3, 260)]
    assert minhash.compute_signatures(sets).tolist() == [
        reference_signature(elements) for elements in sets
    ]


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(2).integers(0, 2**64, (400, 100), np.uint64)
    left, right = (
        minhash.compute_signatures(list(part))
        for part in (unions[:, :80], unions[:, 20:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.6, abs=0.005)
    assert estimates.var() < 0.65 * (0.6 * 0.4 / minhash.SLOTS)


@pytest.mark.parametrize("threshold", [0.8, 0.85])
def test_groups_match_all_pairs_comparison(spark, threshold):
    base = prose(1, 150)
    passage = prose(2, 90)
    words = prose(3, 700).split()
    texts = (
        EDGE_CASE_TEXTS
        + [base] * 40
        + [replace_random_words(base, 1 + seed % 5, seed) for seed in range(120)]
    )
    texts += [f"{passage} {prose(100 + seed, 4 + seed % 16)}" for seed in range(80)]
    texts += [" ".join(words[start : start + 104]) for start in range(0, 600, 7)]
    # These pairs share 17 of 20 and 16 of 20 shingles, exactly matching the two thresholds.
    texts += [" ".join(prose(4, 24).split()[:length]) for length in (24, 21)]
    texts += [" ".join(prose(5, 24).split()[:length]) for length in (24, 20)]
    random.Random(1).shuffle(texts)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = find_near_duplicate_groups(
            documents(spark, texts).repartition(4), threshold=threshold
        )
    assert_rows(actual, brute_force.near_duplicate_groups(texts, threshold))


def test_large_groups_and_common_passages_need_few_comparisons_per_document(
    spark, monkeypatch
):
    comparison_counts = []
    original_verify = near_duplicates._verified
    monkeypatch.setattr(
        near_duplicates,
        "_verified",
        lambda *args: comparison_counts.append(args[0].count())
        or original_verify(*args),
    )
    base, passage = prose(1, 150), prose(2, 100)
    texts = [replace_random_words(base, seed % 4, seed) for seed in range(1500)]
    texts += [f"{passage} {prose(100 + seed, 30)}" for seed in range(1500)]
    groups = find_near_duplicate_groups(documents(spark, texts))
    assert_rows(
        groups.filter("kept").select("doc_id"), [(n,) for n in (0, *range(1500, 3000))]
    )
    assert sum(comparison_counts) < 5 * len(texts)


def test_handles_edge_case_ids_long_texts_and_extra_columns(spark):
    long_text = prose(1, 100_000)
    short_text = prose(2)
    first_half = " ".join(long_text.split()[:50_000])
    rows = [
        (9, long_text),
        (-3, replace_random_words(long_text, 50, 1)),
        (4, first_half),
        (None, short_text),
        (7, short_text),
        (7, short_text),
    ]
    rows += [(8, short_text), (8, short_text), (1, None), (2, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id"), [(-3,), (4,), (None,), (7,), (7,), (1,), (2,)]
    )
    assert_conflicting_columns_preserved(deduplicated_df.toArrow().to_pylist())


def test_chain_and_star_components_are_merged_across_partitions(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 700))]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]
    rng.shuffle(edges)
    roots = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = find_component_roots(
        create_local_dataframe(spark, edges, "a long, b long"),
        materialize,
        nodes_per_forest=40,
    )
    assert_rows(actual, [(node, root) for node, root in roots.items() if node != root])
