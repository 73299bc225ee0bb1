"""Tests for the quality rules on synthetic low-quality text and labelled documents."""

import math

import pytest
from pyspark.sql import functions as F

from railstar.llm.quality import (
    assess_quality,
    fit_references,
    jensen_shannon_divergence,
)
from railstar.llm.queries import quality_rules, read_corpus
from tests.llm.corpora import (
    FUNCTION_WORDS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan


@pytest.fixture(scope="module")
def references(spark):
    """Fit English and German references; a third of the English documents are duplicate spam."""
    english = [prose(seed, 200) for seed in range(60)] + ["BUY $$$ " * 99] * 30
    german = [prose(seed, 200, "de") for seed in range(20)]
    return fit_references(
        documents(spark, english).union(documents(spark, german, "de"))
    )


def test_references_contain_function_words_despite_spam(references):
    for reference, language in zip(references, ["de", "en"], strict=True):
        assert reference.language == language
        assert set(FUNCTION_WORDS[language][:8]) <= set(reference.common_words)
        assert "BUY" not in reference.common_words
        assert (sum(reference.words), sum(reference.characters)) == pytest.approx(
            (1, 1)
        )


def test_low_quality_texts_get_expected_rejection_reasons(spark, references):
    words = prose(99, 400).split()
    keywords = [word for word in words if len(word) > 4]
    expected_reasons = {
        " ".join(words): None,
        prose(98, 300, "de"): None,
        prose(97, 60) + " Call 0123456789 or 9876543210 before 2031-04-05.": None,
        " ".join(keywords[:60]): None,
        " ".join(keywords): "odd_words",
        " ".join(words).upper(): "odd_characters",
        "### ".join(words): "odd_characters",
        " ".join(str(n**3) for n in range(300)): "odd_characters",
        " ".join(words[:40] * 3): "repetitive",
        " ".join(words[:49]): "too_short",
        "": "too_short",
        None: "too_short",
    }
    docs = with_conflicting_columns(
        documents(spark, list(expected_reasons))
    ).withColumn("KEPT", F.lit("old"))
    assessed_df = assess_quality(docs, references)
    actual = collect_by_id(assessed_df)
    assert [actual[n]["reason"] for n in range(len(expected_reasons))] == list(
        expected_reasons.values()
    )
    assert all(row["kept"] is (row["reason"] is None) for row in actual.values())
    assert [actual[n]["nearest_language"] for n in (0, 1, 11)] == ["en", "de", None]
    assert_conflicting_columns_preserved(actual.values())
    assert not any(
        operator in get_physical_plan(assessed_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_only_count_based_rules_apply_without_references(spark):
    rows = [(None, prose(1).upper()), (None, prose(1).upper()), (3, "short")]
    actual = assess_quality(documents(spark, rows), []).select("doc_id", "kept")
    assert_rows(actual, [(None, True), (None, True), (3, False)])


def test_language_without_reference_is_assessed_by_character_distribution(
    spark, references
):
    # The language and its low-quality samples are synthetic.
    foreign_text = prose(1, 300).translate(str.maketrans("aeioudt", "äyöuikp"))
    rows = [(None, prose(1).upper())] * 2
    rows += [(3, "short"), (4, foreign_text), (5, foreign_text.replace(" ", "### "))]
    reasons = assess_quality(documents(spark, rows, "fi"), references).select(
        "doc_id", "reason"
    )
    character_outliers = [(doc_id, "odd_characters") for doc_id in (None, None, 5)]
    assert_rows(reasons, [*character_outliers, (3, "too_short"), (4, None)])


def test_empty_language_is_treated_as_null(spark, references):
    # Synthetic keyword spam.
    keywords = " ".join(word for word in prose(99, 400).split() if len(word) > 4)
    docs = documents(spark, [prose(1), prose(1).upper(), keywords], "")
    reasons = assess_quality(docs, references).select("doc_id", "reason")
    assert_rows(reasons, [(0, None), (1, "odd_characters"), (2, "odd_words")])
    assert [
        reference.language for reference in fit_references(docs, min_documents=3)
    ] == [None]


def test_languages_share_a_reference_when_all_are_below_min_documents(spark):
    english = documents(spark, [*map(prose, range(8)), prose(8).upper()])
    docs = english.union(
        documents(spark, [prose(seed, language="de") for seed in range(5)], "de")
    )
    rejected_df = assess_quality(docs, fit_references(docs)).filter("NOT kept")
    assert_rows(rejected_df.select("doc_id", "reason"), [(8, "odd_characters")])


def test_null_languages_share_a_reference_and_exceeding_max_languages_raises(spark):
    docs = documents(spark, [prose(seed) for seed in range(12)], None)
    assert [reference.language for reference in fit_references(docs)] == [None]
    with pytest.raises(ValueError, match="more than 5"):
        fit_references(docs, language_column="doc_id", min_documents=1, max_languages=5)


def test_long_text_word_counts_are_exact_despite_hash_collisions(spark, references):
    words = [f"w{i}" for i in range(400_000)]
    [row] = assess_quality(
        documents(spark, [" ".join(words + words[:4])]), references
    ).collect()
    assert (row.n_words, row.n_repeat_words) == (400_004, 8)


def test_jensen_shannon_divergence_ranges_from_zero_to_one(spark):
    cases = [([3, 1], [0.75, 0.25]), ([4, 0], [0.0, 1.0]), ([4, 0], [0.5, 0.5])]
    actual = spark.range(1).select(
        *(
            jensen_shannon_divergence(F.lit(counts), F.lit(4), F.lit(probs))
            for counts, probs in cases
        )
    )
    assert tuple(actual.first()) == pytest.approx((0, 1, 1.5 - 0.75 * math.log2(3)))


def test_quality_predictions_match_held_out_labels(spark, data_root):
    corpus_dir = f"{data_root}/sf0.01"
    assessed_df = quality_rules(spark, corpus_dir).filter("NOT base_failed")
    rows = assessed_df.join(
        read_corpus(spark, corpus_dir, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        matches = [row.kept == label for row in rows if row.quality == label]
        assert len(matches) > 10 and sum(matches) >= 0.98 * len(matches)
