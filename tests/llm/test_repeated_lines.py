"""Check winnowing-based line deduplication against a brute-force comparison of all line runs."""

import random

import pytest
from pyspark.sql import functions as F

from railstar import workspace
from railstar.llm.repeated_lines import (
    RunLengthThreshold,
    hash_lines,
    remove_repeated_runs,
    winnow,
)
from tests.llm.brute_force import without_repeated_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, settings


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 200), (4, 12), (1, 200)])
@pytest.mark.parametrize("min_documents", [None, 75])
def test_line_dedup_matches_brute_force(spark, min_lines, min_chars, min_documents):
    thresholds = {
        "min_lines": min_lines,
        "min_chars": min_chars,
        "min_documents": min_documents,
    }
    rng = random.Random(min_lines)
    lines = ["a", "b", " b\r", "cc", "ddd", "eeeee", "f", "g" * 11, "h" * 250, "", " "]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(150)
    ]
    docs_df = documents(spark, texts).repartition(5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = collect_by_id(remove_repeated_runs(docs_df, **thresholds))
    expected = without_repeated_runs(texts, **thresholds)
    assert [actual[doc_id]["text"] for doc_id in range(len(texts))] == expected


def test_detects_repeated_run_whose_lines_first_occur_elsewhere(spark):
    texts = ["d\nc\nb\na", "a\nb\nc\nd", "own\n\na\nb\n\nc\nd\n\nend\nb\nc\nd"]
    actual = collect_by_id(
        remove_repeated_runs(with_conflicting_columns(documents(spark, texts)))
    )
    assert [actual[n]["text"] for n in range(3)] == [*texts[:2], "own\n\n\nend"]
    assert actual[2]["removed_runs"] == [
        {"first": 2, "last": 6},
        {"first": 9, "last": 11},
    ]
    assert (actual[2]["n_removed_lines"], actual[0]["removed_runs"]) == (8, [])
    assert_conflicting_columns_preserved(actual.values())


def test_keeps_only_first_occurrence_of_short_boilerplate(spark):
    texts = [f"Share this\nown {n}\nHome\n\nContact\nend {n}" for n in range(10)]
    first_text, texts[0] = texts[0], f"{texts[0]}\n Share this"
    deduped_df = remove_repeated_runs(documents(spark, texts)).select("doc_id", "text")
    assert_rows(
        deduped_df, [(0, first_text), *((n, f"own {n}\nend {n}") for n in range(1, 10))]
    )


def test_keeps_repeated_short_line_below_distinct_document_threshold(spark):
    rows = [(n, f"Yes.\nown {n}\nYes.") for n in range(9)] * 2
    assert_rows(
        remove_repeated_runs(documents(spark, rows)).select("doc_id", "text"), rows
    )


def test_handles_null_and_duplicate_ids(spark):
    run = "a\nb\nc"
    rows = [
        (5, f"{run}\nx"),
        (5, f"{run}\nx"),
        (5, f"y\n{run}"),
        (None, run),
        (6, None),
        (7, run),
    ]
    deduped_df = remove_repeated_runs(documents(spark, rows)).select("doc_id", "text")
    assert_rows(
        deduped_df, [(None, run), (5, "x"), (5, "x"), (5, "y"), (6, None), (7, "")]
    )


def test_removes_entire_long_duplicate_without_python_udfs(spark, monkeypatch):
    plans, materialize = [], workspace.materialize
    monkeypatch.setattr(
        workspace,
        "materialize",
        lambda *args: plans.append(get_physical_plan(args[0])) or materialize(*args),
    )
    long_text = "\n".join(f"line {i}" for i in range(60_000))
    deduped_df = remove_repeated_runs(
        documents(spark, [long_text, f"first\n{long_text}\nlast"])
    )
    assert [row["text"] for _, row in sorted(collect_by_id(deduped_df).items())] == [
        long_text,
        "first\nlast",
    ]
    assert plans and not any(
        "Python" in plan or "Arrow" in plan
        for plan in [*plans, get_physical_plan(deduped_df)]
    )


def test_winnowing_covers_every_window_at_expected_density(spark):
    docs_df = documents(spark, ["\n".join(map(str, range(2000)))])
    hashed_df = docs_df.select(
        F.col("doc_id").alias("doc"), hash_lines(F.col("text")).alias("lines")
    )
    indices = sorted(
        row["index"] for row in winnow(hashed_df, RunLengthThreshold(7, 1000)).collect()
    )
    assert max(curr - prev for prev, curr in zip([-1, *indices], [*indices, 2000])) <= 7
    assert len(indices) == pytest.approx(2000 * 2 / 8, rel=0.1)
