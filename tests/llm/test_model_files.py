"""Tests for persisting fitted models and indexes and reloading them in later jobs."""

import pytest

from railstar.llm import urls
from railstar.llm.quality import fit_references, load_references, save_references
from railstar.llm.search import build_pivot_table, open_pivot_table, search_top_k
from railstar.llm.secret_scan import RandomnessModel
from railstar.sources.inline import create_local_dataframe
from tests.llm.corpora import documents, prose
from tests.support import Stop, assert_rows, stopping_at


def test_references_round_trip_and_reject_overwrite_or_wrong_model_type(
    spark, tmp_path
):
    path = f"{tmp_path}/models/references.json"
    with pytest.raises(FileNotFoundError):
        load_references(spark, path)
    references = fit_references(documents(spark, [prose(seed) for seed in range(12)]))
    save_references(spark, references, path)
    with pytest.raises(FileExistsError):
        save_references(spark, [], path)
    assert references and load_references(spark, path) == references
    with pytest.raises(ValueError, match="holds no randomness model"):
        RandomnessModel.load(spark, path)


def test_persisted_pivot_table_serves_new_queries(spark, tmp_path):
    schema = "vec_id long, embedding array<long>"
    path = f"{tmp_path}/pivots [1]"
    vectors = create_local_dataframe(
        spark, [(1, [5, 0]), (2, [0, 5]), (3, [4, 4]), (4, [-9, 1])], schema
    )
    build_pivot_table(vectors, path=path)
    actual = search_top_k(
        open_pivot_table(spark, path),
        create_local_dataframe(spark, [(9, [1, 2])], schema),
        2,
    )
    assert_rows(actual, [(9, 1, 3, 12), (9, 2, 2, 10)])


def test_url_index_is_replaced_atomically(spark, tmp_path):
    path = f"{tmp_path}/index"
    pages = create_local_dataframe(
        spark, [("http://a.example/",), ("http://b.example/",)], "url string"
    )

    def build_blocklist_index(host):
        rules = create_local_dataframe(
            spark, [(host, "block")], "rule string, verdict string"
        )
        return urls.build_url_index(rules, path)

    def get_blocked_hosts(index):
        rows = urls.apply_url_rules(pages, index).collect()
        return [row.host for row in rows if row.verdict == "block"]

    with pytest.raises(FileNotFoundError):
        urls.open_url_index(spark, path)
    first_index = build_blocklist_index("a.example")
    with stopping_at(urls, "write_model"), pytest.raises(Stop):
        build_blocklist_index("example")
    assert urls.open_url_index(spark, path) == first_index
    build_blocklist_index("b.example")
    assert get_blocked_hosts(urls.open_url_index(spark, path)) == ["b.example"]
    assert get_blocked_hosts(first_index) == ["a.example"]
