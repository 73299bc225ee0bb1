"""Check URL rule matching against a brute-force evaluation of every rule on every URL."""

import random

import numpy as np
import pytest

from railstar.llm import digest_array
from railstar.llm.digest_array import DigestArray, write_digest_array
from railstar.llm.urls import build_url_index, apply_url_rules
from railstar.sources.inline import create_local_dataframe
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan

RULES_SCHEMA = "rule string, verdict string, priority int"


def test_lookup_is_exact_despite_hash_collisions(tmp_path, monkeypatch):
    monkeypatch.setattr(
        digest_array, "digests", lambda keys: np.array(list(map(len, keys)), "u8")
    )
    write_digest_array(f"{tmp_path}/array", {"ab": "1", "cd": "2", "é": "", "xyz": "3"})
    actual = DigestArray(f"{tmp_path}/array").find(["cd", "ef", "é", "xyz", "", "wxyz"])
    assert actual == {"cd": "2", "é": "", "xyz": "3"}


@pytest.mark.parametrize("max_shard_bytes", [1 << 20, 1000])
def test_applies_highest_precedence_matching_rule_regardless_of_sharding(
    spark, max_shard_bytes
):
    rng = random.Random(1)

    def generate_host_path():
        host = ".".join(rng.choices(["a", "b", "ab", "org", "x"], k=rng.randint(1, 4)))
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("pé/", k=rng.randint(0, 3)))]
        )

    rules = {
        generate_host_path(): (rng.choice(["allow", "block"]), rng.randint(0, 1))
        for _ in range(80)
    }
    host_paths = [generate_host_path() for _ in range(400)] + [("a.org", "/p")] * 200

    def resolve_rule(host, path):
        matches = [
            (priority, len(domain + prefix), len(domain), domain + prefix, verdict)
            for (domain, prefix), (verdict, priority) in rules.items()
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches, default=(None, "block"))[-2:]

    rules_df = create_local_dataframe(
        spark, [("".join(rule), *rest) for rule, rest in rules.items()], RULES_SCHEMA
    )
    index = build_url_index(rules_df, max_shard_bytes=max_shard_bytes)
    urls = [(f"https://{host.upper()}{path}?q=/p#/p",) for host, path in host_paths]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, urls, "url string")
    )
    result_df = apply_url_rules(pages_df, index, default="block")
    assert (
        ("Exchange" in get_physical_plan(result_df))
        == (index.shards > 1)
        == (max_shard_bytes == 1000)
    )
    expected = [(*host_path, *resolve_rule(*host_path)) for host_path in host_paths]
    assert_rows(result_df.select("host", "path", "rule", "verdict"), expected)
    assert_conflicting_columns_preserved(result_df.toArrow().to_pylist())


def test_handles_edge_case_rules_and_urls(spark):
    rules = [
        ("A.org", "allow", None),
        ("a.org", "block", 0),
        (None, "block", 1),
        ("", "block", 1),
    ]
    rules += [("b.org", None, 1), ("b.org", "maybe", 1), ("/path", "block", 1)]
    urls = [
        None,
        "",
        "a.org",
        "x://b.org/path",
        f"x://{'y.' * 50_000}a.org/{'p' * 100_000}",
    ]
    pages_df = create_local_dataframe(spark, [(url,) for url in urls], "url string")
    index = build_url_index(create_local_dataframe(spark, rules, RULES_SCHEMA))
    for _ in range(2):
        result_df = apply_url_rules(pages_df, index).select("rule", "verdict")
        assert_rows(result_df, [(None, "allow")] * 4 + [("a.org", "block")])
    unmatched_df = apply_url_rules(
        pages_df, build_url_index(create_local_dataframe(spark, [], RULES_SCHEMA))
    )
    assert_rows(unmatched_df.select("rule", "verdict"), [(None, "allow")] * 5)
