"""Allow or block URLs using rule lists of any size, indexed as sorted digest arrays.

A rule is a host followed by a path prefix, such as ``example.org/private/``. The index has two
entry types: host entries store the path lengths of that host's rules, and rule entries store a
priority and verdict. Each URL needs one lookup per host label, plus one per stored path length.

An index that fits in ``max_shard_bytes`` is a single file that Spark copies once to each executor
for map-side lookups. A larger index is sharded, and the lookup keys are shuffled by shard.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar import files
from railstar.functions.columns import ColumnOrName
from railstar.llm.digest_array import DigestArray, write_digest_array
from railstar.llm.frames import (
    compute,
    select_inputs,
    select_with_passthrough,
    text_or_empty,
    restore_with_results,
)
from railstar.llm.model_files import read_model, write_model
from railstar.workspace import intermediate_results, materialize, new_scratch_path

VERDICTS = ("allow", "block")
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# Key prefix that distinguishes host entries from rule entries. It never occurs in a host or path.
HOST_MARK = "?"
BYTES_PER_ENTRY = 24


@dataclass(frozen=True)
class UrlIndex:
    """Index metadata: file paths by shard ID, shard count and maximum labels in any rule's host."""

    paths: dict[int, str]
    shards: int
    labels: int


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(F.regexp_extract(text_or_empty(url), HOST_AND_PATH, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(text_or_empty(url), HOST_AND_PATH, 2)


def build_domain_blocklist(
    pages: DataFrame, words: Iterable[str], *, url_column: str = "url"
) -> DataFrame:
    """Return a ``rule`` for each crawled domain whose name contains one of ``words``.

    The name can be any label except the last. Words must match whole hyphen-delimited parts of it.
    """
    domain_pattern = (
        rf"(?:^|\.)((?:[^.]*-)?(?:{'|'.join(map(re.escape, words))})(?:-[^.]*)?\..+)"
    )
    hosts = (
        select_inputs(pages, url=url_column)
        .select(url_host("url").alias("host"))
        .distinct()
    )
    domains = hosts.select(F.regexp_extract("host", domain_pattern, 1).alias("rule"))
    return domains.filter("rule != ''").distinct()


def build_url_index(
    rules: DataFrame, path: str | None = None, *, max_shard_bytes: int = 64 << 20
) -> UrlIndex:
    """Write an index from the ``rule``, ``verdict`` and optional integer ``priority`` columns.

    A rule without a slash covers its whole host. Rows with no host, or with a verdict other than
    ``allow`` or ``block``, are ignored. A null priority defaults to 0. Duplicate rules resolve to
    the highest priority, with ``block`` winning ties. Earlier versions at ``path`` remain usable by
    jobs that have them open; ``open_url_index`` returns the new version once it is complete.
    """
    spark = rules.sparkSession
    version = files.generate_sortable_name()
    folder = files.qualify_path(spark, path or new_scratch_path(spark, "urls"))
    priority = (
        F.col("priority").cast("int") if "priority" in rules.columns else F.lit(0)
    )
    parsed = rules.filter(F.col("verdict").isin(*VERDICTS)).select(
        _ascii_lower(F.substring_index("rule", "/", 1)).alias("host"),
        F.regexp_extract("rule", "(?s)/.*", 0).alias("path"),
        F.struct(F.coalesce(priority, F.lit(0)).alias("priority"), "verdict").alias(
            "decision"
        ),
    )
    parsed = parsed.filter((F.col("host") != "") & ~F.col("host").contains(HOST_MARK))

    def write_shard(entries: pa.Table) -> pa.Table:
        shard = entries["shard"][0].as_py()
        pairs = zip(entries["key"].to_pylist(), entries["value"].to_pylist())
        write_digest_array(_shard_path(folder, version, shard), dict(pairs))
        return pa.table({"shard": [shard]})

    with intermediate_results(spark) as checkpoint:
        rule_entries = parsed.groupBy(
            "host", F.concat("host", "path").alias("key")
        ).agg(F.to_json(F.max("decision")).alias("value"))
        host_entries = parsed.groupBy(
            "host", F.concat(F.lit(HOST_MARK), "host").alias("key")
        ).agg(F.to_json(F.sort_array(F.collect_set(F.length("path")))).alias("value"))
        entries = checkpoint(rule_entries.union(host_entries))
        total_bytes, max_labels = entries.agg(
            F.sum(F.octet_length("key") + F.octet_length("value") + BYTES_PER_ENTRY),
            F.max(F.size(F.split("host", r"\."))),
        ).first()
        shards = (total_bytes or 0) // max_shard_bytes + 1
        sharded = entries.select(
            "key", "value", _shard_id("key", shards).alias("shard")
        )
        written = (
            sharded.groupBy("shard").applyInArrow(write_shard, "shard long").collect()
        )
    metadata = {
        "filled": [row.shard for row in written],
        "shards": shards,
        "labels": max_labels or 1,
    }
    write_model(spark, f"{folder}/versions/{version}", "URL index", metadata)
    return _open_version(spark, folder, version)


def open_url_index(spark: SparkSession, path: str) -> UrlIndex:
    """Open the latest complete index version at ``path``."""
    versions = files.names(spark, f"{path}/versions")
    if not versions:
        raise FileNotFoundError(f"{path} holds no URL index")
    return _open_version(spark, files.qualify_path(spark, path), versions[-1])


def apply_url_rules(
    pages: DataFrame,
    index: UrlIndex,
    *,
    default: str = "allow",
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule``, ``priority`` and ``verdict``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. Matches
    are ranked by highest priority, then longest rule, then longest host. If none match, ``rule`` is
    null and the verdict is ``default``. A port or user name is treated as part of the host.

    A URL that is null or lacks ``://`` has an empty host and path. Output columns overwrite columns
    of the same name. All rows are preserved, including duplicates; empty input gives empty output.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    probe = (
        _make_map_side_probe(index, pages)
        if index.shards == 1
        else _make_shuffle_probe(index)
    )
    df = compute(
        select_with_passthrough(pages, url=url_column),
        host=url_host("url"),
        path=url_path("url"),
    )

    df = compute(
        df, labels=F.split(F.substring_index("host", ".", -index.labels), r"\.")
    )
    host_keys = F.transform(
        F.sequence(F.lit(1), F.size("labels")),
        lambda n: F.concat(
            F.lit(HOST_MARK), F.array_join(F.slice("labels", -n, n), ".")
        ),
    )
    df = probe(compute(df, keys=host_keys), "hosts")

    def build_rule_keys(host: Column) -> Column:
        lengths = F.filter(
            F.from_json(host.value, "array<int>"), lambda n: n <= F.length("path")
        )
        hostname = F.substr(host.key, F.lit(len(HOST_MARK) + 1))
        return F.transform(
            lengths, lambda length: F.concat(hostname, F.left("path", length))
        )

    def build_sort_key(rule: Column) -> Column:
        decision = F.from_json(rule.value, "priority int, verdict string")
        return F.struct(
            decision.priority.alias("priority"),
            F.length(rule.key).alias("length"),
            F.length(F.substring_index(rule.key, "/", 1)).alias("host_length"),
            rule.key.alias("rule"),
            decision.verdict.alias("verdict"),
        )

    df = probe(
        compute(df, keys=F.flatten(F.transform("hosts", build_rule_keys))), "rules"
    )
    df = compute(df, best=F.array_max(F.transform("rules", build_sort_key)))
    results = {
        "host": "host",
        "path": "path",
        "rule": "best.rule",
        "priority": "best.priority",
        "verdict": F.coalesce("best.verdict", F.lit(default)),
    }
    return restore_with_results(pages, df, results)


# Replaces the ``keys`` array column with the matching index entries, under the given column name.
Probe = Callable[[DataFrame, str], DataFrame]


def _make_map_side_probe(index: UrlIndex, pages: DataFrame) -> Probe:
    file_names = [path.rpartition("/")[2] for path in index.paths.values()]
    for path in index.paths.values():
        pages.sparkSession.sparkContext.addFile(path)

    @F.arrow_udf("array<struct<key: string, value: string>>")
    def lookup_entries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arrays = [DigestArray(SparkFiles.get(name)) for name in file_names]
        entry_type = pa.struct({"key": pa.string(), "value": pa.string()})
        for batch in batches:
            matches = (
                arrays[0].find(batch.flatten().unique().to_pylist()) if arrays else {}
            )
            hits = [
                [(k, matches[k]) for k in keys if k in matches]
                for keys in batch.to_pylist()
            ]
            yield pa.array(hits, pa.list_(entry_type))

    return lambda df, output_col: compute(
        df, **{output_col: lookup_entries("keys")}
    ).drop("keys")


def _make_shuffle_probe(index: UrlIndex) -> Probe:
    """Build a probe that deduplicates lookup keys, so frequent hosts do not cause shard skew."""
    paths = index.paths

    def lookup_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[int, DigestArray] = {}
        for batch in batches:
            for shard, shard_rows in groupby(
                batch.to_pylist(), lambda row: row["shard"]
            ):
                if shard in paths:
                    cache = (
                        cache if shard in cache else {shard: DigestArray(paths[shard])}
                    )
                    matches = cache[shard].find([row["key"] for row in shard_rows])
                    columns = [
                        pa.array(list(c), pa.string())
                        for c in (matches, matches.values())
                    ]
                    yield pa.record_batch(columns, ["key", "value"])

    def probe(df: DataFrame, output_col: str) -> DataFrame:
        lookup_keys = materialize(df.select("keys").distinct()).withColumn(
            "key", F.explode("keys")
        )
        matches = (
            lookup_keys.select("key", _shard_id("key", index.shards).alias("shard"))
            .distinct()
            .repartitionByRange("shard", F.xxhash64("key"))
            .sortWithinPartitions("shard")
            .mapInArrow(lookup_entries, "key string, value string")
        )
        hits = lookup_keys.join(matches, "key").groupBy("keys")
        hits = materialize(
            hits.agg(F.collect_list(F.struct("key", "value")).alias(output_col))
        )
        return df.join(hits, "keys", "left").drop("keys")

    return probe


def _open_version(spark: SparkSession, folder: str, version: str) -> UrlIndex:
    metadata = read_model(spark, f"{folder}/versions/{version}", "URL index")
    paths = {shard: _shard_path(folder, version, shard) for shard in metadata["filled"]}
    return UrlIndex(paths, metadata["shards"], metadata["labels"])


def _shard_path(folder: str, version: str, shard: int) -> str:
    return f"{folder}/{version}-{shard}.digests"


def _shard_id(key: str, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
