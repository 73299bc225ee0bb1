"""Deduplicate runs of lines with the winnowing algorithm, using only built-in Spark functions.

1. A window is the shortest run starting at a line that meets the length threshold. The line with
   the minimum hash in each window is a fingerprint. Every qualifying run contains a full window,
   so all its occurrences have a fingerprint at the same offset.
2. Positions are joined on their fingerprint, and fingerprints that occur only once are dropped.
3. The remaining positions are extended left and right until the run meets the threshold. Matching
   runs are grouped rather than compared pairwise, so a line in a billion documents costs a billion
   rows, and a match is found even if the line first occurred in a different context.
4. Boilerplate is often shorter than any window, so each line's document frequency is also computed.
   Runs made up of frequent lines are added to the groups regardless of length.
5. Only the first run in each group is kept. Overlapping removals merge to cover the full match.

Text is read twice and shuffled at most once; all intermediate steps operate on hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstar.functions.columns import list_length
from railstar.llm.frames import (
    WHITESPACE_CHARS,
    compute,
    hint_lookup_join,
    select_with_passthrough,
    restore_with_results,
)
from railstar.workspace import intermediate_results, materialize


@dataclass(frozen=True)
class RunLengthThreshold:
    """Minimum run length: at least ``lines`` lines or ``chars`` characters."""

    lines: int
    chars: int

    @property
    def reach(self) -> int:
        """Maximum lines per candidate run. At least 2, so overlapping runs cover interior blank lines."""
        return max(self.lines, 2)

    def runs_from(self, start: Column) -> Column:
        """Return the qualifying runs of up to ``reach`` lines from index ``start``, shortest first."""
        lengths = F.sequence(
            F.lit(1), F.least(F.lit(self.reach), F.size("lines") - start)
        )
        runs = F.transform(lengths, lambda length: F.slice("lines", start + 1, length))
        return F.filter(
            runs,
            lambda run: (F.size(run) >= self.lines)
            | (_run_char_count(run) >= self.chars),
        )


def remove_repeated_runs(
    docs: DataFrame,
    *,
    min_lines: int = 3,
    min_chars: int = 200,
    min_documents: int | None = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines or ``min_chars`` characters.

    Shorter duplicates, even single lines, are removed if they are boilerplate, meaning each line
    appears in at least ``min_documents`` documents. Pass None to disable boilerplate detection.

    The first occurrence, ordered by ID and then by position in the text, is kept. Lines are split on
    line feeds, trimmed, and compared by 64-bit hash and length. Blank lines neither count toward nor
    interrupt a run; those inside a removed run are removed with it.

    Every row is returned with its deduplicated text, ``n_removed_lines`` and ``removed_runs``
    (zero-based first and last line), overwriting existing columns with these names. Null and empty
    texts are unchanged, and a text with all lines removed becomes empty. Null IDs sort first.
    Different texts with the same ID are ordered by hash; duplicate rows count as one occurrence and
    get the same result. Cost is linear in text length, and empty input produces empty output.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("a run needs at least one line and one character")
    if min_documents is not None and min_documents < 1:
        raise ValueError("boilerplate needs at least one document")
    df = select_with_passthrough(docs, id=id_column, text=text_column)
    df = df.withColumn("doc", F.struct("id", F.xxhash64("text").alias("content")))
    with intermediate_results(docs.sparkSession) as save:
        hashed_df = save(df.select("doc", hash_lines(F.col("text")).alias("lines")))
        common_lines_df = _find_common_lines(hashed_df, min_documents, save)
        removals_df = materialize(
            _find_lines_to_remove(
                hashed_df,
                common_lines_df,
                RunLengthThreshold(min_lines, min_chars),
                save,
            )
        )

    df = df.join(hint_lookup_join(removals_df), "doc", "left")
    has_removals = F.col("cut").isNotNull()
    df = compute(df, lines=F.when(has_removals, F.split("text", "\n")))
    retained_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "cut"
    )
    deduplicated_text = F.array_join(
        F.transform(
            retained_line_numbers, lambda line_number: F.get("lines", line_number)
        ),
        "\n",
    )
    results = {
        text_column: F.when(has_removals, deduplicated_text).otherwise(F.col("text")),
        "n_removed_lines": list_length("cut").cast("long"),
        "removed_runs": _collapse_to_ranges(
            F.coalesce("cut", F.array().cast("array<int>"))
        ),
    }
    return restore_with_results(docs, df, results)


def hash_lines(text: Column) -> Column:
    """Return each non-blank line's hash, index among non-blank lines, original line number and length."""
    numbered_lines = F.transform(
        F.split(text, "\n"),
        lambda line, line_number: F.struct(
            F.btrim(line, F.lit(WHITESPACE_CHARS)).alias("content"),
            line_number.alias("number"),
        ),
    )
    return F.transform(
        F.filter(numbered_lines, lambda line: line.content != ""),
        lambda line, index: F.struct(
            F.xxhash64(line.content).alias("hash"),
            index.alias("index"),
            line.number.alias("number"),
            F.length(line.content).alias("chars"),
        ),
    )


def winnow(hashed_df: DataFrame, threshold: RunLengthThreshold) -> DataFrame:
    """Return the ``index`` and ``fingerprint`` of each window's minimum-hash line (the first on ties)."""
    min_hash_indexes = F.transform(
        "lines",
        lambda line: F.array_min(F.get(threshold.runs_from(line.index), 0)).index,
    )
    fingerprints = F.transform(
        F.array_distinct(F.array_compact(min_hash_indexes)),
        lambda index: F.struct(
            index.alias("index"), F.get("lines", index).hash.alias("fingerprint")
        ),
    )
    return hashed_df.select("doc", F.inline(fingerprints))


def _find_common_lines(
    hashed_df: DataFrame,
    min_documents: int | None,
    save: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``doc`` and ``index`` for each occurrence of a line in at least ``min_documents`` documents."""
    lines_df = hashed_df.select("doc", F.inline("lines"))
    join_keys = ["hash", "chars"]
    if min_documents is None:
        return lines_df.select("doc", "index").limit(0)
    doc_counts_df = lines_df.groupBy(join_keys).agg(
        F.count_distinct("doc").alias("documents")
    )
    common_keys_df = save(
        doc_counts_df.filter(F.col("documents") >= min_documents).select(join_keys)
    )
    return lines_df.join(common_keys_df, join_keys, "left_semi").select("doc", "index")


def _find_lines_to_remove(
    hashed_df: DataFrame,
    common_lines_df: DataFrame,
    threshold: RunLengthThreshold,
    save: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the sorted line numbers to remove (``cut``) for each affected ``doc``.

    Groups are reduced by partial aggregation and materialized before being joined back. Spark can
    split a skewed join on a hot key only if neither side comes directly from an aggregate.
    """
    fingerprints_df = save(winnow(hashed_df, threshold))
    shared_fingerprints_df = save(
        fingerprints_df.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    matches_df = fingerprints_df.join(
        shared_fingerprints_df, "fingerprint", "left_semi"
    )
    candidate_lines_df = matches_df.select("doc", F.col("index").alias("anchor"))
    candidate_lines_df = candidate_lines_df.unionByName(
        common_lines_df, allowMissingColumns=True
    )
    anchors_df = candidate_lines_df.groupBy("doc").agg(
        F.collect_set("anchor").alias("anchors"),
        F.sort_array(F.collect_set("index")).alias("common"),
    )

    anchor_runs = F.flatten(
        F.transform("anchors", lambda anchor: _candidate_runs(anchor, threshold))
    )
    candidates = F.concat(anchor_runs, _boilerplate_runs(F.col("common")))
    runs_df = save(
        hashed_df.join(anchors_df, "doc").select("doc", F.inline(candidates))
    )
    position = F.struct("doc", "first")
    run_groups_df = runs_df.groupBy("hash", "chars").agg(
        F.min(position).alias("earliest"), F.max(position).alias("latest")
    )
    repeated_groups_df = save(run_groups_df.filter("earliest != latest").drop("latest"))
    duplicates_df = runs_df.join(repeated_groups_df, ["hash", "chars"]).filter(
        position != F.col("earliest")
    )
    line_numbers_df = duplicates_df.select(
        "doc", F.explode(F.sequence("first", "last")).alias("number")
    )
    return line_numbers_df.groupBy("doc").agg(
        F.sort_array(F.collect_set("number")).alias("cut")
    )


def _candidate_runs(anchor: Column, threshold: RunLengthThreshold) -> Column:
    """Return all candidate runs that contain the line at ``anchor`` and meet the length threshold."""

    def runs_covering_anchor(start: Column) -> Column:
        return F.filter(
            threshold.runs_from(start), lambda run: start + F.size(run) > anchor
        )

    start_indexes = F.sequence(
        F.greatest(anchor - (threshold.reach - 1), F.lit(0)), anchor
    )
    return F.transform(
        F.flatten(F.transform(start_indexes, runs_covering_anchor)), _summarize_run
    )


def _boilerplate_runs(indexes: Column) -> Column:
    """Return a run per line in the sorted ``indexes``, and per adjacent pair to cover blanks between them."""
    pair_starts = F.filter(
        indexes, lambda index, position: F.get(indexes, position + 1) == index + 1
    )
    return F.concat(
        F.transform(
            indexes, lambda index: _summarize_run(F.slice("lines", index + 1, 1))
        ),
        F.transform(
            pair_starts, lambda index: _summarize_run(F.slice("lines", index + 1, 2))
        ),
    )


def _summarize_run(run: Column) -> Column:
    return F.struct(
        F.xxhash64(run.hash).alias("hash"),
        _run_char_count(run).alias("chars"),
        F.array_min(run.number).alias("first"),
        F.array_max(run.number).alias("last"),
    )


def _run_char_count(run: Column) -> Column:
    return F.aggregate(run, F.lit(0), lambda acc, line: acc + line.chars)


def _collapse_to_ranges(numbers: Column) -> Column:
    """Collapse sorted, distinct numbers into contiguous inclusive ranges."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            numbers, lambda n, index: ~F.get(numbers, index + step).eqNullSafe(n + step)
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.struct(first.alias("first"), last.alias("last")),
    )
