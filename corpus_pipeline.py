"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All but the last preserve the input schema, updating
``n_chars`` whenever ``text`` changes; extra columns pass through regardless of their names. Each
stage is checkpointed before the next one reads it, so losing an executor only recomputes part of
one stage, and an interrupted run resumes after its last completed stage. Empty input produces
empty output.

    spark-submit corpus_pipeline.py CORPUS OUTPUT [--sequences FOLDER]
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.llm.frames import (
    WORD_PATTERN,
    select_with_passthrough,
    restore_with_results,
)
from railstar.llm.near_duplicates import drop_near_duplicates
from railstar.llm.quality import assess_quality, fit_references
from railstar.llm.queries import fill_sequences, pack_texts, read_corpus
from railstar.llm.repeated_lines import remove_repeated_runs
from railstar.llm.secret_samples import generate_labelled_tokens
from railstar.llm.secret_scan import find_secrets, train_randomness_model
from railstar.llm.stages import compute_corpus_sizes, run_stages, read_stage_result
from railstar.session import build_session
from railstar.workspace import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or matches no corpus language."""
    assessed = assess_quality(
        select_with_passthrough(docs, text="text", lang="lang"), fit_references(docs)
    )
    return restore_with_results(docs, assessed.filter("kept"), {})


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and drop any documents left with no words as a result.

    Documents whose text was already null or empty are kept.
    """
    deduped = remove_repeated_runs(
        select_with_passthrough(docs, doc_id="doc_id", text="text", n_chars="n_chars")
    )
    deduped = deduped.withColumn("changed", F.col("n_removed_lines") > 0)
    return _replace_text(
        docs,
        deduped.filter(~F.col("changed") | F.col("text").rlike(WORD_PATTERN)),
        "text",
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% similarity on 5-word shingles), keeping the lowest id per group.

    Rows with no id or no words are kept.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys and passwords with placeholders. No rows are dropped; null text stays null."""
    model = train_randomness_model(generate_labelled_tokens(docs))
    scanned = find_secrets(
        select_with_passthrough(docs, text="text", n_chars="n_chars"), model
    )
    return _replace_text(
        docs, scanned.withColumn("changed", F.size("spans") > 0), "redacted_text"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's tokens to sequence positions. Null text yields only the end token."""
    return pack_texts(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir`` and return the packed chunks.

    Each stage's result is kept under ``output`` by stage name, because the chunks reference the
    cleaned texts. ``output`` defaults to a new directory in ``spark.checkpoint.dir``.
    """
    output = output or new_scratch_path(spark, "corpus")
    return run_stages(read_corpus(spark, sf_dir), STAGES, sf_dir, output)


def read_training_sequences(spark: SparkSession, output: str) -> DataFrame:
    """Return the padded token ids of a completed run. Requires a unique id for each document."""
    cleaned, placements = (
        read_stage_result(spark, output, name) for name, _ in STAGES[-2:]
    )
    return fill_sequences(placements, cleaned)


def get_corpus_sizes_by_stage(
    spark: SparkSession, sf_dir: str, output: str
) -> DataFrame:
    """Count documents and characters in a completed run's input and after each cleaning stage."""
    cleaned = {name: read_stage_result(spark, output, name) for name, _ in STAGES[:-1]}
    return compute_corpus_sizes({"input": read_corpus(spark, sf_dir), **cleaned})


def main(arguments: Sequence[str] | None = None) -> None:
    """Clean and pack a corpus, or finish a run that stopped, and show what each stage left."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the results of the stages")
    parser.add_argument(
        "--sequences", help="a new folder for the padded token ids, as Parquet"
    )
    options = parser.parse_args(arguments)
    spark = build_session("corpus-pipeline")
    run(spark, options.corpus, options.output)
    if options.sequences:
        read_training_sequences(spark, options.output).write.parquet(options.sequences)
    get_corpus_sizes_by_stage(spark, options.corpus, options.output).show(
        truncate=False
    )


def _replace_text(docs: DataFrame, processed: DataFrame, text: str) -> DataFrame:
    length = F.when(F.col("changed"), F.length(text)).otherwise(F.col("n_chars"))
    return restore_with_results(docs, processed, {"text": text, "n_chars": length})


if __name__ == "__main__":
    main()
