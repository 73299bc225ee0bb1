"""Predefined jobs that run each operator on a full corpus table and return compact results.

A corpus directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url). Vocabularies are read from ``tokenizer_dir``,
which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.llm.bpe import BytePairCodec, encode_texts
from railstar.llm.near_duplicates import find_near_duplicate_groups
from railstar.llm.packing import assemble_sequences, pack_documents
from railstar.llm.pii import detect_pii, train_pii_model
from railstar.llm.pii_examples import generate_synthetic_examples
from railstar.llm.quality import assess_quality, fit_references
from railstar.llm.repeated_lines import remove_repeated_runs
from railstar.llm.search import build_pivot_table, quantize, search_top_k
from railstar.llm.secret_samples import generate_labelled_tokens
from railstar.llm.secret_scan import find_secrets, train_randomness_model
from railstar.llm.token_store import read_token_store, write_token_store
from railstar.llm.tokenizing import Tokenizer, token_count, token_ids
from railstar.llm.urls import build_url_index, build_domain_blocklist, apply_url_rules
from railstar.sources.exports import export_path
from railstar.sources.inline import create_local_dataframe
from railstar.workspace import new_scratch_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_TOKEN = "<|endoftext|>"

# Crawl-specific URL rules, which override the blocklist.
URL_POLICY = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

# Words that put a domain on the blocklist: adult content, advertising, gambling, drugs and spam.
BLOCKED_WORDS = (
    *("ads", "adult", "bets", "betting", "casino", "escort"),
    *("pills", "poker", "porn", "spam", "viagra", "xxx"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read one table from a corpus directory."""
    return spark.read.parquet(export_path(data_dir, table_name))


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th vector by inner product, quantizing to steps of 1/256."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", quantize("embedding", 256).alias("embedding"))
    return search_top_k(
        build_pivot_table(vectors), vectors.filter("vec_id % 50 = 0"), 5
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated boilerplate and repeated runs of at least 3 lines or 200 characters."""
    return remove_repeated_runs(read_corpus(spark, data_dir).select("doc_id", "text"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose 5-word shingles have Jaccard similarity >= 0.85."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir), threshold=0.85)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics and verdict, using references fitted on the corpus."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "lang")
    return assess_quality(docs, fit_references(docs)).drop("text", "lang")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded bytes."""
    codec = BytePairCodec.from_rank_file(
        vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode_texts(read_corpus(spark, data_dir), codec, decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets. Return all spans, plus counts and a digest of pattern matches."""
    docs = read_corpus(spark, data_dir)
    scanned_df = find_secrets(
        docs, train_randomness_model(generate_labelled_tokens(docs))
    )
    return _build_span_report(scanned_df, ("assign", "access", "hex"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by policy (``rule``), falling back to the blocklist (``blocklisted_as``).

    The blocklist contains every crawled domain with a blocked word in its name.
    """
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    policy = create_local_dataframe(spark, URL_POLICY, "rule string, verdict string")
    blocklist = build_domain_blocklist(pages, BLOCKED_WORDS).withColumn(
        "verdict", F.lit("block")
    )
    rules = policy.selectExpr("*", "1 AS priority").union(
        blocklist.selectExpr("*", "0")
    )
    return apply_url_rules(pages, build_url_index(rules)).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("priority") == 1, F.col("rule")).alias("rule"),
        "verdict",
        F.when(F.col("priority") == 0, F.col("rule")).alias("blocklisted_as"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's placement, including its end token, in sequences of 512 to 8,192 tokens."""
    return pack_texts(read_corpus(spark, data_dir), tokenizer_dir)


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` by token count under the training tokenizer, including one end token each."""
    tokenizer = Tokenizer.from_file(vocabulary_path(TRAINING_TOKENIZER, tokenizer_dir))
    n_tokens = token_count("text", tokenizer) + 1
    return pack_documents(docs.select("doc_id", n_tokens.alias("n_tokens")))


def fill_sequences(
    placements: DataFrame, docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assemble the sequences that ``pack_texts`` planned for ``docs``, padded with the end token."""
    tokenizer = Tokenizer.from_file(vocabulary_path(TRAINING_TOKENIZER, tokenizer_dir))
    end_id = tokenizer.id_of(END_TOKEN)
    ids = F.array_append(token_ids("text", tokenizer), end_id).alias("token_ids")
    return assemble_sequences(placements, docs.select("doc_id", ids), pad_id=end_id)


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back their offsets, lengths and checksums."""
    tokenizer = Tokenizer.from_file(vocabulary_path(TRAINING_TOKENIZER, tokenizer_dir))
    path = new_scratch_path(spark, "tokens")
    write_token_store(read_corpus(spark, data_dir), path, tokenizer, end_id=0)
    stored_df = read_token_store(spark, path, as_bytes=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for PII. Return all spans, plus counts and a digest of pattern matches."""
    model = train_pii_model(generate_synthetic_examples(spark))
    scanned_df = detect_pii(read_corpus(spark, data_dir), model)
    return _build_span_report(scanned_df, ("email", "ip", "card", "phone"))


def _build_span_report(scanned_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("spans", lambda span: span.score.isNull())
    return scanned_df.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
