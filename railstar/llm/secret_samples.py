"""Synthetic training tokens for the randomness model, for use when no labelled data exists."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstar.llm.frames import bounded_sample, select_inputs

# Common alphabets for secret keys: hexadecimal, Base32, Base36, Base62, Base64 and URL-safe Base64.
KEY_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    digits + ascii_lowercase,
    digits + ascii_uppercase,
    digits + ascii_letters,
    digits + ascii_letters + "+/",
    digits + ascii_letters + "-_",
)

# Words that are common in code identifiers and paths, regardless of the corpus language.
CODE_VOCABULARY = """
    abstract access account adapter address application array async attribute authentication
    background base binary buffer build button cache callback change check class client column
    command common component config connection container content context controller convert count
    create current customer data default delete dependency description development directory display
    document download element enable environment error event example exception execute factory field
    file filter find format function get global group handler header helper image implementation
    index information initialize input instance interface internal item java json key layout length
    library list listener load local manager maximum memory message method minimum model module name
    network next number object option output package parameter parse path permission pool position
    process product property provider public query queue read register remove repository request
    resource response result retry schedule search security server service session set size source
    state status stream string support system table task template test thread timeout transaction
    type update user util validate value version view window with worker write
""".split()

SAMPLES_PER_TASK = 10_000


def generate_labelled_tokens(
    docs: DataFrame,
    *,
    samples: int = 40_000,
    sample_documents: int = 1000,
    sample_words: int = 20_000,
    text_column: str = "text",
) -> DataFrame:
    """Generate ``samples`` deterministic, class-balanced rows of ``token`` and ``is_random``.

    Random tokens are drawn from common key alphabets. Non-random tokens are words and identifiers
    built from programming terms and up to ``sample_words`` words from ``sample_documents`` texts,
    so that long words in the corpus's languages aren't flagged as random. ``docs`` may be empty.
    """
    texts_df = bounded_sample(select_inputs(docs, text=text_column), sample_documents)
    word_matches = F.regexp_extract_all(
        "text", F.lit(r"(?<![\w+/=])[A-Za-z][a-z]{1,39}(?![\w+/=])"), 0
    )
    words_df = (
        texts_df.select(F.explode(word_matches).alias("word"))
        .distinct()
        .orderBy(F.xxhash64("word"))
    )
    corpus_words = [
        row.word.lower() for row in words_df.take(sample_words)
    ] or CODE_VOCABULARY

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch["id"].to_pylist()
            labels = [seed % 2 == 1 for seed in seeds]
            tokens = [
                (
                    _generate_key(rng)
                    if is_random
                    else _generate_identifier(rng, corpus_words)
                )
                for rng, is_random in zip(map(random.Random, seeds), labels)
            ]
            yield pa.record_batch({"token": tokens, "is_random": labels})

    seeds_df = docs.sparkSession.range(
        samples, numPartitions=samples // SAMPLES_PER_TASK + 1
    )
    return seeds_df.mapInArrow(generate_batches, "token string, is_random boolean")


def _generate_key(rng: random.Random) -> str:
    return "".join(rng.choices(rng.choice(KEY_ALPHABETS), k=rng.randint(16, 48)))


def _generate_identifier(rng: random.Random, corpus_words: Sequence[str]) -> str:
    parts = rng.choices(
        rng.choice([CODE_VOCABULARY, corpus_words]), k=rng.randint(1, 4)
    )
    if rng.random() < 0.25:
        version = f"v{rng.randrange(10)}"
        year = rng.randint(1990, 2035)
        number = rng.choice([rng.randrange(100), version, year])
        parts.insert(rng.randint(1, len(parts)), str(number))
    convert_case = rng.choice([str.lower, str.lower, str.capitalize, str.upper])
    return rng.choice(["", "", "", "_", "_", "-", "/"]).join(map(convert_case, parts))
