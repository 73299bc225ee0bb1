"""Synthetic test documents and edge cases that every operator must handle."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from railstar.sources.inline import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FUNCTION_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und den von zu das mit sich auf".split(),
}
SYLLABLES = "ba den ko li mar nu pel ra sto ti ve wan zu or es ing".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Four Words Only HERE",
    "four words\tonly\nhere",
    "ÄÖÜ İstanbul ǅ K ſ straße 😀 e\u0301 中文 \u00a0nbsp\u2003em\u3000wide \x85next\x1cfile",
    "nul\x00byte 'll 's don't  two  spaces \n\n \n <|endoftext|> x\n  <|endoftext|>y ",
    "a #b *c $d %e &f |g <h> a #b *c\nsame line\nsame line\n\n\nsame line \n",
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "id doc cut lines words chars blanks marked language raw nearest node keys hosts rules best "
    "scan coded length count copy pool vector digest _aside0 a.b"
).split()


def prose(seed, words=120, language="en"):
    """Generate random sentences in which about a third of the words are function words."""
    rng, sentences = random.Random(seed), []

    def generate_word():
        if rng.random() < 0.35:
            return rng.choices(FUNCTION_WORDS[language], range(10, 0, -1))[0]
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    while words:
        length = min(words, rng.randint(5, 14))
        sentences.append(
            " ".join(generate_word() for _ in range(length)).capitalize() + "."
        )
        words -= length
    return " ".join(sentences)


def replace_random_words(text, num_replacements, seed):
    """Replace randomly chosen words in ``text`` with unique ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def documents(spark, texts, language="en"):
    """Create a documents DataFrame from a list of texts or (id, text) pairs."""
    pairs = texts if texts and isinstance(texts[0], tuple) else enumerate(texts)
    rows = [
        (doc_id, text, language, "web", text and len(text) or 0)
        for doc_id, text in pairs
    ]
    return create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    """Add a column for each internal column name, with that name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES))


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def collect_by_id(df, key="doc_id"):
    """Collect rows as dictionaries indexed by ``key``, which must be unique."""
    rows = df.toArrow().to_pylist()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}


def write_corpus(corpus_dir, texts=(), vectors=(), urls=()):
    """Write documents, embeddings and pages with IDs starting at 0 and return the corpus path."""

    def write_table(name, key, **columns):
        ids = pa.array(range(len(next(iter(columns.values())))), pa.int64())
        pq.write_table(pa.table({key: ids, **columns}), corpus_dir / f"{name}.parquet")

    write_table(
        "documents",
        "doc_id",
        text=pa.array(texts, pa.string()),
        lang=pa.array(
            [None if n % 7 == 0 else "en" for n in range(len(texts))], pa.string()
        ),
        source=pa.nulls(len(texts), pa.string()),
        n_chars=pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    )
    write_table(
        "embeddings", "vec_id", embedding=pa.array(vectors, pa.list_(pa.float32()))
    )
    write_table("pages", "page_id", url=pa.array(urls, pa.string()))
    return str(corpus_dir)
