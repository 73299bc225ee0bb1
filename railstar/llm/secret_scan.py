"""Detect keys and passwords using regex patterns and Markov-model randomness scores.

One character-level model is trained on random strings and another on ordinary words and
identifiers. A token is flagged as a secret if it is much more likely under the first. Unlike an
entropy threshold, this avoids false positives on long compound words and camelCase names.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.llm.frames import compute, select_inputs
from railstar.llm.model_files import read_model, write_model
from railstar.llm.spans import Span, build_coverage_mask, mark_spans

# (kind, regex, minimum value length). The value is the last group, or the whole match if none.
PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 18),
    ("hex", "[0-9a-f]{16,}", 16),
)

# The model alphabet, grouped by character class. The space is the start-of-token marker.
SYMBOL_CLASSES = (" ", ascii_lowercase, ascii_uppercase, digits, "+/", "_-")
SYMBOLS = "".join(SYMBOL_CLASSES)
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
SYMBOL_NUMBERS = bytes.maketrans(SYMBOLS.encode(), bytes(range(len(SYMBOLS))))

# Weights of the trigram, bigram and character-class trigram estimates.
INTERPOLATION_WEIGHTS = (0.4, 0.25, 0.35)


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 ratios of random to ordinary transition probabilities, one per symbol trigram."""

    log_ratios: np.ndarray

    def score(self, token: str) -> float:
        """Return the token's log-likelihood ratio in bits; positive means more likely random."""
        symbol_ids = np.frombuffer(
            f"  {token}".encode().translate(SYMBOL_NUMBERS), np.uint8
        )
        return float(
            self.log_ratios[symbol_ids[:-2], symbol_ids[1:-1], symbol_ids[2:]].sum(
                dtype=float
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        write_model(spark, path, "randomness model", self.log_ratios.tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RandomnessModel:
        """Load the model saved at ``path``."""
        return cls(np.array(read_model(spark, path, "randomness model"), np.float32))


def train_randomness_model(
    samples: DataFrame, *, token_column: str = "token", label_column: str = "is_random"
) -> RandomnessModel:
    """Fit the random and ordinary second-order Markov chains to all labelled ``samples``.

    Spark counts the transitions, and the alphabet size bounds the collected result. Rows with nulls
    are dropped, and tokens are split on characters outside the alphabet. With no samples, all
    character classes are equally likely.
    """
    segments = F.regexp_extract_all("token", F.lit(f"{TOKEN_CHARACTER}+"), 0)
    df = select_inputs(samples, token=token_column, label=label_column).dropna()
    df = df.select(F.col("label").cast("boolean"), F.explode(segments).alias("run"))
    df = compute(df, symbols=F.concat(F.lit("  "), "run").cast("binary"))
    trigrams = F.transform(
        F.sequence(F.lit(1), F.length("symbols") - 2),
        lambda pos: F.substring("symbols", pos, 3),
    )
    counts_df = (
        df.select("label", F.explode(trigrams).alias("step"))
        .groupBy("label", "step")
        .count()
    )

    labels, trigrams, totals = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    symbol_ids = np.frombuffer(
        b"".join(trigrams).translate(SYMBOL_NUMBERS), np.uint8
    ).reshape(-1, 3)
    counts = np.zeros((2, *[len(SYMBOLS)] * 3))
    counts[(labels.astype(int), *symbol_ids.T)] = totals
    ordinary_probs, random_probs = map(_transition_probabilities, counts)
    return RandomnessModel(np.log2(random_probs / ordinary_probs).astype(np.float32))


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    min_length: int = 16,
    min_bits: float = 10.0,
    min_bits_per_character: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Scan each full text for secrets and add ``spans`` and ``redacted_text`` columns.

    The kinds ``assign``, ``access`` and ``hex`` come from regex patterns. The model adds scored
    ``random`` spans for tokens of at least ``min_length`` characters that the patterns don't fully
    cover and that meet both score thresholds.

    Null and empty texts have no spans and are left unchanged. Existing columns with the same names
    are overwritten. Each row is scanned independently in linear time, so duplicates are preserved
    and empty input gives empty output.
    """
    patterns = [
        (kind, re.compile(pattern), min_value_length)
        for kind, pattern, min_value_length in PATTERNS
    ]
    token_pattern = re.compile(f"{TOKEN_CHARACTER}{{{min_length},}}")

    def find_spans(text: str) -> list[Span]:
        spans = [
            Span(kind, *match.span())
            for kind, pattern, min_value_length in patterns
            for match in pattern.finditer(text)
            if len(match[pattern.groups]) >= min_value_length
        ]
        coverage_mask = build_coverage_mask(text, spans)
        for token in token_pattern.finditer(text):
            if coverage_mask.find(0, *token.span()) >= 0:
                bits = model.score(token[0])
                if bits >= max(min_bits, min_bits_per_character * len(token[0])):
                    spans.append(Span("random", *token.span(), bits))
        return spans

    return mark_spans(docs, find_spans, text_column)


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Interpolate trigram, bigram and class estimates; rare contexts back off in that order."""
    class_ids = np.repeat(
        np.arange(len(SYMBOL_CLASSES)), list(map(len, SYMBOL_CLASSES))
    )
    one_hot = np.eye(len(SYMBOL_CLASSES))[class_ids]
    class_transitions = (
        np.einsum("abc,ai,bj,ck->ijk", counts, one_hot, one_hot, one_hot, optimize=True)
        + 1
    )
    class_transitions /= class_transitions.sum(axis=2, keepdims=True) * one_hot.sum(
        axis=0
    )
    class_probs = class_transitions[np.ix_(class_ids, class_ids, class_ids)]

    def smooth(observed: np.ndarray, prior: np.ndarray) -> np.ndarray:
        return (observed + len(SYMBOLS) * prior) / (
            observed.sum(axis=2, keepdims=True) + len(SYMBOLS)
        )

    bigram_probs = smooth(counts.sum(axis=0, keepdims=True), class_probs)
    estimates = (smooth(counts, bigram_probs), bigram_probs, class_probs)
    return sum(
        weight * estimate for weight, estimate in zip(INTERPOLATION_WEIGHTS, estimates)
    )
