"""Detect and redact PII using high-confidence rules, plus boosted trees for ambiguous cases.

Candidate generators produce overlapping spans, which the trees score by format and context. Each
PII kind has a decision threshold calibrated on held-out texts. When candidates overlap, the one
with the highest probability is kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.llm.boosting import (
    FEATURE_VALUES,
    BoostedTrees,
    fit_platt_scaling,
    find_precision_threshold,
    sigmoid,
)
from railstar.llm.frames import bounded_sample, select_inputs
from railstar.llm.model_files import read_model, write_model
from railstar.llm.pii_candidates import (
    PII_KINDS,
    candidates,
    find_high_confidence_spans,
    features,
    may_contain_pii,
)
from railstar.llm.spans import Span, build_coverage_mask, mark_spans
from railstar.workspace import intermediate_results

CANDIDATES_PER_BATCH = 4096
HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with Platt scaling coefficients and a probability threshold per PII kind."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    def likely_spans(self, text: str) -> Iterator[Span]:
        """Yield candidates that meet their kind's threshold, with the probability as the score."""
        candidate_spans = candidates(text)
        while batch := list(islice(candidate_spans, CANDIDATES_PER_BATCH)):
            margins = self.trees.margins(_extract_features(text, batch))
            for span, probability in zip(
                batch, sigmoid(np.polyval(self.calibration, margins))
            ):
                if probability >= self.thresholds[span.kind]:
                    yield span._replace(score=float(probability))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        trees = {name: values.tolist() for name, values in asdict(self.trees).items()}
        write_model(
            spark, path, "personal data model", {**asdict(self), "trees": trees}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PiiModel:
        """Load a saved model from ``path``."""
        model_data = read_model(spark, path, "personal data model")
        if tuple(model_data["thresholds"]) != PII_KINDS:
            raise ValueError(f"{path} was trained for other kinds of personal data")
        trees = BoostedTrees(
            **{name: np.array(values) for name, values in model_data["trees"].items()}
        )
        return cls(trees, tuple(model_data["calibration"]), model_data["thresholds"])


def train_pii_model(
    examples: DataFrame,
    *,
    max_candidates: int = 30_000,
    precision: float = 0.98,
    min_probability: float = 0.5,
    text_column: str = "text",
    spans_column: str = "spans",
) -> PiiModel:
    """Train a model on texts labelled with ground-truth spans (``kind``, ``start``, ``end``).

    Candidate generation and feature extraction run in Spark, and at most ``max_candidates`` are
    sampled for fitting. Candidates from a quarter of the texts are held out to calibrate the
    probabilities and set each kind's threshold as low as ``precision`` and ``min_probability``
    allow. A kind that cannot reach the target precision is never predicted. Null spans are treated
    as no spans. Raises ``ValueError`` if there are too few examples.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                row
                for example in batch.to_pylist()
                for row in _label_candidates(**example)
            )
            while chunk := list(islice(rows, CANDIDATES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk)

    texts = select_inputs(examples, text=text_column, spans=spans_column).dropna(
        subset="text"
    )
    labelled_candidates = texts.withColumn("example", F.xxhash64("text")).mapInArrow(
        featurize_batches, "example long, kind string, features binary, label boolean"
    )
    with intermediate_results(examples.sparkSession) as save:
        sample = bounded_sample(save(labelled_candidates), max_candidates).toArrow()
    example_ids, kinds, packed_features, labels = (
        column.to_numpy() for column in sample.columns
    )
    is_holdout = example_ids % HOLDOUT_MODULUS == 0
    if is_holdout.all() or not is_holdout.any():
        raise ValueError("too few labelled examples to train and calibrate on")

    feature_matrix = np.frombuffer(b"".join(packed_features), np.uint8).reshape(
        len(labels), -1
    )
    trees = BoostedTrees.fit(feature_matrix[~is_holdout], labels[~is_holdout])
    margins, kinds, labels = (
        trees.margins(feature_matrix[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    calibration = fit_platt_scaling(margins, labels)
    probabilities = sigmoid(np.polyval(calibration, margins))
    thresholds = {
        kind: find_precision_threshold(
            probabilities[kinds == kind],
            labels[kinds == kind],
            precision,
            min_probability,
        )
        for kind in PII_KINDS
    }
    return PiiModel(trees, calibration, thresholds)


def detect_pii(
    docs: DataFrame, model: PiiModel, *, text_column: str = "text"
) -> DataFrame:
    """Scan each full text for PII and add ``spans`` and ``redacted_text`` columns.

    Email and IPv4 addresses, valid card numbers and international phone numbers are always marked,
    without a score. The model adds spans that overlap neither these nor each other. Score ties are
    broken by longest span, then earliest start. Names and postal addresses are not detected.

    Null and empty texts have no spans and are left unchanged. Existing columns with the output
    names are overwritten. Each row is scanned independently in linear time, so duplicate rows are
    preserved and empty input produces an empty DataFrame.
    """

    def find_spans(text: str) -> list[Span]:
        if not may_contain_pii(text):
            return []
        spans = find_high_confidence_spans(text)
        coverage_mask = build_coverage_mask(text, spans)
        for span in sorted(model.likely_spans(text), key=_span_priority_key):
            if coverage_mask.find(1, span.start, span.end) < 0:
                coverage_mask[span.start : span.end] = b"\1" * (span.end - span.start)
                spans.append(span)
        return spans

    return mark_spans(docs, find_spans, text_column)


def _span_priority_key(span: Span) -> tuple:
    return -span.score, span.start - span.end, span.start


def _extract_features(text: str, spans: Sequence[Span]) -> np.ndarray:
    feature_matrix = np.array([features(text, span) for span in spans])
    return np.minimum(feature_matrix, FEATURE_VALUES - 1).astype(np.uint8)


def _label_candidates(
    text: str, spans: list[dict] | None, example: int
) -> Iterator[dict]:
    true_spans = {
        Span(span["kind"], span["start"], span["end"]) for span in spans or () if span
    }
    candidate_spans = list(candidates(text))
    for span, feature_vector in zip(
        candidate_spans, _extract_features(text, candidate_spans)
    ):
        yield dict(
            example=example,
            kind=span.kind,
            features=bytes(feature_vector),
            label=span in true_spans,
        )
