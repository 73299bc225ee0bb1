"""Text spans flagged by a scanner, and helpers to redact them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstar.llm.batches import map_texts
from railstar.llm.frames import compute, select_with_passthrough, restore_with_results

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double>>"


class Span(NamedTuple):
    """A code point range ``[start, end)``. Only spans detected by a model have a ``score``."""

    kind: str
    start: int
    end: int
    score: float | None = None


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace sorted spans with ``[KIND]``. Overlapping spans are merged and use the first kind."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def build_coverage_mask(text: str, spans: Sequence[Span]) -> bytearray:
    """Return a mask with 1 for each code point of ``text`` covered by ``spans``, else 0."""
    mask = bytearray(len(text))
    for span in spans:
        mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return mask


def mark_spans(
    docs: DataFrame, find_spans: Callable[[str], list[Span]], text_column: str
) -> DataFrame:
    """Add ``spans`` (stably sorted by start) and ``redacted_text`` columns without a shuffle."""

    def scan(texts: list[str]) -> list[tuple]:
        spans_per_text = (
            sorted(find_spans(text), key=lambda span: span.start) for text in texts
        )
        # Return None for texts with no spans to avoid sending unchanged text back to Spark.
        return [
            (spans, redact(text, spans) if spans else None)
            for text, spans in zip(texts, spans_per_text)
        ]

    scan_result = map_texts(
        "text", scan, f"struct<spans: {SPANS_TYPE}, redacted: string>"
    )
    scanned_df = compute(
        select_with_passthrough(docs, text=text_column), scan=scan_result
    )
    result_columns = {
        "spans": "scan.spans",
        "redacted_text": F.coalesce("scan.redacted", "text"),
    }
    return restore_with_results(docs, scanned_df, result_columns)
