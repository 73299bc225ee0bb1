"""Persist fitted models as small JSON files so later runs score new documents consistently."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from railstar import files


def write_model(spark: SparkSession, path: str, kind: str, content: Any) -> None:
    """Atomically write a model to ``path``, which must not already exist."""
    if files.exists(spark, path):
        raise FileExistsError(path)
    files.write_json(
        spark, files.qualify_path(spark, path), {"kind": kind, "content": content}
    )


def read_model(spark: SparkSession, path: str, kind: str) -> Any:
    """Read a model file's content, checking that it was written with the same ``kind``."""
    document = files.read_json(spark, path)
    if document is None:
        raise FileNotFoundError(path)
    if not isinstance(document, dict) or document.get("kind") != kind:
        raise ValueError(f"{path} holds no {kind}")
    return document["content"]
