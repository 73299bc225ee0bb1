"""Surrogate keys and content digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railstar.functions.columns import ColumnOrName, as_column


def random_uuid_key() -> Column:
    """Generate a UUID per row. The result is nondeterministic, so write it out before reuse."""
    return F.expr("uuid()")


def deterministic_key(*parts: ColumnOrName) -> Column:
    """Derive a UUID-formatted surrogate key from the natural key, stable across jobs.

    The key is the MD5 of the parts, each encoded as ``length:text`` (``-`` for null) and joined by
    ``|``. The length prefix prevents collisions such as ``("a|b", "c")`` and ``("a", "b|c")``.
    """
    texts = [as_column(part).cast("string") for part in parts]
    length_prefixed = [
        F.coalesce(
            F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    ]
    digest = F.md5(F.concat_ws("|", *length_prefixed))
    return F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")


def content_digest(*columns: str) -> Column:
    """Return a 32-byte digest to shuffle in place of wide or nested columns.

    Uses the SHA-256 of their JSON, which distinguishes null from empty and preserves array order.
    """
    return F.unhex(
        F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "true"}), 256)
    )
