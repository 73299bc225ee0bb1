"""All-or-nothing, idempotent table commits based on directory renames.

New rows are written to a staging directory next to the table. A single rename commits it as a
pending batch. Its partition directories are then renamed into the table, and the rest is kept as
the commit record. If the process stops midway, the next table access completes the commit.
"""

from __future__ import annotations

import threading
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from railstar import files

_COMMIT_RECORD_FILE = "_batch.json"
_LOCKS = [threading.RLock() for _ in range(64)]


@dataclass(frozen=True)
class Batch:
    """A commit record: the partitions written to (``added``) and removed (``retired``)."""

    added: list[str]
    retired: list[str]
    note: dict[str, Any]


@dataclass(frozen=True)
class CommitLog:
    """The commit log of the table at ``table``, which has ``depth`` partition levels.

    A batch is appended to an existing partition as a subdirectory. Catalog tables don't read
    subdirectories, so with ``flat`` its files are moved into the partition individually instead.
    """

    spark: SparkSession
    table: str
    depth: int
    flat: bool

    def commit(
        self,
        name: str,
        staging_dir: str,
        *,
        retire: Collection[str] = (),
        note: Mapping[str, Any] | None = None,
        only: Collection[str] | None = None,
    ) -> Batch:
        """Commit the staged partitions, or the subset in ``only``, replacing those in ``retire``.

        Replaced partitions move to a backup directory. If a batch with this ``name`` is already
        committed, the table is unchanged and the existing batch is returned.
        """
        staged = (
            files.names(self.spark, staging_dir, self.depth) if self.depth else [""]
        )
        added = [partition for partition in staged if only is None or partition in only]
        with self._lock:
            self.finish_pending()
            retired = [
                p for p in retire if files.exists(self.spark, f"{self.table}/{p}")
            ]
            record = {"added": added, "retired": retired, "note": dict(note or {})}
            files.write_json(self.spark, f"{staging_dir}/{_COMMIT_RECORD_FILE}", record)
            files.move(self.spark, staging_dir, f"{self._pending}/{name}")
            return self.batch(name)

    def batch(self, name: str) -> Batch | None:
        """Return the committed batch with this name, or None."""
        self.finish_pending()
        record = files.read_json(
            self.spark, f"{self._done}/{name}/{_COMMIT_RECORD_FILE}"
        )
        return record and Batch(**record)

    def finish_pending(self) -> None:
        """Complete batches that were committed but not yet moved into the table."""
        with self._lock:
            for name in files.names(self.spark, self._pending):
                self._finish(name)

    def _finish(self, name: str) -> None:
        spark = self.spark
        batch_dir = f"{self._pending}/{name}"
        backup_dir = f"{self.table}_replaced/{name}"
        if files.exists(spark, f"{self._done}/{name}"):
            files.move(
                spark, batch_dir, f"{backup_dir}-{files.generate_sortable_name()}"
            )
            return
        batch = Batch(**files.read_json(spark, f"{batch_dir}/{_COMMIT_RECORD_FILE}"))
        for partition in batch.retired:
            if not files.exists(spark, f"{backup_dir}/{partition}"):
                files.move(
                    spark, f"{self.table}/{partition}", f"{backup_dir}/{partition}"
                )
        for partition in batch.added:
            if files.exists(spark, f"{batch_dir}/{partition}"):
                self._move_in(
                    f"{batch_dir}/{partition}", f"{self.table}/{partition}", name
                )
        files.move(spark, batch_dir, f"{self._done}/{name}")

    def _move_in(self, source: str, target: str, name: str) -> None:
        if self.depth and not files.exists(self.spark, target):
            files.move(self.spark, source, target)
        elif self.depth and not self.flat:
            files.move(self.spark, source, f"{target}/batch-{name}")
        else:
            part_files = files.names(self.spark, source)
            files.move_all(
                self.spark,
                {f"{source}/{file}": f"{target}/{file}" for file in part_files},
            )

    @property
    def _pending(self) -> str:
        return f"{self.table}_batches/pending"

    @property
    def _done(self) -> str:
        return f"{self.table}_batches/done"

    @property
    def _lock(self) -> threading.RLock:
        return _LOCKS[hash(self.table) % len(_LOCKS)]
