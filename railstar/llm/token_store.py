"""Store a corpus as a single sequence of token ids, encoded with directly addressable codes.

A store is a folder with ``shards/*.tokens`` and a Parquet ``manifest`` table that lists the shards
with their starting token offsets. Each shard is an array file holding whole encoded documents,
their ids and their offsets. The manifest is written last and is the source of truth for the
store's contents, so orphaned files from failed tasks are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from railstar import files
from railstar.llm.addressable_codes import AddressableCodes, encode_to_arrays
from railstar.llm.array_files import mmap_arrays, write_arrays
from railstar.llm.batches import iter_batch_slices
from railstar.llm.frames import select_inputs, text_or_empty
from railstar.llm.tokenizing import Tokenizer
from railstar.workspace import intermediate_results

MANIFEST_SCHEMA = "shard string, documents long, tokens long, start long"
TOKENS_PER_BATCH = 1 << 17
TOKENS_PER_PAGE = 1 << 20


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    *,
    end_id: int,
    tokens_per_shard: int = 1 << 24,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write each full text's token ids, followed by ``end_id``, ordered by integer document id.

    ``path`` must not exist. A shard is closed once it reaches ``tokens_per_shard``, and documents
    never span shards. Null and empty texts produce only ``end_id``. Null ids sort first, rows with
    duplicate ids are all written in text hash order, and other columns are ignored.
    Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    shards_dir = f"{files.qualify_path(spark, path)}/shards"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        shards = _group_into_shards(
            _encode_batches(batches, tokenizer, end_id), tokens_per_shard
        )
        for shard_index, (doc_ids, token_ids, token_counts) in enumerate(shards):
            shard_name = f"{partition_id:08d}-{shard_index:06d}.tokens"
            _write_shard(f"{shards_dir}/{shard_name}", doc_ids, token_ids, token_counts)
            entry = dict(
                task=partition_id,
                shard=shard_name,
                documents=len(token_counts),
                tokens=len(token_ids),
            )
            yield pa.RecordBatch.from_pylist([entry])

    # Sort before tokenizing: texts are smaller than their token ids, and range-partition sampling
    # then needs no tokenization. The source partition id lets duplicates spread across partitions.
    df = select_inputs(docs, id=id_column, text=text_column).withColumn(
        "id", F.col("id").cast("long")
    )
    df = df.withColumn("origin", F.spark_partition_id())
    df = df.orderBy("id", F.xxhash64("text"), "origin")
    df = df.select("id", text_or_empty("text").alias("text"))
    with intermediate_results(spark) as save:
        shards_df = df.mapInArrow(
            write_partition, "task long, shard string, documents long, tokens long"
        )
        _with_start_offsets(save(shards_df)).write.parquet(f"{path}/manifest")


def read_token_store(
    spark: SparkSession, path: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` offset, ``n_tokens`` and ``token_ids``.

    With ``as_bytes``, token ids are packed as little-endian uint32 bytes instead of an array.
    """
    shards_dir = f"{files.qualify_path(spark, path)}/shards"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _read_shard(
                    f"{shards_dir}/{row['shard']}", row["start"], as_bytes
                )

    manifest_df = _manifest(spark, path)
    ids_type = "binary" if as_bytes else "array<long>"
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    )


def lookup_tokens(
    positions: DataFrame, path: str, *, position_column: str = "position"
) -> DataFrame:
    """Return the ``token_id`` at each distinct in-range ``position``, decoding only those."""
    spark = positions.sparkSession
    shards_dir = f"{files.qualify_path(spark, path)}/shards"

    def lookup_page(requests: pa.Table) -> pa.Table:
        codes = AddressableCodes(
            mmap_arrays(f"{shards_dir}/{requests['shard'][0].as_py()}")
        )
        token_ids = codes.take(
            requests["position"].to_numpy() - requests["start"].to_numpy()
        )
        return pa.table(
            {"position": requests["position"], "token_id": token_ids.astype(np.int64)}
        )

    # Bucket positions and shard ranges into pages to turn the range join into an equi-join.
    pages = F.expr(
        f"sequence(start DIV {TOKENS_PER_PAGE}, (start + tokens) DIV {TOKENS_PER_PAGE})"
    )
    requests_df = select_inputs(positions, position=position_column).selectExpr(
        "bigint(position) AS position"
    )
    return (
        requests_df.distinct()
        .withColumn("page", F.expr(f"position DIV {TOKENS_PER_PAGE}"))
        .join(_manifest(spark, path).withColumn("page", F.explode(pages)), "page")
        .filter("position >= start AND position < start + tokens")
        .groupBy("shard", "page")
        .applyInArrow(lookup_page, "position long, token_id long")
    )


def _with_start_offsets(shards_df: DataFrame) -> DataFrame:
    """Add each shard's global token offset. Only per-task totals go through a single partition."""

    def sum_preceding_tokens(window: WindowSpec) -> Column:
        return F.sum("tokens").over(window) - F.col("tokens")

    tasks_df = shards_df.groupBy("task").agg(F.sum("tokens").alias("tokens"))
    tasks_df = tasks_df.select(
        "task", sum_preceding_tokens(Window.orderBy("task")).alias("first")
    )
    start_offset = F.col("first") + sum_preceding_tokens(
        Window.partitionBy("task").orderBy("shard")
    )
    return shards_df.join(tasks_df, "task").select(
        "shard", "documents", "tokens", start_offset.alias("start")
    )


def _manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(files.literal(f"{path}/manifest"))


DocumentBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, end_id: int
) -> Iterator[DocumentBatch]:
    """Yield batches of document ids, flattened token ids and per-document token counts."""
    for batch in batches:
        row_offset = 0
        for token_ids, token_counts in tokenizer.encode(batch["text"]):
            doc_ids = batch["id"].take(
                np.arange(row_offset, row_offset + len(token_counts))
            )
            yield doc_ids, np.insert(
                token_ids, np.cumsum(token_counts), end_id
            ), token_counts + 1
            row_offset += len(token_counts)


def _group_into_shards(
    batches: Iterator[DocumentBatch], tokens_per_shard: int
) -> Iterator[DocumentBatch]:
    buffer: list[DocumentBatch] = []

    def flush() -> DocumentBatch:
        doc_ids, token_ids, token_counts = zip(*buffer)
        buffer.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate(token_counts),
        )

    buffered_tokens = 0
    for batch in batches:
        buffer.append(batch)
        buffered_tokens += len(batch[1])
        if buffered_tokens >= tokens_per_shard:
            yield flush()
            buffered_tokens = 0
    if buffer:
        yield flush()


def _write_shard(
    path: str, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
) -> None:
    doc_arrays = {
        "doc_ids": doc_ids.fill_null(0).to_numpy(),
        "without_id": np.array([doc_ids.null_count], "<i8"),
        "borders": np.append(0, np.cumsum(token_counts, dtype="<i8")),
    }
    write_arrays(path, doc_arrays | encode_to_arrays(token_ids))


def _read_shard(
    path: str, start_offset: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    arrays = mmap_arrays(path)
    codes = AddressableCodes(arrays)
    for doc_slice in iter_batch_slices(np.diff(arrays["borders"]), TOKENS_PER_BATCH):
        doc_offsets = arrays["borders"][doc_slice.start : doc_slice.stop + 1]
        token_ids = codes.stretch(doc_offsets[0], doc_offsets[-1])
        batch_offsets = (doc_offsets - doc_offsets[0]).astype("<i4")
        if as_bytes:
            buffers = [
                None,
                pa.py_buffer(4 * batch_offsets),
                pa.py_buffer(token_ids.astype("<u4", copy=False)),
            ]
            doc_tokens = pa.Array.from_buffers(
                pa.binary(), len(batch_offsets) - 1, buffers
            )
        else:
            doc_tokens = pa.ListArray.from_arrays(
                batch_offsets, token_ids.astype(np.int64)
            )
        null_id_mask = (
            np.arange(doc_slice.start, doc_slice.stop) < arrays["without_id"][0]
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(arrays["doc_ids"][doc_slice], mask=null_id_mask),
                "start": start_offset + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "token_ids": doc_tokens,
            }
        )
