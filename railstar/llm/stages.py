"""Pipeline stages checkpointed to an output folder, so that runs can be resumed and inspected."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar import files

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    docs: DataFrame, stages: Sequence[tuple[str, Stage]], data_dir: str, output_dir: str
) -> DataFrame:
    """Run each stage on the previous stage's saved result and return the final result.

    ``docs`` must be read directly from files. Each result is committed atomically to
    ``output_dir/<stage name>``, and completed stages are skipped. Raises an error if ``output_dir``
    belongs to a run with different input files or stages, because its results would be stale.
    """
    spark = docs.sparkSession
    _register_or_validate_run(
        spark,
        output_dir,
        {
            "input": _fingerprint_input_files(docs),
            "stages": [name for name, _ in stages],
        },
    )
    for name, stage in stages:
        if not files.exists(spark, f"{output_dir}/{name}"):
            with files.staging_folder(
                spark, f"{output_dir}/_unfinished"
            ) as staging_path:
                stage(spark, docs, data_dir).write.parquet(staging_path)
                files.move(spark, staging_path, f"{output_dir}/{name}")
        docs = read_stage_result(spark, output_dir, name)
    return docs


def read_stage_result(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the saved result of stage ``name`` from ``output_dir``."""
    return spark.read.parquet(files.literal(f"{output_dir}/{name}"))


def compute_corpus_sizes(versions: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``documents`` and ``characters`` in each named corpus version, numbered from 0."""
    size_dfs = (
        docs.agg(
            F.lit(step).alias("step"),
            F.lit(name).alias("stage"),
            F.count("*").alias("documents"),
            F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("characters"),
        )
        for step, (name, docs) in enumerate(versions.items())
    )
    return reduce(DataFrame.union, size_dfs).orderBy("step")


def _register_or_validate_run(
    spark: SparkSession, output_dir: str, run_metadata: dict
) -> None:
    existing_metadata = files.read_json(spark, f"{output_dir}/_run.json")
    if existing_metadata is None:
        files.write_json(spark, f"{output_dir}/_run.json", run_metadata)
    elif existing_metadata != run_metadata:
        raise ValueError(
            f"{output_dir} holds a run over other documents or stages; name a new folder"
        )


def _fingerprint_input_files(df: DataFrame) -> int | None:
    """Hash the input files' paths, sizes and modification times without reading data columns."""
    metadata = df.metadataColumn("_metadata")
    file_hash = F.xxhash64(
        metadata.file_path, metadata.file_size, metadata.file_modification_time
    )
    return (
        df.select(file_hash.alias("file")).distinct().agg(F.bit_xor("file")).first()[0]
    )
