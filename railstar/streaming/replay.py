"""Replay a stored table as a stream, to backfill a streaming job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railstar import files
from railstar.operators.sizing import ensure_parallelism


def replay(
    df: DataFrame,
    input_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    *,
    spread_by: str,
    deliveries: int = 3,
) -> None:
    """Write ``df`` to ``input_dir`` in several deliveries, processing each as it arrives.

    ``start_query`` receives a stream over ``input_dir`` and must start a query that stops once it
    has caught up. It is called once per delivery, resuming from its checkpoint each time. Rows are
    hash-partitioned by ``spread_by``, so deliveries are evenly sized and independent of event time.
    """
    spark = df.sparkSession
    files.make_folder(spark, input_dir)
    stream_df = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )
    with files.staging_folder(spark, f"{input_dir}_pending") as staging_dir:
        delivery_id = F.pmod(F.xxhash64(spread_by), F.lit(deliveries))
        deliveries_df = ensure_parallelism(df, spread_by).withColumn(
            "delivery", delivery_id
        )
        deliveries_df.write.partitionBy("delivery").parquet(staging_dir)
        for partition in files.names(spark, staging_dir):
            files.move(
                spark,
                f"{staging_dir}/{partition}",
                f"{input_dir}/{staging_dir.rpartition('/')[2]}-{partition}",
            )
            start_query(stream_df).awaitTermination()
