"""Micro-batch building blocks shared by the streaming jobs.

Exactly-once: Spark's checkpoint records which source files each micro-batch
read, and a batch that is re-run after a failure gets the same id and the same
rows. Every batch writes its output into a ``batch_id=<id>`` partition with dynamic
partition overwrite, so a re-run replaces its own earlier attempt and nothing is
lost or doubled.

Results by key, such as one row per wallet, are kept in current tables instead (see
:mod:`daybook.sources.keyed`), with the batch id as version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.tables import read_written

BATCH = "batch_id"


def append_batch(df: DataFrame, folder: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as micro-batch ``batch_id`` of the store at ``folder``, replacing any earlier attempt.

    ``partition_by`` adds leading partition columns (for example a day or a key
    bucket) so that later reads of a few keys prune the rest.
    """
    (df.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH).parquet(folder))


def read_store(spark: SparkSession, folder: str, schema: str, before_batch: int | None = None) -> DataFrame:
    """Rows of a batch store; only batches before ``before_batch`` when given. Empty if nothing was written."""
    df = read_written(spark, folder)
    if df is None:
        return spark.createDataFrame([], schema)
    if before_batch is not None:
        df = df.where(F.col(BATCH) < F.lit(int(before_batch)))
    return df.drop(BATCH)
