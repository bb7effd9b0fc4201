"""Payouts already posted to the downstream ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSTED_COLUMNS = ["payout_id", "user_id", "timestamp", "transaction_type", "amount", "posted_at"]


POSTED_SCHEMA = ("payout_id bigint, user_id string, timestamp timestamp_ntz, transaction_type string, "
                 "amount double, posted_at timestamp_ntz")


def load_posted_payouts(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(POSTED_SCHEMA).parquet(path)
    return df.select(
        F.col("payout_id").cast("bigint").alias("payout_id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        F.col("transaction_type").cast("string").alias("transaction_type"),
        F.col("amount").cast("double").alias("amount"),
        F.col("posted_at").cast("timestamp_ntz").alias("posted_at"),
    )
