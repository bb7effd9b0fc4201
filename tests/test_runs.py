"""Day-partitioned writes, amounts that stand out, and ledger files with different columns. All rows are made up."""

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from daybook.operators.analytics import anomalous_amounts


def _payouts(spark, days):
    rows = spark.createDataFrame([("a", day, 1.0) for day in days], "user_id string, day string, amount double")
    return rows.select("user_id", F.expr("cast(day || ' 23:59:59' AS timestamp_ntz)").alias("timestamp"),
                       F.lit("interest_deposit").alias("transaction_type"), F.col("amount").cast("decimal(18,4)"))


def test_extreme_amount_in_a_small_wallet_stands_out(spark):
    rows = [(i, f"u{i % 9}", "deposit", Decimal(100 + i % 7)) for i in range(90)]
    rows += [(901, "small", "deposit", Decimal(101)), (902, "small", "deposit", Decimal(103)),
             (903, "small", "deposit", Decimal(90000)), (904, "one", None, Decimal(5)), (905, "one", "deposit", None)]
    ledger = spark.createDataFrame(rows, "txn_id long, user_id string, transaction_type string, amount decimal(18,4)")
    found = anomalous_amounts(ledger.withColumn("timestamp", F.lit("2024-01-01").cast("timestamp_ntz")))
    assert [r["txn_id"] for r in found.where("user_id = 'small'").collect()] == [903]
