"""Balances at any past moment from saved month balances and the ledger rows of one month.

Adding up a whole ledger for each question about a past moment reads years of rows. Here
the ledger is kept by month, together with each wallet's balance at the start of every month.
A question then reads one month of each, however old the ledger is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.money import money, signed_amount
from daybook.operators.balances import zero
from daybook.plans.inputs import inputs
from daybook.policy import DEFAULT_POLICY, InterestPolicy
from daybook.sources.tables import new_version, output_root

ROWS_SCHEMA = "user_id string, timestamp timestamp_ntz, change decimal(38,4), month date"
STATES_SCHEMA = "user_id string, change decimal(38,4), transactions bigint, last_timestamp timestamp_ntz, month date"


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ROWS_SCHEMA).parquet(f"{folder}/rows")


def _states(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(STATES_SCHEMA).parquet(f"{folder}/states")


def save_months(ledger: DataFrame, folder: str, policy: InterestPolicy = DEFAULT_POLICY) -> None:
    """Write the ledger by month, and the state of each wallet at the start of each month, into a new ``folder``.

    A wallet has a state from the month after its first row to the month after the ledger's last
    row, so the last month has every wallet. Rows without a user are left out.
    """
    spark = ledger.sparkSession
    change = signed_amount("transaction_type", "amount", policy.debit_type)
    ledger.where(F.col("user_id").isNotNull()).select(
        "user_id", "timestamp", change.cast("decimal(38,4)").alias("change"),
        F.trunc("timestamp", "month").alias("month"),
    ).hint("rebalance", "month").write.partitionBy("month").parquet(f"{folder}/rows")

    rows = _rows(spark, folder)
    months = rows.groupBy("user_id", "month").agg(
        F.sum("change").alias("change"), F.count(F.lit(1)).alias("transactions"), F.max("timestamp").alias("last_timestamp"))
    by_month = Window.partitionBy("user_id").orderBy("month")
    upto = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.broadcast(rows.agg(F.add_months(F.max("month"), 1).alias("_end")))  # one row
    # What a wallet has after an active month holds up to the start of its next active month.
    states = months.select(
        "user_id", F.sum("change").over(upto).alias("change"), F.sum("transactions").over(upto).alias("transactions"),
        "last_timestamp", F.add_months("month", 1).alias("_from"), F.lead("month").over(by_month).alias("_next"),
    ).crossJoin(last).select(
        "user_id", "change", "transactions", "last_timestamp",
        F.explode(F.sequence("_from", F.coalesce("_next", "_end"), F.expr("interval 1 month"))).alias("month"))
    states.hint("rebalance", "month").write.partitionBy("month").parquet(f"{folder}/states")


def balances_at(spark: SparkSession, folder: str, instant) -> DataFrame:
    """Each wallet's balance counting rows at or before ``instant``, from a folder of :func:`save_months`.

    The same rows as :func:`daybook.operators.balances.balances_as_of`: wallets that had no row
    by then have balance 0, 0 transactions and no last time. Reads the states of the
    month of ``instant``, that month's rows, and the wallet ids of the last month.
    """
    moment = dt.datetime.fromisoformat(str(instant))
    rows, states = _rows(spark, folder), _states(spark, folder)
    end = states.agg(F.max("month")).first()[0]  # from the names of the folders
    month = moment.date().replace(day=1)
    start = month if end is None else min(month, end)
    since = rows.where((F.col("month") == F.lit(start)) & (F.col("timestamp") <= F.lit(moment).cast("timestamp_ntz")))
    none_yet = states.where(F.col("month") == F.lit(end)).select(
        "user_id", F.lit(None).cast("decimal(38,4)").alias("change"), F.lit(0).cast("bigint").alias("transactions"),
        F.lit(None).cast("timestamp_ntz").alias("last_timestamp"))
    parts = states.where(F.col("month") == F.lit(start)).drop("month").unionByName(none_yet).unionByName(
        since.select("user_id", "change", F.lit(1).cast("bigint").alias("transactions"),
                     F.col("timestamp").alias("last_timestamp")))
    return parts.groupBy("user_id").agg(
        money(F.coalesce(F.sum("change"), zero())).alias("balance"),
        F.sum("transactions").alias("transactions"),
        F.max("last_timestamp").alias("last_timestamp"),
    )


def balance_from_month_states(spark: SparkSession, tables_dir: str, instant: str = "2024-03-15 12:00:00") -> DataFrame:
    """Save the ledger by month with its month states, and answer from them what each wallet had at ``instant``."""
    folder = f"{output_root(spark)}/ledger_months/v={new_version()}"
    save_months(inputs(spark, tables_dir).ledger, folder)
    return balances_at(spark, folder, instant)
