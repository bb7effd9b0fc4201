"""Balance jobs over a tables folder: typed inputs, history, closings and daily panels.

Every function takes the session and the folder holding the input tables and
returns a lazy DataFrame; the ones that persist a result say so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import balances as bal
from daybook.operators import timeseries as ts
from daybook.operators.holding import holding_times
from daybook.plans.inputs import inputs
from daybook.sources.ledger import dedup_ledger, type_ledger
from daybook.sources.tables import output_root, publish_table


def ledger_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ledger: time and amount parsed, day derived, unreadable times dropped."""
    return inputs(spark, tables_dir).ledger


def rate_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed rate feed: day and decimal rate, no row dropped."""
    return inputs(spark, tables_dir).rates


def wallet_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance after each ledger row, per wallet, in time order."""
    return bal.wallet_history(inputs(spark, tables_dir).ledger)


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day found in the ledger and the rates together."""
    i = inputs(spark, tables_dir)
    return ts.date_bounds(i.ledger.select("transaction_date"), i.rates.select("date"))


def calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of the processing range."""
    return ts.calendar(date_range(spark, tables_dir), "day")


def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wallet of the typed ledger, compared exactly; NULL once if present."""
    return ts.distinct_keys(inputs(spark, tables_dir).ledger, "user_id")


def user_day_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wallet on every calendar day."""
    return ts.user_day_grid(distinct_users(spark, tables_dir), calendar(spark, tables_dir), "date")


def daily_closing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing balance of each wallet on each active day."""
    return bal.daily_closing(inputs(spark, tables_dir).ledger)


def sparse_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user-day grid with the closing balance on active days, NULL elsewhere."""
    i = inputs(spark, tables_dir)
    return bal.sparse_balances(i.ledger, i.rates)


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sparse panel forward-filled per wallet, 0 before the first balance."""
    sparse = sparse_balances(spark, tables_dir)
    filled = ts.forward_fill(sparse, "user_id", "date", "balance", default=F.lit(0).cast("decimal(18,4)"),
                             out="eod_balance")
    return filled.select("user_id", "date", "eod_balance")


def eod_balances_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-day balance of every wallet on every day of the processing range."""
    i = inputs(spark, tables_dir)
    return bal.eod_balances(i.ledger, i.rates)


def eod_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-day balance of every wallet on every day; saved as table daily_eod_balances."""
    location = publish_table(eod_balances_frame(spark, tables_dir), output_root(spark), "daily_eod_balances")
    return spark.read.parquet(location)


def eod_balances_in_range(spark: SparkSession, tables_dir: str, start_day: str = "2024-02-01",
                          end_day: str = "2024-03-31") -> DataFrame:
    """End-of-day balances for given first and last days, carrying in earlier balances."""
    i = inputs(spark, tables_dir)
    return bal.eod_balances(i.ledger, bounds=ts.literal_bounds(spark, start_day, end_day))


def balance_as_of_time(spark: SparkSession, tables_dir: str, instant: str = "2024-03-15 12:00:00") -> DataFrame:
    """Each wallet's balance counting every row at or before ``instant``."""
    return bal.balances_as_of(inputs(spark, tables_dir).ledger, instant)


def current_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wallet's balance after all rows, with row count and last time."""
    return bal.current_balances(inputs(spark, tables_dir).ledger)


def sod_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-of-day balance of every wallet on every day."""
    i = inputs(spark, tables_dir)
    return bal.sod_balances(i.ledger, i.rates)


def activity_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wallet's days with at least one row."""
    return bal.activity_days(inputs(spark, tables_dir).ledger)


def previous_day_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-of-day balance and previous-day movement of every wallet-day."""
    i = inputs(spark, tables_dir)
    return bal.previous_day_activity(i.ledger, i.rates)


def money_holding_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long money stays in each wallet; a transaction delivered twice counts once."""
    return holding_times(type_ledger(dedup_ledger(inputs(spark, tables_dir).raw_ledger)))
