"""The wallet ledger: reading, typing and quarantine.

A raw ledger is any DataFrame with the columns txn_id, user_id, timestamp,
transaction_type, amount and loaded_at, bound by name; extra columns are ignored.
Typing is separate from reading so a ledger can come from Parquet, CSV or a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.parsing import parse_amount, parse_event_time
from daybook.sources.tables import read_declared

RAW_LEDGER_COLUMNS = ["txn_id", "user_id", "timestamp", "transaction_type", "amount", "loaded_at"]
LEDGER_COLUMNS = [
    "txn_id", "user_id", "timestamp", "transaction_type", "amount", "transaction_date", "loaded_at",
]
# The raw ledger as stored: text fields as they arrived, bound by name.
RAW_LEDGER_SCHEMA = ("txn_id bigint, user_id string, timestamp string, transaction_type string, amount string, "
                     "loaded_at timestamp_ntz")
# Columns a raw ledger must carry before the batch job may read it.
REQUIRED_LEDGER_COLUMNS = ["user_id", "timestamp", "transaction_type", "amount"]


def read_raw_ledger(spark: SparkSession, path: str, declared: bool = True) -> DataFrame:
    """The raw ledger table at ``path`` (Parquet), its columns bound by name.

    With ``declared`` the columns get the types of the raw schema; otherwise those they are
    stored with. A ledger that lacks a required column raises an error.
    """
    if not declared:
        return select_raw_ledger(spark.read.parquet(path))
    return read_declared(spark, path, RAW_LEDGER_SCHEMA, REQUIRED_LEDGER_COLUMNS)


def select_raw_ledger(df: DataFrame) -> DataFrame:
    """Keep the raw ledger columns by name; missing optional ones become NULL."""
    cols = []
    for name in RAW_LEDGER_COLUMNS:
        if name in df.columns:
            cols.append(F.col(name))
        elif name in ("txn_id", "loaded_at"):
            cols.append(F.lit(None).alias(name))
        else:
            raise ValueError(f"ledger input has no column {name!r}")
    return df.select(*cols)


def _typed_columns():
    ts = parse_event_time("timestamp")
    return [
        F.col("txn_id").cast("bigint").alias("txn_id"),
        F.col("user_id").cast("string").alias("user_id"),
        ts.alias("timestamp"),
        F.col("transaction_type").cast("string").alias("transaction_type"),
        parse_amount(F.col("amount").cast("string")).alias("amount"),
        ts.cast("date").alias("transaction_date"),
        F.col("loaded_at").try_cast("timestamp_ntz").alias("loaded_at"),
    ]


def type_ledger(raw: DataFrame) -> DataFrame:
    """Typed ledger: parse time and amount, derive the day, drop rows with no readable time.

    Repeated rows stay repeated; user_id and transaction_type are kept exactly as given.
    """
    return raw.select(*_typed_columns()).where(F.col("timestamp").isNotNull())


def ledger_rejects(raw: DataFrame) -> DataFrame:
    """One row per raw ledger row and reason it was dropped or damaged by typing.

    'bad_timestamp': the time cannot be read, so typing drops the row.
    'bad_amount': the amount text is present but cannot be read as money.
    """
    bad_ts = parse_event_time("timestamp").isNull()
    amount_text = F.col("amount").cast("string")
    bad_amount = amount_text.isNotNull() & parse_amount(amount_text).isNull()
    reasons = F.array_compact(
        F.array(
            F.when(bad_ts, F.lit("bad_timestamp")),
            F.when(bad_amount, F.lit("bad_amount")),
        )
    )
    return (
        raw.where(bad_ts | bad_amount)
        .select(
            F.col("txn_id").cast("bigint").alias("txn_id"),
            F.col("user_id").cast("string").alias("user_id"),
            F.col("timestamp").cast("string").alias("timestamp"),
            amount_text.alias("amount"),
            F.col("loaded_at").try_cast("timestamp_ntz").alias("loaded_at"),
            F.explode(reasons).alias("reason"),
        )
    )


def dedup_ledger(raw: DataFrame) -> DataFrame:
    """Drop re-delivered rows: one row per txn_id, the one that landed first.

    A single aggregation keyed on txn_id; the partial aggregate collapses copies
    before the shuffle, so a burst of re-deliveries does not move more data.
    """
    cols = [c for c in RAW_LEDGER_COLUMNS if c not in ("txn_id", "loaded_at")]
    first = F.min(F.struct(F.col("loaded_at"), *[F.col(c) for c in cols])).alias("first")
    return raw.groupBy("txn_id").agg(first).select(
        "txn_id",
        *[F.col("first." + c).alias(c) for c in cols],
        F.col("first.loaded_at").alias("loaded_at"),
    )
