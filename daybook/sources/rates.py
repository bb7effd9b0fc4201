"""The daily rate feed: reading, typing, restatements and quarantine.

The rate feed holds one row per published daily rate. It is a calendar-sized
series (a few hundred rows per year of data) and does not grow with the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.parsing import parse_day, parse_rate
from daybook.sources.tables import read_declared

RATE_COLUMNS = ["date", "rate", "published_at"]
REQUIRED_RATE_COLUMNS = ["date", "rate"]


RAW_RATES_SCHEMA = "date string, rate string, published_at timestamp_ntz"


def read_raw_rates(spark: SparkSession, path: str, declared: bool = True) -> DataFrame:
    """The raw rate table at ``path`` (Parquet), bound by name; see ``read_raw_ledger``."""
    if declared:
        return read_declared(spark, path, RAW_RATES_SCHEMA, REQUIRED_RATE_COLUMNS)
    return select_raw_rates(spark.read.parquet(path))


def select_raw_rates(df: DataFrame) -> DataFrame:
    """Keep the raw rate columns by name; a missing ``published_at`` becomes NULL."""
    published = F.col("published_at") if "published_at" in df.columns else F.lit(None)
    return df.select(F.col("date"), F.col("rate"), published.alias("published_at"))


def type_rates(raw: DataFrame) -> DataFrame:
    """Typed rates: day and decimal(10,8) rate; no row is dropped, repeats stay."""
    return raw.select(
        parse_day(F.col("date").cast("string")).alias("date"),
        parse_rate(F.col("rate").cast("string")).alias("rate"),
        F.col("published_at").try_cast("timestamp_ntz").alias("published_at"),
    )


def rate_rejects(raw: DataFrame) -> DataFrame:
    """One row per raw rate row and reason it cannot pay: bad_date, bad_rate, non_positive_rate."""
    day = parse_day(F.col("date").cast("string"))
    rate = parse_rate(F.col("rate").cast("string"))
    reasons = F.array_compact(
        F.array(
            F.when(day.isNull(), F.lit("bad_date")),
            F.when(rate.isNull(), F.lit("bad_rate")),
            F.when(rate <= 0, F.lit("non_positive_rate")),
        )
    )
    return raw.select(
        F.col("date").cast("string").alias("date"),
        F.col("rate").cast("string").alias("rate"),
        F.col("published_at").try_cast("timestamp_ntz").alias("published_at"),
        F.explode(reasons).alias("reason"),
    )


def latest_rates(rates: DataFrame) -> DataFrame:
    """One usable rate per day: the latest published restatement (largest rate on a tie)."""
    latest = F.max(F.struct("published_at", "rate")).alias("latest")
    return (
        rates.where(F.col("date").isNotNull() & F.col("rate").isNotNull())
        .groupBy("date")
        .agg(latest)
        .select("date", F.col("latest.rate").alias("rate"), F.col("latest.published_at").alias("published_at"))
    )
