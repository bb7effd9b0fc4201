"""Time-series operators: date ranges, calendars, users by days, and filling gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def date_bounds(*day_columns: DataFrame) -> DataFrame:
    """One row (first_day, last_day) over the non-NULL days of every given one-column frame.

    The result is a global aggregate, so it always has exactly one row (NULL bounds
    when every input is empty); that makes it safe to broadcast.
    """
    days = None
    for df in day_columns:
        col = df.select(F.col(df.columns[0]).cast("date").alias("day"))
        days = col if days is None else days.unionByName(col)
    return days.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def literal_bounds(spark, first_day, last_day) -> DataFrame:
    """A one-row bounds frame from caller-given days (date, ISO text or None)."""
    return spark.range(1).select(
        F.lit(str(first_day) if first_day is not None else None).cast("date").alias("first_day"),
        F.lit(str(last_day) if last_day is not None else None).cast("date").alias("last_day"),
    )


def calendar(bounds: DataFrame, name: str = "day") -> DataFrame:
    """Every day from first_day to last_day, both included; empty if inverted or NULL."""
    return bounds.where(F.col("first_day") <= F.col("last_day")).select(
        F.explode(F.sequence("first_day", "last_day")).alias(name)
    )


def distinct_keys(df: DataFrame, key: str = "user_id") -> DataFrame:
    """Each distinct key, NULL included once. Partial aggregation collapses hot keys map-side."""
    return df.select(key).distinct()


def user_day_grid(users: DataFrame, days: DataFrame, day_name: str = "date") -> DataFrame:
    """Every user on every day. The calendar side is one row per day, so it is broadcast."""
    cal = days.select(F.col(days.columns[0]).alias(day_name))
    return users.crossJoin(F.broadcast(cal))


def forward_fill(df: DataFrame, partition: str, order: str, value: str, default: Column | None = None,
                 out: str | None = None) -> DataFrame:
    """Replace NULL ``value`` by the last non-NULL one before it in ``order`` within ``partition``."""
    w = Window.partitionBy(partition).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = F.last(value, ignorenulls=True).over(w)
    if default is not None:
        filled = F.coalesce(filled, default)
    return df.withColumn(out or value, filled)
