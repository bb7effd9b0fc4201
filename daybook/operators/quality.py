"""Data-quality checks over the ledger, the rate feed and the balance panel.

Every check is an aggregation or a filter; none collects rows onto one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import is_debit, money, money_sum, signed_amount
from daybook.functions.parsing import parse_amount, parse_day, parse_event_time, parse_rate
from daybook.operators.timeseries import calendar


def duplicate_rate_dates(rates: DataFrame) -> DataFrame:
    """Days with more than one rate row, which the interest job would pay more than once."""
    return (
        rates.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("rate").alias("distinct_rates"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
        .where(F.col("rows") > 1)
    )


def rate_gaps(rates: DataFrame, bounds: DataFrame) -> DataFrame:
    """Calendar days with no rate above 0: reason no_row, null_rate or non_positive."""
    per_day = rates.where(F.col("date").isNotNull()).groupBy(F.col("date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rate").alias("rates"),
        F.count(F.when(F.col("rate") > 0, F.lit(1))).alias("positive"),
    )
    days = calendar(bounds, "day").join(per_day, "day", "left")
    reason = (
        F.when(F.col("rows").isNull(), F.lit("no_row"))
        .when(F.col("rates") == 0, F.lit("null_rate"))
        .otherwise(F.lit("non_positive"))
    )
    return days.where(F.coalesce(F.col("positive"), F.lit(0)) == 0).select("day", reason.alias("reason"))


def odd_amounts(ledger: DataFrame) -> DataFrame:
    """Typed ledger rows whose amount is NULL, zero or negative, with the reason."""
    reason = (
        F.when(F.col("amount").isNull(), F.lit("null"))
        .when(F.col("amount") == 0, F.lit("zero"))
        .when(F.col("amount") < 0, F.lit("negative"))
    )
    return ledger.select("txn_id", "user_id", "timestamp", "transaction_type", "amount", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def same_time_ties(ledger: DataFrame, debit_type: str = "withdrawal") -> DataFrame:
    """(user, second) pairs with several rows, whose order the time alone cannot settle."""
    return (
        ledger.groupBy("user_id", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("txn_id").alias("distinct_txn_ids"),
            F.coalesce(F.sum(signed_amount("transaction_type", "amount", debit_type)), F.lit(0)).alias("net"),
        )
        .where(F.col("rows") > 1)
        .select("user_id", "timestamp", "rows", "distinct_txn_ids", money("net").alias("net_amount"))
    )


def ledger_type_profile(ledger: DataFrame, debit_type: str = "withdrawal") -> DataFrame:
    """Rows, debit flag, unsigned total and NULL amounts per exact transaction type."""
    return ledger.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first(is_debit("transaction_type", debit_type)).alias("is_debit"),
        money_sum(F.sum("amount")).alias("total_amount"),
        F.count(F.when(F.col("amount").isNull(), F.lit(1))).alias("null_amounts"),
    )


def _stack_checks(*one_row_frames: DataFrame) -> DataFrame:
    """(check, value) rows from one-row aggregate frames, one row per column.

    Every frame is a global aggregate (exactly one row), so the cross joins are
    one-row broadcasts.
    """
    wide = one_row_frames[0]
    for df in one_row_frames[1:]:
        wide = wide.crossJoin(F.broadcast(df))
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in wide.columns)
    return wide.selectExpr(f"stack({len(wide.columns)}, {pairs}) AS (check, value)")


def quality_report(raw_ledger: DataFrame, raw_rates: DataFrame, negative_days: DataFrame,
                   bounds: DataFrame) -> DataFrame:
    """One (check, value) row per quality check over both inputs, with the number of ``negative_days``.

    The ledger checks are one pass over the raw ledger, the rate checks one pass over
    the rate feed; the distinct txn_id count is the only extra shuffle.
    """
    ts = parse_event_time("timestamp")
    kept = ts.isNotNull()
    amount = parse_amount(F.col("amount").cast("string"))
    known_type = F.col("transaction_type").isin("deposit", "withdrawal")
    ledger = raw_ledger.agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.count(F.when(~kept, F.lit(1))).alias("ledger_bad_timestamp"),
        F.count(F.when(kept & amount.isNull(), F.lit(1))).alias("ledger_null_amount"),
        F.count(F.when(kept & F.col("user_id").isNull(), F.lit(1))).alias("ledger_null_user"),
        F.count(F.when(kept & ~F.coalesce(known_type, F.lit(False)), F.lit(1))).alias("ledger_other_type"),
        (F.count(F.lit(1)) - F.countDistinct("txn_id")).alias("ledger_repeated_txn_id"),
    )
    day = parse_day(F.col("date").cast("string"))
    rate = parse_rate(F.col("rate").cast("string"))
    rates = raw_rates.agg(
        F.count(F.lit(1)).alias("rate_rows"),
        F.count(F.when(day.isNull(), F.lit(1))).alias("rate_null_date"),
        F.count(F.when(rate.isNull(), F.lit(1))).alias("rate_null_rate"),
        F.count(F.when(rate <= 0, F.lit(1))).alias("rate_non_positive"),
    )
    typed_rates = raw_rates.select(day.alias("date"), rate.alias("rate"))
    repeated = typed_rates.where(F.col("date").isNotNull()).groupBy("date").count().where(
        F.col("count") > 1
    ).agg(F.count(F.lit(1)).alias("rate_repeated_dates"))
    with_rate = typed_rates.where(F.col("date").isNotNull() & F.col("rate").isNotNull()).select(
        F.col("date").alias("day")
    ).distinct()
    no_rate = calendar(bounds, "day").join(with_rate, "day", "left_anti").agg(
        F.count(F.lit(1)).alias("days_without_rate")
    )
    negative = negative_days.agg(F.count(F.lit(1)).alias("negative_balance_days"))
    return _stack_checks(ledger, rates, repeated, no_rate, negative)
