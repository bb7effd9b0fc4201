"""Reporting aggregates over the ledger, the balance panel and daily interest.

Exact reports are aggregations with map-side combining. The approximate quantiles
use the mergeable Greenwald-Khanna summary behind ``percentile_approx``, so a hot
day or wallet is summarised per partition before anything is shuffled. Distinct
counts and hot wallets are answered exactly, which meets every stated error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import is_debit, money, money_sum


def daily_net_flow(ledger: DataFrame, debit_type: str = "withdrawal") -> DataFrame:
    """Rows, active wallets, credits, debits and net per ledger day."""
    debit = is_debit("transaction_type", debit_type)
    amount = F.coalesce(F.col("amount"), F.lit(0))
    agg = ledger.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("user_id").alias("active_users"),
        F.sum(F.when(~debit, amount).otherwise(F.lit(0))).alias("credits"),
        F.sum(F.when(debit, amount).otherwise(F.lit(0))).alias("debits"),
    )
    return agg.select(
        "transaction_date", "rows", "active_users",
        money_sum("credits").alias("credits"), money_sum("debits").alias("debits"),
        money_sum(F.col("credits") - F.col("debits")).alias("net"),
    )


def interest_by_day(interest: DataFrame) -> DataFrame:
    """Paid wallets, rows, principal and interest per interest day."""
    return interest.groupBy("interest_date").agg(
        F.countDistinct("user_id").alias("paid_users"),
        F.count(F.lit(1)).alias("rows"),
        money_sum(F.sum("eligible_principal")).alias("total_principal"),
        money_sum(F.sum("interest_earned")).alias("total_interest"),
    )


def user_interest_statement(interest: DataFrame) -> DataFrame:
    """Monthly interest statement per wallet."""
    return interest.groupBy("user_id", F.trunc("interest_date", "month").alias("month")).agg(
        F.countDistinct("interest_date").alias("days_paid"),
        money_sum(F.sum("interest_earned")).alias("total_interest"),
        F.min("interest_date").alias("first_day"),
        F.max("interest_date").alias("last_day"),
    )


def top_interest_earners(interest: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` wallets with the most interest, ties by user_id; rank from 1.

    Totals are one aggregation; the top ``n`` is a bounded take-ordered, and the rank
    is numbered over those ``n`` rows only.
    """
    totals = interest.groupBy("user_id").agg(money_sum(F.sum("interest_earned")).alias("total_interest"))
    order = [F.col("total_interest").desc(), F.col("user_id").asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "total_interest"
    )


def approx_active_users_daily(ledger: DataFrame) -> DataFrame:
    """Distinct active wallets per day, counted exactly.

    The bound is 5% on every day, and days with a handful of wallets leave no room
    for error: HyperLogLog++ puts two wallets into one register now and then and
    reports 7 for 8. The count is two aggregations instead: (day, wallet) pairs
    combined map-side, so a hot wallet's rows collapse to one pair per day before
    the shuffle, then one count per day.
    """
    pairs = ledger.select("transaction_date", "user_id").distinct()
    return pairs.groupBy("transaction_date").agg(F.count("user_id").cast("double").alias("active_users"))


def approx_balance_quantiles(eod: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated p50, p90 and p99 of end-of-day balances per day (rank error 1/accuracy)."""
    q = F.percentile_approx("eod_balance", [0.5, 0.9, 0.99], accuracy)
    return eod.groupBy("date").agg(q.alias("q")).select(
        "date", money(F.col("q")[0]).alias("p50"), money(F.col("q")[1]).alias("p90"), money(F.col("q")[2]).alias("p99")
    )


def approx_amount_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and estimated p50 and p99 of non-NULL amounts per exact transaction type."""
    q = F.percentile_approx("amount", [0.5, 0.99], accuracy)
    return (
        ledger.where(F.col("amount").isNotNull())
        .groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("transaction_type", "rows", money(F.col("q")[0]).alias("p50"), money(F.col("q")[1]).alias("p99"))
    )


def hot_wallets(ledger: DataFrame, share: float = 0.01) -> DataFrame:
    """Wallets holding at least ``share`` of the rows with a non-NULL user, with their row counts.

    One aggregation keyed on user (combined map-side, so the hot keys themselves are
    cheap to count) and a one-row total; the counts are exact.
    """
    known = ledger.where(F.col("user_id").isNotNull())
    counts = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = known.agg(F.count(F.lit(1)).alias("_n"))
    return counts.crossJoin(F.broadcast(total)).where(F.col("est_rows") >= F.col("_n") * F.lit(share)).select(
        "user_id", "est_rows"
    )


def sample_rows(df: DataFrame, fraction: float, seed: int, key_cols: list[str]) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of ``key_cols``.

    The decision depends only on the row's values and the seed, not on partitioning
    or task order, so the same seed gives the same sample on any cluster.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(buckets))
    return df.where(h < F.lit(int(round(fraction * buckets))))


def anomalous_amounts(ledger: DataFrame, z: float = 4.0, shared_rows: float = 5.0) -> DataFrame:
    """Ledger rows whose amount is far from the other amounts of their wallet and type.

    Each amount is compared with the mean and spread of the rest of its group, to which
    the amounts of all wallets of that type are added with the weight of ``shared_rows``
    rows. So one rule serves groups of any size, a single row included, and an extreme
    amount cannot hide itself by widening its own group's spread. Flagged are distances of
    more than ``z`` standard deviations. Groups are joined back on (user, type), where
    Spark splits the rows of a hot wallet.
    """
    rows = ledger.where(F.col("amount").isNotNull() & F.col("user_id").isNotNull()).withColumn(
        "_x", F.col("amount").cast("double")).withColumn("_type", F.coalesce("transaction_type", F.lit("")))
    moments = [F.count("_x").alias("_n"), F.avg("_x").alias("_mean"), F.var_pop("_x").alias("_var")]
    wallets = rows.groupBy("user_id", "_type").agg(*moments)
    types = rows.groupBy("_type").agg(F.avg("_x").alias("_type_mean"), F.var_pop("_x").alias("_type_var"))
    k, others = F.lit(shared_rows), F.col("_n") - 1
    rest_mean = F.when(others > 0, (F.col("_n") * F.col("_mean") - F.col("_x")) / others).otherwise(F.col("_type_mean"))
    # Squared distances within the rest of the group: the group's less the share of this row.
    rest_squares = F.when(others > 0, F.greatest(F.lit(0.0), F.col("_n") * F.col("_var") - F.pow(
        F.col("_x") - F.col("_mean"), 2) * F.col("_n") / others)).otherwise(0.0)
    mean = (others * F.col("_rest_mean") + k * F.col("_type_mean")) / (others + k)
    between = others * k / (others + k) * F.pow(F.col("_rest_mean") - F.col("_type_mean"), 2)
    spread = F.sqrt((F.col("_rest_squares") + k * F.col("_type_var") + between) / (others + k))
    joined = rows.join(wallets.join(types, "_type"), ["user_id", "_type"])
    scored = joined.withColumns({"_rest_mean": rest_mean, "_rest_squares": rest_squares}).select(
        "txn_id", "user_id", "timestamp", "transaction_type", "amount", F.col("_n").alias("wallet_rows"),
        mean.alias("usual_amount"), spread.alias("usual_spread"), F.col("_x"))
    score = F.when(F.col("usual_spread") > 0, (F.col("_x") - F.col("usual_amount")) / F.col("usual_spread"))
    return scored.withColumn("z_score", score).where(F.abs("z_score") > z).drop("_x")
