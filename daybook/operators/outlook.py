"""What interest wallets get next, and why they got none on other days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import interest_amount, money, money_sum
from daybook.operators.balances import current_balances, previous_day_activity, zero
from daybook.policy import DEFAULT_POLICY, InterestPolicy

#: Why a wallet earned nothing on a day, in the order in which they are looked at, and that it was paid.
REASONS = ("low_balance", "moved", "no_rate", "too_small", "paid")
PAID = REASONS.index("paid")


def _threshold(policy: InterestPolicy):
    return F.lit(str(policy.threshold)).cast("decimal(20,4)")


def forecast(ledger: DataFrame, latest: DataFrame, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Expected interest of every wallet on the day after the last ledger row.

    ``latest`` has one rate per day. The last one published for that day or earlier is
    expected to hold. Wallets that will earn nothing have 0.
    """
    day = ledger.agg(F.date_add(F.max("transaction_date"), 1).alias("interest_date"))
    known = latest.crossJoin(F.broadcast(day)).where("date <= interest_date").agg(F.max_by("rate", "date").alias("rate"))
    moved = F.col("last_timestamp").cast("date") == F.date_sub("interest_date", 1)
    wallets = current_balances(ledger, policy).crossJoin(F.broadcast(day.crossJoin(known))).select(
        "user_id", "interest_date", "balance", moved.alias("moved"), "rate")
    earned = interest_amount("balance", "rate")
    earns = (F.col("balance") > _threshold(policy)) & ~F.col("moved") & (earned > 0)
    return wallets.withColumn("expected_interest", money(F.when(earns, earned).otherwise(zero())))


def explain_interest(ledger: DataFrame, rates: DataFrame, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each wallet's calendar as unbroken periods with one reason: paid, or why it earned nothing.

    The first reason that applies counts: low_balance, moved (on the day before), no_rate, too_small
    (less than the smallest amount that is paid). Days of a wallet stay in the task that
    made them, so the only rows that move between tasks are those of active days.
    """
    # One row per day, with how often each rate was published: a day pays every row of it.
    by_day = rates.where("date IS NOT NULL AND rate > 0").groupBy("date", "rate").agg(F.count(F.lit(1)).alias("times")).groupBy(
        F.col("date").alias("interest_date")).agg(F.collect_list(F.struct("rate", "times")).alias("rates"))
    days = previous_day_activity(ledger.where("user_id IS NOT NULL"), rates, policy=policy).join(
        F.broadcast(by_day), "interest_date", "left")  # at most one row for each day of the calendar
    can_earn = (F.col("balance_sod") > _threshold(policy)) & ~F.col("had_transactions_on_prev_day") & F.col("rates").isNotNull()
    only = F.get("rates", F.lit(0))
    # Nearly every day has one rate. Adding up a list takes many times longer, so it is left to the days that need it.
    earned = F.when(can_earn, F.when(F.size("rates") == 1, money_sum(interest_amount("balance_sod", only["rate"]) * only["times"])).otherwise(
        F.aggregate("rates", F.lit(0).cast("decimal(28,4)"), lambda total, r: money_sum(
            total + interest_amount(F.col("balance_sod"), r["rate"]) * r["times"]))))
    # Reasons are numbers until the end: Spark sorts all days once more to group rows that hold text.
    reason = (F.when(F.col("balance_sod") <= _threshold(policy), 0).when(F.col("had_transactions_on_prev_day"), 1)
              .when(F.col("rates").isNull(), 2).when(earned <= 0, 3).otherwise(PAID))
    judged = days.select("user_id", "interest_date", reason.alias("reason"), earned.alias("earned"))
    in_time = Window.partitionBy("user_id").orderBy("interest_date")
    turns = judged.withColumn("turn", F.when(F.col("reason") == F.lag("reason").over(in_time), 0).otherwise(1))
    periods = turns.withColumn("period", F.sum("turn").over(in_time)).groupBy("user_id", "period").agg(
        F.min("interest_date").alias("first_day"), F.max("interest_date").alias("last_day"), F.first("reason").alias("reason"),
        F.count(F.lit(1)).alias("days"),
        money_sum(F.sum(F.when(F.col("reason") == PAID, F.col("earned")).otherwise(0))).alias("interest_earned"))
    return periods.withColumn("reason", F.get(F.array(*map(F.lit, REASONS)), F.col("reason"))).drop("period")
