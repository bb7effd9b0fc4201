"""Monthly account statements, and what restated rates change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import interest_amount, is_debit, money, money_sum
from daybook.operators.balances import balance_spans, daily_movements, processing_bounds, zero
from daybook.operators.interest import eligible_days
from daybook.operators.timeseries import date_bounds
from daybook.policy import DEFAULT_POLICY, InterestPolicy


def _interest_of_span(rates: Column, policy: InterestPolicy) -> Column:
    """Interest that a balance span earns by an array of (date, rate): each day is rounded by itself."""
    threshold = F.lit(str(policy.threshold)).cast("decimal(20,4)")
    active, moved = F.col("active_day"), F.col("moved")
    moved_before = (F.col("prev_day") == F.date_sub(active, 1)) & F.col("prev_moved")

    def add(total: Column, rate: Column) -> Column:
        day = rate["date"]
        principal = F.when((day == active) & ~F.coalesce(moved_before, F.lit(False)), F.col("opening")).when(
            (day > active) & (day <= F.col("to_day")) & ~((day == F.date_add(active, 1)) & moved), F.col("closing"))
        earned = interest_amount(F.when(principal > threshold, principal), rate["rate"])
        return money_sum(total + F.when(earned > 0, earned).otherwise(zero()))

    can_earn = F.greatest("opening", "closing") > threshold
    return F.when(can_earn & rates.isNotNull(), F.aggregate(rates, money_sum(F.lit(0)), add)).otherwise(money_sum(F.lit(0)))


def monthly_statement(ledger: DataFrame, rates: DataFrame, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per wallet and month: opening balance, money in and out, closing and average balance, interest.

    A balance stays the same from one active day to the next. These spans are cut at the ends of
    months and weighted by their days, so a quiet wallet costs one row a month and not one a day.
    Everything after the daily totals is grouped by wallet, and is shuffled once.
    """
    debit = is_debit("transaction_type", policy.debit_type)
    amount = F.coalesce(F.col("amount"), zero())
    daily = daily_movements(
        ledger.where(F.col("user_id").isNotNull()), policy,
        F.sum(F.when(~debit, amount).otherwise(zero())).alias("credits"),
        F.sum(F.when(debit, amount).otherwise(zero())).alias("debits"))
    spans = balance_spans(daily, carry=("rows", "credits", "debits")).crossJoin(
        F.broadcast(processing_bounds(ledger, rates)))
    # The first span of a wallet also covers the months before it, with a balance of 0.
    spans = spans.withColumn("from_day", F.when(F.col("prev_day").isNull(), F.col("first_day")).otherwise(F.col("active_day")))
    spans = spans.withColumn("to_day", F.coalesce(F.date_sub("next_day", 1), F.col("last_day")))
    by_month = spans.select("*", F.explode(F.sequence(
        F.trunc("from_day", "month"), F.trunc("to_day", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    rates_by_month = rates.where("date IS NOT NULL AND rate > 0").groupBy(F.trunc("date", "month").alias("month")).agg(
        F.collect_list(F.struct("date", "rate")).alias("rates"))
    cut = by_month.join(rates_by_month, "month", "left")

    month_end = F.least(F.last_day("month"), F.col("last_day"))
    days = F.greatest(F.datediff(F.least("to_day", month_end), F.greatest("active_day", "month")) + 1, F.lit(0))
    began = F.col("active_day") <= month_end
    own = F.trunc("active_day", "month") == F.col("month")
    totals = cut.groupBy("user_id", "month").agg(
        F.sum(F.when(own, F.col("rows")).otherwise(0)).alias("transactions"),
        *[money_sum(F.sum(F.when(own, F.col(c)).otherwise(zero()))).alias(c) for c in ("credits", "debits")],
        money(F.max_by(F.when(began, F.col("closing")).otherwise(zero()), "active_day")).alias("closing_balance"),
        F.sum(F.col("closing") * days).cast("decimal(24,4)").alias("balance_days"),
        F.max(F.datediff(month_end, F.greatest("month", "first_day")) + 1).cast("decimal(2,0)").alias("days"),
        money_sum(F.sum(_interest_of_span(F.col("rates"), policy))).alias("interest_earned"))
    # The quotient has 7 places. Of at most 31 days none comes so close to a half that rounding it again goes wrong.
    return totals.select(
        "user_id", "month", money(F.col("closing_balance") - F.col("credits") + F.col("debits")).alias("opening_balance"),
        "transactions", "credits", "debits", "closing_balance",
        money(F.round(F.col("balance_days") / F.col("days"), 4)).alias("average_balance"), "interest_earned")


def restated_days(rates: DataFrame) -> DataFrame:
    """Days whose rate was published at more than one time, with the first and the latest rate (the largest on a tie)."""
    usable = rates.where("date IS NOT NULL AND rate IS NOT NULL").groupBy("date", "published_at").agg(
        F.max("rate").alias("rate"))
    return usable.groupBy(F.col("date").alias("rate_date")).agg(
        F.min_by("rate", "published_at").alias("first_rate"), F.max_by("rate", "published_at").alias("latest_rate"),
        F.count("published_at").alias("times")).where("times > 1").drop("times")


def restatement_impact(ledger: DataFrame, rates: DataFrame, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per restated day, the interest of all wallets at the first and at the latest rate, and the difference.

    Wallets with the same principal earn the same, so each distinct principal of a day is priced
    once and counted. Only days between the first and the last restated one are looked at.
    """
    restated = restated_days(rates)
    eligible = eligible_days(ledger, rates, date_bounds(restated.select("rate_date")), policy)
    principals = eligible.withColumnRenamed("interest_date", "rate_date").join(
        restated.select("rate_date"), "rate_date", "left_semi").groupBy("rate_date", "eligible_principal").agg(
        F.count(F.lit(1)).alias("wallets"))

    def interest(rate: str) -> Column:
        earned = interest_amount("eligible_principal", rate)
        return money_sum(F.coalesce(F.sum(F.when(earned > 0, earned * F.col("wallets"))), F.lit(0)))

    return restated.join(principals, "rate_date", "left").groupBy("rate_date", "first_rate", "latest_rate").agg(
        F.coalesce(F.sum("wallets"), F.lit(0)).alias("eligible_users"),
        interest("first_rate").alias("first_interest"), interest("latest_rate").alias("latest_interest"),
    ).withColumn("delta", money_sum(F.col("latest_interest") - F.col("first_interest")))
