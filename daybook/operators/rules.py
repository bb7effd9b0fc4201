"""What different readings of the interest rules would pay, judged together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import interest_units, money, money_sum, units
from daybook.operators.balances import (balance_spans, daily_movements, expand_spans, movement_flag, processing_bounds,
                                        wallet_history, zero)
from daybook.operators.interest import compounded_daily_interest
from daybook.operators.timeseries import calendar
from daybook.policy import (DEFAULT_POLICY, MONEY_SCALE, MOVEMENT_ANY, MOVEMENT_EXCEPT_PAYOUTS, MOVEMENT_WITHDRAWALS, RATE_SCALE,
                            InterestPolicy)

#: Rules that differ in what counts as movement on the day before.
MOVEMENT_RULES = {"any_movement": MOVEMENT_ANY, "withdrawals_only": MOVEMENT_WITHDRAWALS,
                  "interest_exempt": MOVEMENT_EXCEPT_PAYOUTS}
LOWEST, COMPOUNDED = "lowest_balance", "compounded"


def _paid(amount: Column, rule: str) -> list[Column]:
    """For rows of one wallet and month: the days on which ``amount`` pays, as bits, and its total.

    A day with several rates is one bit, so that days need no group of their own.
    """
    bit = F.call_function("shiftleft", F.lit(1), F.day("date") - 1)
    return [F.coalesce(F.bit_count(F.bit_or(F.when(amount > 0, bit))), F.lit(0)).alias(f"{rule}_days"),
            F.sum(F.when(amount > 0, amount)).alias(rule)]


def _wallet_months(ledger: DataFrame, rates: DataFrame, bounds: DataFrame, policy: InterestPolicy) -> DataFrame:
    """Paid days and interest of each wallet and month under every rule but compounding.

    All rules read the same balance spans. An active day carries, as bits, which rules see movement
    on it, and the lowest balance held through it. Only near an active day do the rules differ.
    """
    history = wallet_history(ledger.where(F.col("user_id").isNotNull()), policy, keep=("transaction_type", "amount"))
    moved_for = sum((F.when(movement_flag(policy.with_movement(m)), 1 << i).otherwise(0)
                     for i, m in enumerate(MOVEMENT_RULES.values())), F.lit(0))
    daily = daily_movements(history, policy, F.bit_or(moved_for).alias("moved_for"),
                            F.min(F.coalesce(F.col("balance_after_transaction"), zero())).alias("day_low"))
    in_time = Window.partitionBy("user_id").orderBy("active_day")
    spans = balance_spans(daily, carry=("moved_for", "day_low")).withColumn("held", F.least("opening", "day_low"))
    spans = spans.select("*", F.lag("held").over(in_time).alias("prev_held"), F.lag("moved_for").over(in_time).alias("prev_moved_for"))
    threshold = F.lit(str(policy.threshold)).cast("decimal(20,4)")
    # From here on money and rates are whole numbers, since every wallet has a row for each day.
    kept = spans.where(F.greatest("opening", "closing") > threshold).select("*", *[
        units(money(c)).alias(f"{c}_units") for c in ("opening", "closing", "held", "prev_held")])
    days = expand_spans(kept, bounds, carry=("prev_day", "moved_for", "prev_moved_for", *[c for c in kept.columns if c.endswith("_units")]))
    day, active = F.col("date"), F.col("active_day")
    after, again = day == F.date_add(active, 1), (day == active) & (F.col("prev_day") == F.date_sub(active, 1))
    moved = F.when(after, F.col("moved_for")).when(again, F.col("prev_moved_for")).otherwise(0)
    whole = F.when(day > active, F.col("closing_units")).when(day == active, F.col("opening_units")).otherwise(0)
    lowest = F.when(after, F.col("held_units")).when(again, F.col("prev_held_units")).otherwise(whole)
    judged = days.select("user_id", "date", moved.alias("moved"), whole.alias("whole"), lowest.alias("lowest"))
    least = units(threshold)
    day_rates = rates.where("date IS NOT NULL").select("date", units("rate", RATE_SCALE).alias("rate"))
    priced = judged.where((F.col("whole") > least) | (F.col("lowest") > least)).join(day_rates, "date").select(
        "user_id", "date", "moved", *[F.when(F.col(c) > least, interest_units(c, "rate")).alias(f"on_{c}") for c in ("whole", "lowest")])
    earned = {rule: F.when(F.col("moved").bitwiseAND(F.lit(1 << i)) == 0, F.col("on_whole")) for i, rule in enumerate(MOVEMENT_RULES)}
    earned[LOWEST] = F.col("on_lowest")
    return priced.groupBy("user_id", F.trunc("date", "month").alias("month")).agg(
        *[c for rule, amount in earned.items() for c in _paid(amount, rule)]).withColumns(
        {rule: F.col(rule) * F.lit(Decimal(1).scaleb(-MONEY_SCALE)) for rule in earned})


def compare_rules(ledger: DataFrame, rates: DataFrame, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per month of the calendar and rule: paid wallets and days, interest, and how much more than under ``any_movement``.

    Compounding depends on what was paid before, so it is computed on its own, wallet by wallet.
    """
    bounds = processing_bounds(ledger, rates)
    compounded = compounded_daily_interest(ledger, rates, bounds, policy).withColumnRenamed("interest_date", "date").groupBy(
        "user_id", F.trunc("date", "month").alias("month")).agg(*_paid(F.col("interest_earned"), COMPOUNDED))

    def by_rule(wallets: DataFrame, *rules: str) -> DataFrame:
        named = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"{r}_days").alias("days"), F.col(r).alias("paid")) for r in rules]))
        return wallets.select("month", named.alias("of")).select("month", "of.*").where("days > 0")

    by_wallet = by_rule(_wallet_months(ledger, rates, bounds, policy), *MOVEMENT_RULES, LOWEST).unionByName(by_rule(compounded, COMPOUNDED))
    by_month = by_wallet.groupBy("month", "rule").agg(
        F.count(F.lit(1)).alias("paid_users"), F.sum("days").alias("paid_days"), F.sum("paid").alias("total_interest"))
    rules = F.explode(F.array(*map(F.lit, (*MOVEMENT_RULES, LOWEST, COMPOUNDED)))).alias("rule")
    months = calendar(bounds).select(F.trunc("day", "month").alias("month")).distinct().select("month", rules)
    full = months.join(by_month, ["month", "rule"], "left").select(
        "month", "rule", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("paid_users", "paid_days")],
        money_sum(F.coalesce("total_interest", F.lit(0))).alias("total_interest"))
    base = F.max(F.when(F.col("rule") == "any_movement", F.col("total_interest"))).over(Window.partitionBy("month"))
    return full.withColumn("extra_interest", money_sum(F.col("total_interest") - base))
