"""Wallet terms: status and tier over time, and interest under the terms of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import end_of_day
from daybook.operators.interest import eligible_days, price_interest
from daybook.policy import DEFAULT_POLICY, InterestPolicy

#: Balance above which a wallet of a tier earns; other tiers have the policy's threshold.
TIER_THRESHOLDS = {"plus": 50, "premium": 0}


def terms_history(changes: DataFrame) -> DataFrame:
    """Periods of each wallet with the same status and tier: user_id, valid_from, valid_to (not included), status, tier.

    Of changes at the same time the one recorded last counts. A change to the state that the
    wallet already has starts no period. The last period has no end.
    """
    states = changes.where(F.col("user_id").isNotNull()).groupBy("user_id", "changed_at").agg(
        F.max_by(F.struct("status", "tier"), "change_id").alias("state"))
    in_time = Window.partitionBy("user_id").orderBy("changed_at")
    # A first change has no state before it, which is not the same as one of NULLs.
    starts = states.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return starts.select("user_id", F.col("changed_at").alias("valid_from"),
                         F.lead("changed_at").over(in_time).alias("valid_to"), "state.status", "state.tier")


def _first_payout_day(moment: str, policy: InterestPolicy) -> Column:
    """The first day whose payout time is not before ``moment``."""
    day = F.col(moment).cast("date")
    return F.when(end_of_day(day, policy.payout_time) < F.col(moment), F.date_add(day, 1)).otherwise(day)


def interest_by_terms(ledger: DataFrame, rates: DataFrame, changes: DataFrame, thresholds: dict[str, float] | None = None,
                      policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Daily interest of wallets that are open at the day's payout time, above the threshold of their tier then."""
    thresholds = TIER_THRESHOLDS if thresholds is None else thresholds
    least = min([policy.threshold, *thresholds.values()])
    eligible = eligible_days(ledger, rates, None, policy.with_threshold(least))
    limit = F.lit(policy.threshold)
    for tier, threshold in thresholds.items():
        limit = F.when(F.col("tier") == tier, F.lit(threshold)).otherwise(limit)
    open_terms = terms_history(changes).where("status = 'open'").select(
        "user_id", "tier", limit.cast("decimal(20,4)").alias("threshold"),
        _first_payout_day("valid_from", policy).alias("from_day"), _first_payout_day("valid_to", policy).alias("until_day"))
    under_terms = eligible.join(open_terms, "user_id").where(
        (F.col("interest_date") >= F.col("from_day")) & (F.col("until_day").isNull() | (F.col("interest_date") < F.col("until_day")))
        & (F.col("eligible_principal") > F.col("threshold")))
    return price_interest(under_terms, rates, keep=("tier",)).select(
        "user_id", "interest_date", "tier", "eligible_principal", "rate", "interest_earned")
