"""Interest jobs over a tables folder: eligibility, daily interest, payouts and variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import interest as intr
from daybook.operators.outlook import explain_interest, forecast
from daybook.operators.rules import compare_rules
from daybook.operators.terms import interest_by_terms, terms_history
from daybook.plans.inputs import inputs, wallet_changes
from daybook.policy import DEFAULT_POLICY, MOVEMENT_EXCEPT_PAYOUTS, MOVEMENT_WITHDRAWALS
from daybook.sources import rates as rt
from daybook.sources.tables import output_root, publish_table


def eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interest rules applied to every wallet-day."""
    i = inputs(spark, tables_dir)
    return intr.eligibility(i.ledger, i.rates)


def daily_interest_frame(spark: SparkSession, tables_dir: str, policy=DEFAULT_POLICY) -> DataFrame:
    i = inputs(spark, tables_dir)
    return intr.daily_interest(i.ledger, i.rates, policy=policy)


def daily_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily interest of each eligible wallet-day; saved as table daily_interest_calculated."""
    location = publish_table(daily_interest_frame(spark, tables_dir), output_root(spark), "daily_interest_calculated")
    return spark.read.parquet(location)


def interest_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily interest as ledger deposits; saved as table interest_payouts."""
    payouts = intr.interest_payouts(daily_interest_frame(spark, tables_dir))
    location = publish_table(payouts, output_root(spark), "interest_payouts")
    return spark.read.parquet(location)


def withdrawal_only_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily interest where only withdrawals on the previous day block a wallet."""
    return daily_interest_frame(spark, tables_dir, DEFAULT_POLICY.with_movement(MOVEMENT_WITHDRAWALS))


def interest_exempt_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily interest where posted-back interest deposits are not movement."""
    return daily_interest_frame(spark, tables_dir, DEFAULT_POLICY.with_movement(MOVEMENT_EXCEPT_PAYOUTS))


def daily_interest_threshold(spark: SparkSession, tables_dir: str, threshold="50") -> DataFrame:
    """Daily interest with the balance threshold as a parameter."""
    return daily_interest_frame(spark, tables_dir, DEFAULT_POLICY.with_threshold(threshold))


def min_balance_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily interest on the lowest balance held through the previous day."""
    i = inputs(spark, tables_dir)
    return intr.min_balance_interest(i.ledger, i.rates)


def parcel_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily interest on money held a whole day, first in first out."""
    i = inputs(spark, tables_dir)
    return intr.parcel_interest(i.ledger, i.rates)


def compounded_daily_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily interest compounding within the run."""
    i = inputs(spark, tables_dir)
    return intr.compounded_daily_interest(i.ledger, i.rates)


def payout_feedback_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payouts of one daily run per day, each day's payouts posted before the next."""
    i = inputs(spark, tables_dir)
    return intr.payout_feedback_runs(i.ledger, i.rates)


def interest_rule_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each reading of the 24-hour rule would pay per month."""
    i = inputs(spark, tables_dir)
    return compare_rules(i.ledger, i.rates)


def wallet_terms_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and tier of each wallet as periods."""
    return terms_history(wallet_changes(spark, tables_dir))


def interest_by_wallet_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily interest of open wallets, above the threshold of their tier."""
    i = inputs(spark, tables_dir)
    return interest_by_terms(i.ledger, i.rates, wallet_changes(spark, tables_dir))


def eligible_without_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible wallet-days whose day has no usable rate."""
    i = inputs(spark, tables_dir)
    return intr.eligible_without_rate(i.ledger, i.rates)


def ledger_with_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ledger plus computed payouts, the next period's input."""
    i = inputs(spark, tables_dir)
    payouts = intr.interest_payouts(intr.daily_interest(i.ledger, i.rates))
    from daybook.operators.payouts import post_payouts

    return post_payouts(i.ledger, payouts)


# --------------------------------------------------------------------------- previews

def preview_history(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """First rows of the wallet history by user, time and id, with type and amount."""
    from daybook.operators.balances import wallet_history

    order = [F.col("user_id").asc_nulls_first(), "timestamp", "txn_id"]
    # No later row of a wallet counts for the balance after an earlier one, so the first rows suffice.
    first = inputs(spark, tables_dir).ledger.orderBy(*order, "loaded_at", "transaction_type", "amount").limit(n)
    h = wallet_history(first, keep=("transaction_type", "amount"), piece_rows=None)
    return h.orderBy(*order).select(
        "user_id", "timestamp", "transaction_type", "amount", "balance_after_transaction"
    )


def preview_balances(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """First end-of-day balance rows by user and date."""
    from daybook.operators.balances import eod_balances

    i = inputs(spark, tables_dir)
    return eod_balances(i.ledger, i.rates).orderBy(F.col("user_id").asc_nulls_first(), "date").limit(n)


def preview_eligibility(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """First eligible wallet-days by user and date."""
    e = eligibility(spark, tables_dir).where(F.col("eligible_principal") > 0)
    return e.orderBy(F.col("user_id").asc_nulls_first(), "interest_date").limit(n)


def preview_interest(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First daily interest rows by user, date and rate."""
    return daily_interest_frame(spark, tables_dir).orderBy(
        F.col("user_id").asc_nulls_first(), "interest_date", "rate"
    ).limit(n)


def preview_payouts(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First payout rows by user, time and amount."""
    payouts = intr.interest_payouts(daily_interest_frame(spark, tables_dir))
    return payouts.orderBy(F.col("user_id").asc_nulls_first(), "timestamp", "amount").limit(n)


def preview_inputs(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Up to ``n`` rows of each typed input, side by side in one shape."""
    i = inputs(spark, tables_dir)
    ledger = i.ledger.limit(n).select(
        F.lit("transactions").alias("input"), "user_id", "timestamp", "transaction_type", "amount",
        F.col("transaction_date").alias("date"), F.lit(None).cast("decimal(10,8)").alias("rate"),
    )
    rates = i.rates.limit(n).select(
        F.lit("rates").alias("input"), F.lit(None).cast("string").alias("user_id"),
        F.lit(None).cast("timestamp_ntz").alias("timestamp"), F.lit(None).cast("string").alias("transaction_type"),
        F.lit(None).cast("decimal(18,4)").alias("amount"), "date", "rate",
    )
    return ledger.unionByName(rates)


def input_emptiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each typed input has rows (the job writes only if neither is empty)."""
    i = inputs(spark, tables_dir)

    def probe(df: DataFrame, name: str) -> DataFrame:
        return df.limit(1).groupBy().count().select(
            F.lit(name).alias("input"), (F.col("count") == 0).alias("is_empty")
        )

    return probe(i.ledger, "transactions").unionByName(probe(i.rates, "rates"))


def interest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each wallet is expected to earn on the day after the last transaction."""
    i = inputs(spark, tables_dir)
    return forecast(i.ledger, rt.latest_rates(i.rates))


def interest_explanation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each wallet earned interest, and why not on other days, as periods."""
    i = inputs(spark, tables_dir)
    return explain_interest(i.ledger, i.rates)
