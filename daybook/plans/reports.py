"""Quality, reporting and payout-audit jobs over a tables folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from daybook.operators import analytics as an
from daybook.operators import balances as bal
from daybook.operators import interest as intr
from daybook.operators import payouts as pay
from daybook.operators import quality as qa
from daybook.operators import statements as st
from daybook.plans.inputs import inputs
from daybook.sources import ledger as led
from daybook.sources import rates as rt
from daybook.sources.tables import output_root, publish_table


def _interest(spark, tables_dir) -> DataFrame:
    i = inputs(spark, tables_dir)
    return intr.daily_interest(i.ledger, i.rates)


def _bounds(i):
    return bal.processing_bounds(i.ledger, i.rates)


# --------------------------------------------------------------------------- inputs

def ledger_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows typing drops or damages, with the reason; saved as table ledger_quarantine."""
    df = led.ledger_rejects(inputs(spark, tables_dir).raw_ledger)
    return spark.read.parquet(publish_table(df, output_root(spark), "ledger_quarantine"))


def rate_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate rows that cannot be typed or can pay nothing; saved as table rate_quarantine."""
    df = rt.rate_rejects(inputs(spark, tables_dir).raw_rates)
    return spark.read.parquet(publish_table(df, output_root(spark), "rate_quarantine"))


def ledger_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw ledger row per txn_id, the earliest arrival."""
    return led.dedup_ledger(inputs(spark, tables_dir).raw_ledger)


def latest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One usable rate per day, the latest published restatement."""
    return rt.latest_rates(inputs(spark, tables_dir).rates)


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All quality checks as (check, value); saved as table data_quality_report."""
    i = inputs(spark, tables_dir)
    negative = bal.negative_balance_days(i.ledger, i.rates)
    df = qa.quality_report(i.raw_ledger, i.raw_rates, negative, _bounds(i))
    return spark.read.parquet(publish_table(df, output_root(spark), "data_quality_report"))


def duplicate_rate_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with more than one rate row."""
    return qa.duplicate_rate_dates(inputs(spark, tables_dir).rates)


def rate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days without a usable rate, with the reason."""
    i = inputs(spark, tables_dir)
    return qa.rate_gaps(i.rates, _bounds(i))


def odd_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ledger rows with a missing, zero or negative amount."""
    return qa.odd_amounts(inputs(spark, tables_dir).ledger)


def negative_balance_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet-days that close overdrawn."""
    i = inputs(spark, tables_dir)
    return bal.negative_balance_days(i.ledger, i.rates)


def same_time_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallets with several rows in the same second."""
    return qa.same_time_ties(inputs(spark, tables_dir).ledger)


def ledger_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, totals and debit flag per exact transaction type."""
    return qa.ledger_type_profile(inputs(spark, tables_dir).ledger)


def anomalous_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger amounts far from their wallet's usual amounts of the same type."""
    return an.anomalous_amounts(inputs(spark, tables_dir).ledger)


# --------------------------------------------------------------------------- reports

def daily_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money in and out per day with active wallet counts."""
    return an.daily_net_flow(inputs(spark, tables_dir).ledger)


def interest_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest paid per day across wallets."""
    return an.interest_by_day(_interest(spark, tables_dir))


def user_interest_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly interest statement per wallet."""
    return an.user_interest_statement(_interest(spark, tables_dir))


def monthly_account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statement of every wallet: balances, money in and out, and interest."""
    i = inputs(spark, tables_dir)
    return st.monthly_statement(i.ledger, i.rates)


def rate_restatement_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each restated rate changes in the interest of all wallets."""
    i = inputs(spark, tables_dir)
    return st.restatement_impact(i.ledger, i.rates)


def top_interest_earners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 wallets that earned the most interest."""
    return an.top_interest_earners(_interest(spark, tables_dir), 100)


def approx_active_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active wallets per day."""
    return an.approx_active_users_daily(inputs(spark, tables_dir).ledger)


def approx_balance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated balance percentiles per day."""
    i = inputs(spark, tables_dir)
    return an.approx_balance_quantiles(bal.eod_balances(i.ledger, i.rates))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated amount percentiles per transaction type."""
    return an.approx_amount_quantiles(inputs(spark, tables_dir).ledger)


def approx_busiest_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallets holding at least 1% of the ledger rows."""
    return an.hot_wallets(inputs(spark, tables_dir).ledger, 0.01)


def sampled_interest_audit(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """A reproducible 1% sample of daily interest rows.

    Rates published twice give identical interest rows. They are told apart by a copy
    number from the small rate feed, so that each is picked or left on its own.
    """
    i = inputs(spark, tables_dir)
    rates = i.rates.groupBy("date", "rate").count().select(
        "date", "rate", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("copy"))
    rows = intr.daily_interest(i.ledger, rates, keep=("copy",))
    return an.sample_rows(rows, 0.01, seed, rows.columns).select(*intr.INTEREST_COLUMNS)


# --------------------------------------------------------------------------- posted payouts

def duplicate_posted_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet-days paid more than once downstream."""
    return pay.duplicate_posts(inputs(spark, tables_dir).posted)


def payout_posting_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after its interest day each payout was posted, with percentiles per day."""
    return pay.posting_lag(inputs(spark, tables_dir).posted)


def payout_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computed against posted payouts per wallet and day."""
    i = inputs(spark, tables_dir)
    return pay.reconcile_payouts(intr.interest_payouts(intr.daily_interest(i.ledger, i.rates)), i.posted)


def interest_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each wallet is still owed. Saves the interest due as table interest_due, and unreadable rows as quarantine tables.

    A transaction delivered twice counts once, and a day pays its latest rate only.
    """
    i, root = inputs(spark, tables_dir), output_root(spark)
    once = led.dedup_ledger(i.raw_ledger).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_table(led.ledger_rejects(once), root, "ledger_quarantine")
        publish_table(rt.rate_rejects(i.raw_rates), root, "rate_quarantine")
        due = intr.daily_interest(led.type_ledger(once), rt.latest_rates(i.rates))
        written = publish_table(due.select("user_id", "interest_date", "interest_earned"), root, "interest_due")
    finally:
        once.unpersist()
    return pay.settle(spark.read.parquet(written), i.posted, one_row_a_day=True)


def payout_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger balance of each posted payout's wallet at the payout's moment."""
    i = inputs(spark, tables_dir)
    return pay.balance_at_payouts(i.ledger, i.posted)


def payout_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted payouts merged with computed ones by (wallet, day); saved as table posted_payouts_merged."""
    i = inputs(spark, tables_dir)
    merged = pay.upsert_payouts(i.posted, intr.interest_payouts(intr.daily_interest(i.ledger, i.rates)))
    return spark.read.parquet(publish_table(merged, output_root(spark), "posted_payouts_merged"))
