"""The sample ledger and the edge-case ledger give the expected balances and interest."""

from decimal import Decimal

from pyspark.sql import functions as F

from daybook.operators import balances as bal
from daybook.operators import interest as intr
from daybook.policy import DEFAULT_POLICY, MOVEMENT_WITHDRAWALS
from tests.samples import edge_ledger_rows, edge_rate_rows, frames, sample_ledger_rows, sample_rate_rows


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_sample_history_and_balances(spark):
    ledger, rates = frames(spark, sample_ledger_rows(), sample_rate_rows())
    assert bal.wallet_history(ledger).count() == 14
    eod = bal.eod_balances(ledger, rates)
    assert eod.count() == 54
    assert _total(eod, "eod_balance") == Decimal("11855")
    row = eod.where((F.col("user_id") == "w5") & (F.col("date") == "2025-05-24")).first()
    assert row["eod_balance"] == Decimal("590")


def test_sample_interest(spark):
    ledger, rates = frames(spark, sample_ledger_rows(), sample_rate_rows())
    interest = intr.daily_interest(ledger, rates)
    assert interest.count() == 21
    assert _total(interest, "interest_earned") == Decimal("3.3268")
    r = interest.where((F.col("user_id") == "w5") & (F.col("interest_date") == "2025-05-25")).first()
    assert (r["eligible_principal"], r["rate"], r["interest_earned"]) == (
        Decimal("590"), Decimal("0.00040000"), Decimal("0.2360"))
    payouts = intr.interest_payouts(interest)
    assert payouts.count() == 21
    assert payouts.where(F.date_format("timestamp", "HH:mm:ss") != "23:59:59").count() == 0


def test_sample_withdrawal_only_movement(spark):
    ledger, rates = frames(spark, sample_ledger_rows(), sample_rate_rows())
    interest = intr.daily_interest(ledger, rates, policy=DEFAULT_POLICY.with_movement(MOVEMENT_WITHDRAWALS))
    assert interest.count() == 29
    assert _total(interest, "interest_earned") == Decimal("4.8045")


def test_sample_compounding(spark):
    ledger, rates = frames(spark, sample_ledger_rows(), sample_rate_rows())
    interest = intr.compounded_daily_interest(ledger, rates)
    assert interest.count() == 21
    assert _total(interest, "interest_earned") == Decimal("3.3299")
    assert interest.where(F.col("user_id") == "w5").count() == 5


def test_edge_cases(spark):
    ledger, rates = frames(spark, edge_ledger_rows(), edge_rate_rows())
    eod = bal.eod_balances(ledger, rates)
    assert eod.count() == 49
    assert _total(eod, "eod_balance") == Decimal("7700.77")
    elig = intr.eligibility(ledger, rates)
    assert elig.where(F.col("eligible_principal") > 0).count() == 24
    got = {(r.user_id, str(r.interest_date), r.eligible_principal, r.interest_earned)
           for r in intr.daily_interest(ledger, rates).collect()}
    assert got == {
        ("above", "2024-02-29", Decimal("100.01"), Decimal("0.0500")),
        ("blank", "2024-03-04", Decimal("400"), Decimal("0.0001")),
        ("drain", "2024-02-29", Decimal("300"), Decimal("0.1500")),
        ("half", "2024-02-29", Decimal("100.10"), Decimal("0.0501")),
        ("kind", "2024-02-29", Decimal("150"), Decimal("0.0750")),
        ("wash", "2024-03-04", Decimal("200"), Decimal("0.0001")),
    }


def test_inverted_and_equal_bounds(spark):
    from daybook.operators.timeseries import literal_bounds

    ledger, _ = frames(spark, sample_ledger_rows(), sample_rate_rows())
    assert bal.eod_balances(ledger, bounds=literal_bounds(spark, "2025-05-23", "2025-05-22")).count() == 0
    one = bal.eod_balances(ledger, bounds=literal_bounds(spark, "2025-05-23", "2025-05-23"))
    assert one.count() == 6
    carried = one.where(F.col("user_id") == "w5").first()["eod_balance"]
    assert carried == Decimal("590")


def test_null_user_has_history_but_no_balance(spark):
    rows = sample_ledger_rows() + [(99, None, "2025-05-20 09:00:00", "deposit", "500.00", None)]
    ledger, rates = frames(spark, rows, sample_rate_rows())
    hist = bal.wallet_history(ledger).where(F.col("user_id").isNull()).first()
    assert hist["balance_after_transaction"] == Decimal("500")
    eod = bal.eod_balances(ledger, rates).where(F.col("user_id").isNull())
    assert eod.count() == 9 and _total(eod, "eod_balance") == 0
    assert intr.daily_interest(ledger, rates).where(F.col("user_id").isNull()).count() == 0


def test_exact_decimal_sum(spark):
    rows = [(1, "x", "2025-05-20 09:00:00", "deposit", "16.10", None),
            (2, "x", "2025-05-20 10:00:00", "deposit", "48.20", None),
            (3, "x", "2025-05-20 11:00:00", "deposit", "35.70", None)]
    ledger, rates = frames(spark, rows, sample_rate_rows())
    assert _total(bal.eod_balances(ledger, rates).where(F.col("date") == "2025-05-27"), "eod_balance") == 100
    assert intr.daily_interest(ledger, rates).count() == 0
