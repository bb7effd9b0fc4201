"""Balances and interest agree with a plain day-by-day Decimal model on random ledgers."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daybook.operators import balances as bal
from daybook.operators import interest as intr
from daybook.policy import DEFAULT_POLICY, MOVEMENT_EXCEPT_PAYOUTS, MOVEMENT_WITHDRAWALS
from tests.brute import model, parcel_model
from tests.samples import frames

BASE = dt.datetime(2024, 2, 25)
TYPES = ["deposit", "withdrawal", "Withdrawal", "interest_deposit", None]

rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "b ", None]),
        st.integers(0, 8 * 24 * 3600 - 1),
        st.sampled_from(TYPES),
        st.one_of(st.none(), st.decimals(-50, 400, places=2, allow_nan=False)),
    ),
    min_size=1, max_size=25,
)
rates = st.lists(st.tuples(st.integers(0, 9), st.sampled_from(["0.0005", "0.00123456", "-0.0001", None])),
                 max_size=10)


def _inputs(spark, ledger_rows, rate_rows):
    raw_ledger = [(i, u, (BASE + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S"), k,
                   None if a is None else str(a), None) for i, (u, s, k, a) in enumerate(ledger_rows)]
    raw_rates = [((BASE + dt.timedelta(days=d)).strftime("%Y-%m-%d"), r, None) for d, r in rate_rows]
    ledger, typed_rates = frames(spark, raw_ledger, raw_rates)
    brute_ledger = [(u, BASE + dt.timedelta(seconds=s), k, a) for u, s, k, a in ledger_rows]
    brute_rates = [((BASE + dt.timedelta(days=d)).date(), None if r is None else Decimal(r)) for d, r in rate_rows]
    return ledger, typed_rates, brute_ledger, brute_rates


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows, rates)
def test_balances_and_interest_match_model(spark, ledger_rows, rate_rows):
    ledger, typed_rates, brute_ledger, brute_rates = _inputs(spark, ledger_rows, rate_rows)
    eod, interest = model(brute_ledger, brute_rates)
    got_eod = {(r.user_id, r.date): r.eod_balance for r in bal.eod_balances(ledger, typed_rates).collect()}
    assert got_eod == eod
    got = Counter((r.user_id, r.interest_date, r.eligible_principal, r.rate, r.interest_earned)
                  for r in intr.daily_interest(ledger, typed_rates).collect())
    assert got == Counter(interest)


@SETTINGS
@given(rows, rates, st.sampled_from([MOVEMENT_WITHDRAWALS, MOVEMENT_EXCEPT_PAYOUTS]),
       st.sampled_from(["0", "50", "1000"]))
def test_rule_variants_match_model(spark, ledger_rows, rate_rows, movement, threshold):
    ledger, typed_rates, brute_ledger, brute_rates = _inputs(spark, ledger_rows, rate_rows)
    policy = DEFAULT_POLICY.with_movement(movement).with_threshold(threshold)
    _, interest = model(brute_ledger, brute_rates, Decimal(threshold), movement)
    got = Counter((r.user_id, r.interest_date, r.eligible_principal, r.rate, r.interest_earned)
                  for r in intr.daily_interest(ledger, typed_rates, policy=policy).collect())
    assert got == Counter(interest)


@SETTINGS
@given(rows, rates, st.booleans())
def test_credited_runs_match_model(spark, ledger_rows, rate_rows, credit_moves):
    ledger, typed_rates, brute_ledger, brute_rates = _inputs(spark, ledger_rows, rate_rows)
    _, interest = model(brute_ledger, brute_rates, compound=True, credit_moves=credit_moves)
    got = Counter((r.user_id, r.interest_date, r.eligible_principal, r.rate, r.interest_earned)
                  for r in intr.credited_interest(ledger, typed_rates, credit_is_movement=credit_moves).collect())
    assert got == Counter(interest)


@SETTINGS
@given(rows, rates)
def test_parcel_interest_matches_model(spark, ledger_rows, rate_rows):
    ledger, typed_rates, brute_ledger, brute_rates = _inputs(spark, ledger_rows, rate_rows)
    got = Counter((r.user_id, r.interest_date, r.eligible_principal, r.rate, r.interest_earned)
                  for r in intr.parcel_interest(ledger, typed_rates).collect())
    assert got == Counter(parcel_model(brute_ledger, brute_rates))


@SETTINGS
@given(rows)
def test_history_is_partitioning_independent(spark, ledger_rows):
    ledger, typed_rates, _, _ = _inputs(spark, ledger_rows, [])
    # No wallet is split, those with more than 2 rows are, all are.
    whole = Counter(bal.wallet_history(ledger).collect())
    some = Counter(bal.wallet_history(ledger, piece_rows=3).collect())
    every = Counter(bal.wallet_history(ledger.repartition(3), piece_rows=1).collect())
    assert whole == some == every
    last = {}
    for r in sorted(bal.wallet_history(ledger).collect(), key=lambda r: (r.timestamp, r.txn_id)):
        last[r.user_id] = r.balance_after_transaction
    totals = {r.user_id: r.balance for r in bal.current_balances(ledger).collect()}
    assert {u: (v or 0) for u, v in last.items() if u is not None} == totals
