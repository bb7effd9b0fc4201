"""Rules compared side by side pay what each pays by itself."""

from collections import Counter

from pyspark.sql import functions as F

from daybook.operators import interest as intr
from daybook.operators.rules import COMPOUNDED, LOWEST, MOVEMENT_RULES, compare_rules
from daybook.operators.terms import interest_by_terms, terms_history
from daybook.plans.inputs import inputs, wallet_changes
from daybook.policy import DEFAULT_POLICY


def test_compared_rules_pay_what_each_pays_by_itself(spark, tables_dir):
    i = inputs(spark, tables_dir)
    alone = {rule: intr.daily_interest(i.ledger, i.rates, None, DEFAULT_POLICY.with_movement(m)) for rule, m in MOVEMENT_RULES.items()}
    alone[LOWEST] = intr.min_balance_interest(i.ledger, i.rates)
    alone[COMPOUNDED] = intr.compounded_daily_interest(i.ledger, i.rates)
    want = {}
    for rule, rows in alone.items():
        for r in rows.groupBy(F.trunc("interest_date", "month").alias("month")).agg(
                F.countDistinct("user_id"), F.countDistinct("user_id", "interest_date"), F.sum("interest_earned")).collect():
            want[r[0], rule] = tuple(r)[1:]
    got = compare_rules(i.ledger, i.rates).collect()
    months = {r.month for r in got}
    assert Counter(r.rule for r in got) == dict.fromkeys(alone, len(months))
    base = {r.month: r.total_interest for r in got if r.rule == "any_movement"}
    for r in got:
        assert (r.paid_users, r.paid_days, r.total_interest) == want.pop((r.month, r.rule), (0, 0, 0))
        assert r.extra_interest == r.total_interest - base[r.month]
    assert not want


def test_wallets_computed_together_or_alone_get_the_same_payouts(spark, tables_dir, monkeypatch):
    i = inputs(spark, tables_dir)
    together = Counter(map(tuple, intr.payout_feedback_runs(i.ledger, i.rates).collect()))
    monkeypatch.setattr(intr, "_CELLS", 1)
    assert Counter(map(tuple, intr.payout_feedback_runs(i.ledger, i.rates).collect())) == together != Counter()


def test_terms_with_equal_thresholds_pay_open_wallets_only(spark, tables_dir):
    i, changes = inputs(spark, tables_dir), wallet_changes(spark, tables_dir)
    got = interest_by_terms(i.ledger, i.rates, changes, {"plus": 100})
    periods = terms_history(changes).where("status = 'open'").withColumnRenamed("user_id", "owner")
    payout = F.expr("cast(interest_date AS timestamp_ntz) + INTERVAL '23:59:59' HOUR TO SECOND")
    paid = intr.daily_interest(i.ledger, i.rates)
    want = paid.join(periods, (F.col("user_id") == F.col("owner")) & (F.col("valid_from") <= payout) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > payout)), "left_semi")
    assert Counter(map(tuple, got.drop("tier").collect())) == Counter(map(tuple, want.collect())) != Counter()
