"""Plan shape: no Python in the core path, rates broadcast, nothing runs while building."""

import re

from daybook.operators import balances as bal
from daybook.operators import interest as intr
from daybook.operators.rules import compare_rules
from daybook.plans.inputs import inputs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_interest_plan(spark, tables_dir):
    i = inputs(spark, tables_dir)
    plan = _plan(intr.daily_interest(i.ledger, i.rates))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_eod_balances_never_shuffles_the_panel(spark, tables_dir):
    i = inputs(spark, tables_dir)
    plan = _plan(bal.eod_balances(i.ledger, i.rates))
    # the only keyed shuffles are the daily aggregate and the per-user span window
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortMergeJoin" not in plan


def test_building_starts_no_job(spark, tables_dir):
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup())
    i = inputs(spark, tables_dir)
    intr.interest_payouts(intr.daily_interest(i.ledger, i.rates))
    bal.wallet_history(i.ledger)
    assert len(tracker.getJobIdsForGroup()) == before


def test_compounding_calls_python_for_many_wallets_at_once(spark, tables_dir):
    i = inputs(spark, tables_dir)
    plan = _plan(intr.compounded_daily_interest(i.ledger, i.rates))
    assert "MapInArrow" in plan and "FlatMapGroups" not in plan


def test_compared_rules_shuffle_no_wallet_days(spark, tables_dir):
    i = inputs(spark, tables_dir)
    plan = _plan(compare_rules(i.ledger, i.rates))
    assert "Exchange hashpartitioning" in plan and not re.search(r"Exchange hashpartitioning\(user_id#\d+, (interest_)?date#", plan)
