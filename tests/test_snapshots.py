"""Balances at past moments from month states, against adding up the whole ledger. All rows are made up."""

import datetime as dt
import re
import tempfile
from decimal import Decimal

import pytest

from daybook.operators.balances import balances_as_of
from daybook.plans.snapshots import balances_at, save_months

SCHEMA = "user_id string, timestamp timestamp_ntz, transaction_type string, amount decimal(18,4)"
ROWS = [
    ("a", dt.datetime(2023, 11, 30, 23, 59, 59), "deposit", Decimal(100)),
    ("a", dt.datetime(2023, 12, 1), "withdrawal", Decimal(30)),
    ("a", dt.datetime(2024, 3, 15, 12), "deposit", Decimal(7)),
    ("a", dt.datetime(2024, 3, 15, 12), "deposit", Decimal(7)),
    ("b", dt.datetime(2024, 1, 31, 8), None, Decimal(5)),
    ("c", dt.datetime(2024, 2, 29, 8), "deposit", None),
    ("late", dt.datetime(2024, 4, 2), "deposit", Decimal(9)),
    (None, dt.datetime(2024, 1, 1), "deposit", Decimal(1)),
]


def _folder(ledger):
    folder = tempfile.mkdtemp(prefix="months-") + "/ledger"
    save_months(ledger, folder)
    return folder


@pytest.fixture(scope="module")
def saved(spark):
    ledger = spark.createDataFrame(ROWS, SCHEMA)
    return ledger, _folder(ledger)


@pytest.mark.parametrize("instant", ["2023-01-01 00:00:00", "2023-12-01 00:00:00", "2024-02-10 00:00:00",
                                     "2024-03-15 12:00:00", "2024-04-30 00:00:00", "2025-01-01 00:00:00"])
def test_month_states_give_the_balances_of_the_whole_ledger(spark, saved, instant):
    ledger, folder = saved
    assert set(balances_at(spark, folder, instant).collect()) == set(balances_as_of(ledger, instant).collect())


def test_only_the_month_of_the_moment_is_read(spark, saved):
    plan = balances_at(spark, saved[1], "2024-03-15 12:00:00")._jdf.queryExecution().executedPlan().toString()
    months = re.findall(r"PartitionFilters: \[.*?month#\d+ = ([\d-]+)", plan)
    assert sorted(months) == ["2024-03-01", "2024-03-01", "2024-05-01"]  # rows, states, and all wallet ids


def test_an_empty_ledger_has_no_balances(spark):
    assert balances_at(spark, _folder(spark.createDataFrame([], SCHEMA)), "2024-01-01 00:00:00").count() == 0
