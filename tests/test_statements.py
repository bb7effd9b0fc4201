"""Monthly statements, exact percentiles, and the batch job from CSV files. All rows are made up."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from daybook.operators.interest import daily_interest
from daybook.operators.outlook import explain_interest
from daybook.operators.statements import monthly_statement
from daybook.plans.inputs import inputs
from tests.samples import RAW_LEDGER_SCHEMA, frames, sample_ledger_rows


def test_statements_follow_on_from_each_other(spark, tables_dir):
    i = inputs(spark, tables_dir)
    by_wallet = defaultdict(list)
    for r in monthly_statement(i.ledger, i.rates).collect():
        assert r.opening_balance + r.credits - r.debits == r.closing_balance
        by_wallet[r.user_id].append(r)
    for rows in by_wallet.values():
        rows.sort(key=lambda r: r.month)
        assert rows[0].opening_balance == 0 and len(rows) == len(next(iter(by_wallet.values())))
        for one, following in zip(rows, rows[1:]):
            assert following.opening_balance == one.closing_balance


def test_average_balance_is_weighted_by_days_and_rounds_halves_away_from_zero(spark):
    ledger, rates = frames(spark, [(1, "a", "2025-01-31 10:00:00", "withdrawal", "0.0001", None),
                                   (2, "b", "2025-03-01 10:00:00", "deposit", "5.00", None)],
                           [("2025-01-30", "0.0005", None)])
    got = {(r.user_id, r.month.month): r for r in monthly_statement(ledger, rates).collect()}
    assert set(got) == {(user, month) for user in "ab" for month in (1, 2, 3)}
    assert got["a", 1].average_balance == Decimal("-0.0001")  # half of it, over two days
    assert got["b", 2].average_balance == 0 and got["b", 3].average_balance == 5


def _quoted(value):
    return "" if value is None else '"' + str(value).replace('"', '""') + '"'


def _write(folder, rows, columns, orders):
    folder.mkdir()
    for i, order in enumerate(orders):
        lines = [",".join(order)] + [",".join(_quoted(dict(zip(columns, row)).get(c, "extra, text\nof two lines"))
                                              for c in order) for row in rows[i::len(orders)]]
        (folder / f"{i}.csv").write_text("\n".join(lines) + "\n")


def test_a_ledger_without_amounts_raises(spark, tmp_path):
    spark.createDataFrame(sample_ledger_rows(), RAW_LEDGER_SCHEMA).drop("amount").write.parquet(str(tmp_path / "wallet_txns.parquet"))
    with pytest.raises(ValueError, match="amount"):
        inputs(spark, str(tmp_path)).ledger


def test_daily_interest_reads_the_ledger_once(spark, tables_dir):
    i = inputs(spark, tables_dir)
    plan = daily_interest(i.ledger, i.rates)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("transaction_type#") > 0 and sum("Relation [txn_id" in line for line in plan.splitlines()) == 1


def test_explained_periods_add_up_all_rates_of_a_day_without_sorting_days_again(spark):
    rates = [("2024-01-02", "0.001"), ("2024-01-03", "0.001"), ("2024-01-03", "0.002"), ("2024-01-03", "0.002"), ("2024-01-05", "0.00000001")]
    ledger, rates = frames(spark, [(1, "a", "2024-01-01 08:00:00", "deposit", "1000", None)], [(*r, None) for r in rates])
    periods = explain_interest(ledger, rates)
    assert [(r.first_day.day, r.last_day.day, r.reason, float(r.interest_earned)) for r in periods.orderBy("first_day").collect()] == [
        (1, 1, "low_balance", 0), (2, 2, "moved", 0), (3, 3, "paid", 5), (4, 4, "no_rate", 0), (5, 5, "too_small", 0)]
    assert "SortAggregate" not in periods._jdf.queryExecution().executedPlan().toString()
