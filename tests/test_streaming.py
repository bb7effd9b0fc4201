"""Streaming jobs over landing files the test writes, across a stop and a restart."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from daybook.operators import analytics as an
from daybook.operators import balances as bal
from daybook.sources.ledger import dedup_ledger, select_raw_ledger, type_ledger
from daybook.sources.rates import latest_rates, type_rates
from daybook.streaming import jobs
from daybook.streaming.store import read_store
from tests.samples import RAW_LEDGER_SCHEMA, RAW_RATES_SCHEMA, sample_ledger_rows, sample_rate_rows

LANDED = dt.datetime(2025, 5, 20, 12)


def _ledger_rows():
    rows = []
    for n, user, ts, kind, amount, _ in sample_ledger_rows():
        rows.append((n, user, ts, kind, amount, LANDED + dt.timedelta(hours=n)))
    # odd rows: a re-delivery landing later, an unreadable time, a bad amount, a row landing days late
    rows.append((3, rows[2][1], rows[2][2], rows[2][3], rows[2][4], LANDED + dt.timedelta(days=3)))
    rows.append((90, "w1", "2025-02-30 10:00:00", "deposit", "5.00", LANDED + dt.timedelta(hours=50)))
    rows.append((91, "w2", "2025-05-23 10:00:00", "deposit", "R$ 5,00", LANDED + dt.timedelta(hours=51)))
    rows.append((92, "w3", "2025-05-20 08:00:00", "withdrawal", "7.00", LANDED + dt.timedelta(days=6)))
    return sorted(rows, key=lambda r: r[5])


def _land(spark, rows, schema, folder, parts):
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        spark.createDataFrame(rows[i * size:(i + 1) * size], schema).coalesce(1).write.mode("append").parquet(folder)


def _run_twice(spark, job, rows=None, schema=RAW_LEDGER_SCHEMA):
    rows = rows or _ledger_rows()
    root = tempfile.mkdtemp(prefix="stream-")
    landing, paths = f"{root}/landing", jobs.StreamPaths(f"{root}/job")
    half = len(rows) // 2
    _land(spark, rows[:half], schema, landing, 2)
    job(spark, landing, paths)
    _land(spark, rows[half:], schema, landing, 2)
    job(spark, landing, paths)
    return paths


def _bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def raw_ledger(spark):
    return select_raw_ledger(spark.createDataFrame(_ledger_rows(), RAW_LEDGER_SCHEMA))


def test_ingest_equals_batch_typing(spark, raw_ledger):
    paths = _run_twice(spark, jobs.ingest)
    assert _bag(jobs.typed_ledger_store(spark, paths)) == _bag(type_ledger(raw_ledger))
    reasons = Counter(r.reason for r in jobs.quarantine_store(spark, paths).collect())
    assert reasons == {"bad_timestamp": 1, "bad_amount": 1}


def test_dedup_passes_each_id_once(spark, raw_ledger):
    paths = _run_twice(spark, jobs.dedup)
    assert _bag(jobs.passed_store(spark, paths)) == _bag(dedup_ledger(raw_ledger))


def test_keyed_results_equal_batch(spark, raw_ledger):
    typed = type_ledger(raw_ledger)
    paths = _run_twice(spark, jobs.wallet_balances)
    assert _bag(jobs.current_wallet_balances(spark, paths)) == _bag(bal.current_balances(typed))
    paths = _run_twice(spark, jobs.daily_net_flow)
    assert _bag(jobs.current_net_flow(spark, paths)) == _bag(an.daily_net_flow(typed))
    paths = _run_twice(spark, jobs.eod_closings)
    assert _bag(jobs.current_closings(spark, paths)) == _bag(bal.daily_closing(typed))


def test_late_rows(spark, raw_ledger):
    paths = _run_twice(spark, jobs.late_rows)
    # row 3 is of the 20th, and its second delivery lands on the 23rd
    assert sorted(r.txn_id for r in jobs.late_store(spark, paths).collect()) == [3, 92]


def test_latest_rates(spark):
    # a restatement of the 23rd published two days later
    rows = [(d, r, dt.datetime(2025, 5, 28) + dt.timedelta(minutes=i)) for i, (d, r, _) in enumerate(sample_rate_rows())]
    rows.append(("2025-05-23", "0.00060000", dt.datetime(2025, 5, 30)))
    paths = _run_twice(spark, jobs.latest_rates_stream, rows, RAW_RATES_SCHEMA)
    want = latest_rates(type_rates(spark.createDataFrame(rows, RAW_RATES_SCHEMA)))
    assert _bag(jobs.current_latest_rates(spark, paths)) == _bag(want)


def _interest_stages():
    """Ledger and rate files landing in four runs, each with late or revised data."""
    ledger = [r for r in sample_ledger_rows()]

    def day(r):
        return int(r[2][8:10])

    def at(d):
        return dt.datetime(2025, 5, d, 23)

    rates = {int(d[8:10]): (d, r) for d, r, _ in sample_rate_rows()}

    def rate(d, value=None):
        return (f"2025-05-{d:02d}", value or rates[d][1], at(d))

    return [
        ([r for r in ledger if day(r) <= 22], [rate(19), rate(20), rate(21)]),
        ([r for r in ledger if 23 <= day(r) <= 25], [rate(22), rate(23), rate(24), rate(20, "0.00060000")]),
        # a wallet with no id, and a withdrawal on the 22nd landing five days late
        ([r for r in ledger if day(r) >= 26] + [(200, None, "2025-05-26 09:00:00", "deposit", "900.00", None),
                                                 (201, "w5", "2025-05-22 18:00:00", "withdrawal", "350.00", None)],
         [rate(26), rate(27), rate(28, "0.00050000")]),
        # the missing 25th, a second rate row for the 23rd and a day before every other row
        ([(202, "w6", "2025-05-21 08:00:00", "deposit", "500.00", None)],
         [rate(25), rate(23, "0.00070000"), ("2025-05-18", "0.00050000", at(28))]),
    ]


def test_interest_revised_incrementally(spark):
    from daybook.operators import interest as intr

    root = tempfile.mkdtemp(prefix="stream-")
    ledger_landing, rates_landing = f"{root}/ledger", f"{root}/rates"
    paths = jobs.StreamPaths(f"{root}/job")
    all_ledger, all_rates = [], []
    for ledger_rows, rate_rows in _interest_stages():
        _land(spark, ledger_rows, RAW_LEDGER_SCHEMA, ledger_landing, 1)
        _land(spark, rate_rows, RAW_RATES_SCHEMA, rates_landing, 1)
        all_ledger += ledger_rows
        all_rates += rate_rows
        jobs.daily_interest(spark, ledger_landing, rates_landing, paths)
        typed = type_ledger(select_raw_ledger(spark.createDataFrame(all_ledger, RAW_LEDGER_SCHEMA)))
        want = intr.daily_interest(typed, type_rates(spark.createDataFrame(all_rates, RAW_RATES_SCHEMA)))
        assert _bag(jobs.current_interest(spark, paths)) == _bag(want)
        assert _bag(jobs.current_payouts(spark, paths)) == _bag(intr.interest_payouts(want))
    # the last run touched one wallet and added one day before all others: nothing else was recomputed
    last = spark.read.parquet(paths.path("eligible")).where("batch_id = 3")
    assert {r.user_id for r in last.select("user_id").distinct().collect()} == {"w6"}
    # a wallet is stored with its periods, not with its days
    assert last.count() < jobs.current_eligible(spark, paths).where("user_id = 'w6'").count()
    assert _bag(jobs.current_eligible(spark, paths)) == _bag(intr.eligible_days(
        typed, type_rates(spark.createDataFrame(all_rates, RAW_RATES_SCHEMA))))


def test_new_rows_revise_only_the_days_after_them(spark):
    """A deposit, a correction in time order, then a late row: each leaves the days before it as they are."""
    from daybook.operators import interest as intr

    root = tempfile.mkdtemp(prefix="stream-")
    paths = jobs.StreamPaths(f"{root}/job")
    rates = [(f"2025-05-{d:02d}", "0.00050000", dt.datetime(2025, 5, 20)) for d in range(1, 13)]
    restated = [("2025-05-04", "0.00090000", dt.datetime(2025, 5, 21))]
    landed = [([(1, "w1", "2025-05-01 09:00:00", "deposit", "1000.00", None), (2, "w2", "2025-05-01 09:00:00", "deposit", "300.00", None)], rates),
              ([(3, "w1", "2025-05-09 09:00:00", "deposit", "50.00", None)], restated),
              ([(4, "w1", "2025-05-06 09:00:00", "withdrawal", "20.00", None), (4, "w1", "2025-05-06 09:00:00", "withdrawal", "20.00", None)], []),
              ([(5, "w1", "2025-05-15 09:00:00", "deposit", None, None)], [("2025-05-14", "0.00050000", None), ("2025-05-16", "0.00050000", None)])]
    for n in range(len(landed)):
        _land(spark, landed[n][0], RAW_LEDGER_SCHEMA, f"{root}/ledger", 1)
        _land(spark, landed[n][1], RAW_RATES_SCHEMA, f"{root}/rates", 1)
        jobs.daily_interest(spark, f"{root}/ledger", f"{root}/rates", paths)
        ledger, feed = (sum((part[k] for part in landed[:n + 1]), []) for k in (0, 1))
        typed = type_ledger(select_raw_ledger(spark.createDataFrame(ledger, RAW_LEDGER_SCHEMA)))
        want = intr.daily_interest(typed, type_rates(spark.createDataFrame(feed, RAW_RATES_SCHEMA)))
        assert _bag(jobs.current_interest(spark, paths)) == _bag(want)
        assert _bag(jobs.current_payouts(spark, paths)) == _bag(intr.interest_payouts(want))
    paid = Counter((r.batch_id, r.user_id, r.interest_date.day) for r in spark.read.parquet(paths.path("payouts")).collect())
    assert {day for batch, user, day in paid if (batch, user) == (1, "w1")} == {4, 11, 12}
    assert {day for batch, user, day in paid if (batch, user) == (1, "w2")} == {4}
    assert {day for batch, user, day in paid if batch == 2} == {8, 9, 11, 12}
    assert {(user, day) for batch, user, day in paid if batch == 3} == {("w1", 14), ("w2", 14), ("w2", 16)}
    assert not os.path.exists(paths.path("interest"))


def test_an_unreadable_store_raises_and_a_missing_one_is_empty(spark, tmp_path):
    assert read_store(spark, str(tmp_path / "missing"), "txn_id long").count() == 0
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_bytes(b"damaged on purpose for this test")
    with pytest.raises(Exception, match="(?i)parquet|footer|read"):
        read_store(spark, str(broken), "txn_id long")


@pytest.mark.parametrize("job", [jobs.eod_closings, jobs.daily_net_flow])
def test_sums_by_wallet_and_day_are_kept_in_files_alone(spark, job):
    assert not os.path.exists(f"{_run_twice(spark, job).checkpoint}/state")
