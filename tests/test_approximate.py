"""Approximate and sampling jobs stay within their stated error bounds against exact DuckDB answers."""

import bisect
import math
from collections import Counter, defaultdict

import duckdb
import pytest

from daybook.plans import interest, reports
from daybook.plans.reference_sql import SHARED, SQL_DIR


@pytest.fixture(scope="module")
def exact(tables_dir):
    con = duckdb.connect()
    for t in ["wallet_txns", "cdi_rates", "posted_payouts"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    shared = (SQL_DIR / f"{SHARED}.sql").read_text()
    return lambda body: con.sql(f"WITH {shared}\n{body}").fetchall()


def _rank_ok(sorted_vals, v, q):
    n = len(sorted_vals)
    lo, hi = bisect.bisect_left(sorted_vals, v), bisect.bisect_right(sorted_vals, v)
    return lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_active_users_within_five_percent(spark, tables_dir, exact):
    want = dict(exact("SELECT transaction_date, count(DISTINCT user_id) FROM ledger GROUP BY 1"))
    got = {r.transaction_date: r.active_users for r in reports.approx_active_users_daily(spark, tables_dir).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_balance_quantiles_by_rank(spark, tables_dir, exact):
    vals = defaultdict(list)
    for day, v in exact("SELECT day, CASE WHEN user_id IS NULL THEN 0 ELSE eod END FROM grid"):
        vals[day].append(v)
    for v in vals.values():
        v.sort()
    rows = reports.approx_balance_quantiles(spark, tables_dir).collect()
    assert {r.date for r in rows} == set(vals)
    for r in rows:
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals[r.date], v, q)


def test_amount_quantiles_by_rank(spark, tables_dir, exact):
    vals = defaultdict(list)
    for k, v in exact("SELECT transaction_type, amount FROM ledger WHERE amount IS NOT NULL"):
        vals[k].append(v)
    for v in vals.values():
        v.sort()
    rows = reports.approx_amount_quantiles(spark, tables_dir).collect()
    assert {r.transaction_type for r in rows} == set(vals)
    for r in rows:
        assert r.rows == len(vals[r.transaction_type])
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            assert _rank_ok(vals[r.transaction_type], v, q)


def test_sample_size_and_reproducibility(spark, tables_dir, exact):
    n = exact("SELECT count(*) FROM interest")[0][0]
    sample = reports.sampled_interest_audit(spark, tables_dir)
    assert abs(sample.count() - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sample.exceptAll(reports.sampled_interest_audit(spark, tables_dir)).count() == 0
    full = sample.sparkSession.createDataFrame([], sample.schema)
    assert sample.exceptAll(full.unionByName(reports._interest(spark, tables_dir))).count() == 0


def test_busiest_wallets_bounds(spark, tables_dir, exact):
    counts = dict(exact("SELECT user_id, count(*) FROM ledger WHERE user_id IS NOT NULL GROUP BY 1"))
    n = sum(counts.values())
    got = {r.user_id: r.est_rows for r in reports.approx_busiest_wallets(spark, tables_dir).collect()}
    assert all(u in got for u, c in counts.items() if c >= 0.015 * n)
    assert all(counts[u] >= 0.005 * n and abs(c - counts[u]) <= 0.005 * n for u, c in got.items())


def test_interest_sample_picks_equal_rows_independently(spark, tables_dir, tmp_path):
    """Made-up rates: every stored rate is published twice, so each interest row occurs at least twice."""
    rates = spark.read.parquet(f"{tables_dir}/cdi_rates.parquet")
    rates.unionByName(rates).write.parquet(f"{tmp_path}/cdi_rates.parquet")
    (tmp_path / "wallet_txns.parquet").symlink_to(f"{tables_dir}/wallet_txns.parquet")
    rows = Counter(interest.daily_interest_frame(spark, str(tmp_path)).collect())
    sample = Counter(reports.sampled_interest_audit(spark, str(tmp_path)).collect())
    n = sum(rows.values())
    assert sample <= rows
    assert abs(sum(sample.values()) - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5 + 1
    # Equal rows go together only by chance: nearly all picked ones come alone.
    assert sum(count == 1 for count in sample.values()) > 0.9 * len(sample)
    assert sample == Counter(reports.sampled_interest_audit(spark, str(tmp_path)).collect())
