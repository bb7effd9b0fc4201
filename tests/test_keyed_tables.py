"""Current tables by key, payout runs into one target, and the wallet overview. All rows are made up."""

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daybook.operators import balances as bal
from daybook.operators import interest as intr
from daybook.policy import DEFAULT_POLICY
from daybook.sources.ledger import select_raw_ledger, type_ledger
from daybook.sources.rates import type_rates
from daybook.streaming import jobs
from tests.samples import RAW_LEDGER_SCHEMA, RAW_RATES_SCHEMA
from tests.test_streaming import _interest_stages, _land

SCHEMA = "name string, amount int"


def _bag(df):
    return Counter(map(tuple, df.collect()))


def _overview(ledger, rates):
    earned = intr.daily_interest(ledger, rates).groupBy("user_id").agg(
        F.sum("interest_earned").cast("decimal(28,4)").alias("total"), F.countDistinct("interest_date").alias("days"),
        F.max("interest_date").alias("last"))
    return bal.current_balances(ledger).join(earned, "user_id", "left").select(
        "user_id", "balance", "last_timestamp", F.coalesce("total", F.lit(0)).cast("decimal(28,4)"),
        F.coalesce("days", F.lit(0)), "last")


def test_overview_has_one_row_per_wallet_after_every_restart(spark, tmp_path):
    paths = jobs.StreamPaths(str(tmp_path / "job"))
    all_ledger, all_rates = [], []
    # the last run brings no ledger rows, only a third rate for a day that has paid
    for ledger_rows, rate_rows in [*_interest_stages(), ([], [("2025-05-23", "0.00010000", None)])]:
        if ledger_rows:
            _land(spark, ledger_rows, RAW_LEDGER_SCHEMA, str(tmp_path / "ledger"), 1)
        _land(spark, rate_rows, RAW_RATES_SCHEMA, str(tmp_path / "rates"), 1)
        all_ledger += ledger_rows
        all_rates += rate_rows
        jobs.wallet_overview(spark, str(tmp_path / "ledger"), str(tmp_path / "rates"), paths)
        want = _overview(type_ledger(select_raw_ledger(spark.createDataFrame(all_ledger, RAW_LEDGER_SCHEMA))),
                         type_rates(spark.createDataFrame(all_rates, RAW_RATES_SCHEMA)))
        assert _bag(jobs.overview_table(spark, paths).read()) == _bag(want)


def test_overview_moves_the_days_of_all_wallets_once(spark, tmp_path):
    parts = [("a", dt.date(2025, 5, 1), 500, True, None, 1, 0), ("b", dt.date(2025, 5, 1), 300, True, None, 2, 0),
             ("a", dt.date(2025, 5, 3), 100, True, None, 1, 1)]
    spark.createDataFrame(parts, f"{jobs.DAY_PARTS_SCHEMA.replace('decimal(38,4)', 'int')}, batch_id int").withColumn(
        "net", F.col("net").cast("decimal(38,4)")).write.parquet(str(tmp_path / "parts"))
    rates = spark.createDataFrame([(dt.date(2025, 5, 3), 0), (dt.date(2025, 5, 5), 1)], "date date, batch_id int").withColumn(
        "rate", F.lit("0.001").cast("decimal(10,8)"))
    stored = spark.createDataFrame([(w, 1, 1, dt.date(2025, 5, 3)) for w in "ab"], "user_id string, total_interest int, days_paid int, last_paid_date date")
    stored = stored.withColumns({"balance": F.lit(300).cast("decimal(18,4)"), "last_timestamp": F.lit(None).cast("timestamp_ntz")})
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows what is reused before it runs
    try:
        changes = jobs._overview_changes(spark.read.parquet(str(tmp_path / "parts")), rates, stored, 1, DEFAULT_POLICY)
        plan = changes._jdf.queryExecution().executedPlan().toString().splitlines()
        got = {r.user_id: (float(r.balance), float(r.total_interest), r.days_paid) for r in changes.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    moved = [line for line in plan if "REPARTITION_BY_COL" in line]
    assert len([line for line in moved if "ReusedExchange" not in line]) == 1 < len(moved)
    assert got == {"a": (600.0, 1.1, 2), "b": (300.0, 1.3, 2)}


def test_overview_groups_paid_days_by_month(spark):
    spans = bal.balance_spans(spark.createDataFrame([("a", dt.date(2025, 1, 1), 1000, True)], "user_id string, date date, net int, moved boolean")
                              .withColumn("net", F.col("net").cast("decimal(38,4)")))
    # the 31st had a rate before and gets two more, the 30th had one that paid nothing, and February gets its first
    feed = [("2025-01-31", 1, False), ("2025-01-31", 2, True), ("2025-01-31", 3, True), ("2025-01-30", 0, False),
            ("2025-01-30", 1, True), ("2025-02-01", 1, True), ("2025-01-20", 1, False), ("2025-02-02", None, True)]
    rates = spark.createDataFrame(feed, "date string, rate int, is_new boolean").select(
        F.col("date").cast("date"), (F.col("rate") / 1000).cast("decimal(10,8)").alias("rate"), "is_new")
    got = jobs._interest_gained(spans, rates, DEFAULT_POLICY)
    assert [(r.user_id, float(r.gained), r.days_gained, r.last_gained) for r in got.collect()] == [("a", 7.0, 2, dt.date(2025, 2, 1))]
    assert not re.search(r"Aggregate \[user_id#\d+, interest_date#", got._jdf.queryExecution().optimizedPlan().toString())
