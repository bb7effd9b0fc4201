"""Money lined up in slices, interest periods and closed books keep their laws."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from daybook.operators.holding import holding_times
from daybook.plans.inputs import inputs
from daybook.sources.ledger import dedup_ledger, type_ledger


def test_any_slice_of_money_gives_the_same_matches(spark, tables_dir):
    ledger = type_ledger(dedup_ledger(inputs(spark, tables_dir).raw_ledger))
    whole = Counter(map(tuple, holding_times(ledger).collect()))
    assert Counter(map(tuple, holding_times(ledger, slice_money=500).collect())) == whole != Counter()


def test_money_is_matched_oldest_first_and_overdrafts_with_later_money(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(1, "a", 0, "deposit", 100), (2, "a", 1, "withdrawal", 30), (3, "a", 2, "withdrawal", 70),
            (4, "a", 3, "withdrawal", 5), (5, "a", 4, "deposit", 8), (6, "a", 5, "deposit", 0), (7, "a", 5, "deposit", None),
            (8, None, 1, "deposit", 9), (9, "b", 1, "withdrawal", 2)]
    ledger = spark.createDataFrame([(i, u, day + dt.timedelta(hours=h), kind, a, dt.datetime(2024, 2, 1)) for i, u, h, kind, a in rows],
                                   "txn_id long, user_id string, timestamp timestamp_ntz, transaction_type string, amount int, loaded_at timestamp_ntz")
    for width in (1_000, 7):
        got = holding_times(ledger.withColumn("amount", F.col("amount").cast("decimal(18,4)")), slice_money=width)
        assert {(r.in_txn_id, r.out_txn_id): (int(r.amount), r.held_seconds) for r in got.collect()} == {
            (1, 2): (30, 3600), (1, 3): (70, 7200), (5, 4): (5, -3600), (5, None): (3, None), (None, 9): (2, None)}
