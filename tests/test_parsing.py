"""Typing of raw ledger and rate text."""

import datetime as dt
from decimal import Decimal

import pytest

from daybook.functions.parsing import parse_amount, parse_day, parse_event_time, parse_rate

TIMES = [
    ("2025-05-20 10:00:00", dt.datetime(2025, 5, 20, 10)),
    (" 2025-05-20 10:00:00", dt.datetime(2025, 5, 20, 10)),
    ("2025-5-2 1:2:3", dt.datetime(2025, 5, 2, 1, 2, 3)),
    ("2025-05-20 10:00:00.123", dt.datetime(2025, 5, 20, 10)),
    ("2025-05-20 10:00:00 junk", dt.datetime(2025, 5, 20, 10)),
    ("2025-05-20 10:00:00 -03:00", dt.datetime(2025, 5, 20, 10)),
    ("2025-02-30 10:00:00", None),
    ("2025-05-20T10:00:00", None),
    ("2025-05-20", None),
    ("20/05/2025 10:00:00", None),
    ("2025-05-20 24:00:00", None),
    ("", None),
    (None, None),
]
DAYS = [("2025-5-2", dt.date(2025, 5, 2)), ("2025-05-20 junk", dt.date(2025, 5, 20)),
        ("2025-05-20 00:00:00", dt.date(2025, 5, 20)), ("2025-02-30", None), ("20/05/2025", None), (None, None)]
AMOUNTS = [("1e2", Decimal("100")), ("  33.44 ", Decimal("33.44")), ("NaN", None), ("12,50", None),
           ("R$ 10.00", None), ("", None), ("1.00005", Decimal("1.0001")), ("-18.73", Decimal("-18.73")),
           ("123456789012345", None), (None, None)]
RATES = [("0.000542665", Decimal("0.00054267")), ("100", None), ("0,0005", None), ("-0.0005", Decimal("-0.0005")),
         ("0", Decimal("0"))]


def _eval(spark, fn, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn("v")).collect()]


@pytest.mark.parametrize("fn,cases", [(parse_event_time, TIMES), (parse_day, DAYS), (parse_amount, AMOUNTS),
                                      (parse_rate, RATES)])
def test_parsing(spark, fn, cases):
    got = _eval(spark, fn, [c[0] for c in cases])
    assert got == [c[1] for c in cases]
