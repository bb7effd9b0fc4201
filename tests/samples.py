"""Small hand-built inputs: the sample ledger and rates, and an edge-case ledger."""

from __future__ import annotations

RAW_LEDGER_SCHEMA = ("txn_id bigint, user_id string, timestamp string, transaction_type string, amount string, "
                     "loaded_at timestamp_ntz")
RAW_RATES_SCHEMA = "date string, rate string, published_at timestamp_ntz"

# A ledger made up for the tests: wallet -> (day of May 2025, time, signed amount); + deposit, - withdrawal.
SAMPLE = {
    "w1": [(19, "08:15", 310), (24, "17:40", -60)],
    "w2": [(20, "12:05", 95), (20, "12:06", 12), (23, "09:30", 44)],
    "w3": [(20, "07:50", 640), (22, "21:10", -640)],
    "w4": [(21, "13:25", 101), (26, "06:45", 1)],
    "w5": [(19, "22:00", 720), (21, "10:10", -130), (25, "15:55", 85)],
    "w6": [(22, "11:11", 40), (23, "18:20", 35)],
}
# Made-up daily rates, 19 to 27 May 2025: the first value but for the days listed.
SAMPLE_RATE_DEFAULT = "0.00050000"
SAMPLE_RATE_EXCEPTIONS = {21: "0.00060000", 25: "0.00040000"}


def sample_ledger_rows():
    rows, n = [], 0
    for user, moves in SAMPLE.items():
        for day, time, amount in moves:
            n += 1
            kind = "withdrawal" if amount < 0 else "deposit"
            rows.append((n, user, f"2025-05-{day:02d} {time}:00", kind, f"{abs(amount)}.00", None))
    return rows


def sample_rate_rows():
    return [(f"2025-05-{d:02d}", SAMPLE_RATE_EXCEPTIONS.get(d, SAMPLE_RATE_DEFAULT), None) for d in range(19, 28)]


# Edge cases across the 2024 leap day: (user, time, type, amount text).
EDGE = [
    ("at", "02-27 09:00:00", "deposit", "100.00"),
    ("above", "02-27 09:00:00", "deposit", "100.01"),
    ("half", "02-27 23:59:59", "deposit", "100.10"),
    ("wash", "02-27 09:00:00", "deposit", "200.00"),
    ("wash", "02-28 12:00:00", "deposit", "50.00"),
    ("wash", "02-28 12:00:00", "withdrawal", "50.00"),
    ("drain", "02-27 09:00:00", "deposit", "300.00"),
    ("drain", "02-29 00:00:00", "withdrawal", "350.00"),
    ("kind", "02-27 09:00:00", "Withdrawal", "80.00"),
    ("kind", "02-27 10:00:00", None, "40.00"),
    ("kind", "02-27 11:00:00", "withdrawal", "-30.00"),
    ("blank", "02-27 09:00:00", "deposit", "400.00"),
    ("blank", "02-28 09:00:00", "deposit", None),
]
EDGE_RATES = [("2024-02-29", "0.0005"), ("2024-03-02", "-0.0005"), ("2024-03-03", None), ("2024-03-04", "0.0000003")]


def edge_ledger_rows():
    return [(i + 1, u, f"2024-{t}", k, a, None) for i, (u, t, k, a) in enumerate(EDGE)]


def edge_rate_rows():
    return [(d, r, None) for d, r in EDGE_RATES]


def frames(spark, ledger_rows, rate_rows):
    from daybook.sources.ledger import type_ledger
    from daybook.sources.rates import type_rates

    raw_ledger = spark.createDataFrame(ledger_rows, RAW_LEDGER_SCHEMA)
    raw_rates = spark.createDataFrame(rate_rows, RAW_RATES_SCHEMA)
    return type_ledger(raw_ledger), type_rates(raw_rates)
