"""A plain day-by-day Decimal model of the interest rules, to check the Spark jobs against."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

Q4 = Decimal("0.0001")


def _days(first, last):
    d = first
    while d <= last:
        yield d
        d += dt.timedelta(days=1)


def parcel_model(ledger, rates, threshold=Decimal("100")):
    """Interest on money held all of the previous day, money leaving first in first out."""
    days = [t.date() for _, t, _, _ in ledger] + [d for d, _ in rates if d is not None]
    if not days:
        return []
    first, last = min(days), max(days)
    net, outflow = defaultdict(Decimal), defaultdict(Decimal)
    for u, t, k, a in ledger:
        change = (-a if k == "withdrawal" else a) if a is not None else Decimal(0)
        net[(u, t.date())] += change
        if change < 0:
            outflow[(u, t.date())] -= change
    day_rates = defaultdict(list)
    for d, r in rates:
        if d is not None:
            day_rates[d].append(r)
    out = []
    for u in {u for u, _, _, _ in ledger if u is not None}:
        eod_before_prev, eod_prev, prev = Decimal(0), Decimal(0), None
        for d in _days(first, last):
            if prev is not None:
                held = max(eod_before_prev - outflow[(u, prev)], Decimal(0))
                if held > threshold:
                    for r in day_rates[d]:
                        if r is None:
                            continue
                        amt = (held * r).quantize(Q4, rounding=ROUND_HALF_UP)
                        if amt > 0:
                            out.append((u, d, held, r, amt))
            eod_before_prev, eod_prev = eod_prev, eod_prev + net[(u, d)]
            prev = d
    return out


def model(ledger, rates, threshold=Decimal("100"), movement="any", compound=False, credit_moves=False):
    """ledger: (user, datetime, type, Decimal|None); rates: (date|None, Decimal|None).

    Returns (eod, interest): eod[(user, day)] and a list of interest rows
    (user, day, principal, rate, interest).
    """
    days = [t.date() for _, t, _, _ in ledger] + [d for d, _ in rates if d is not None]
    if not days:
        return {}, []
    first, last = min(days), max(days)
    users = {u for u, _, _, _ in ledger}
    net = defaultdict(Decimal)
    moved = defaultdict(bool)
    for u, t, k, a in ledger:
        change = (-a if k == "withdrawal" else a) if a is not None else Decimal(0)
        net[(u, t.date())] += change
        if movement == "any" or (movement == "withdrawals" and k == "withdrawal") or (
                movement == "except_payouts" and k != "interest_deposit"):
            moved[(u, t.date())] = True
    day_rates = defaultdict(list)
    for d, r in rates:
        if d is not None:
            day_rates[d].append(r)
    eod, out = {}, []
    for u in users:
        bal, credited, paid_prev = Decimal(0), Decimal(0), False
        prev_day = None
        for d in _days(first, last):
            sod = bal + credited if u is not None else Decimal(0)
            was_moved = u is not None and (moved[(u, prev_day)] if prev_day else False)
            blocked = was_moved or (credit_moves and paid_prev)
            paid_today = Decimal(0)
            if u is not None and prev_day is not None and sod > threshold and not blocked:
                for r in day_rates[d]:
                    if r is None:
                        continue
                    amt = (sod * r).quantize(Q4, rounding=ROUND_HALF_UP)
                    if amt > 0:
                        out.append((u, d, sod, r, amt))
                        paid_today += amt
            bal += net[(u, d)]
            if compound:
                credited += paid_today
            paid_prev = paid_today > 0
            eod[(u, d)] = bal if u is not None else Decimal(0)
            prev_day = d
    return eod, out
