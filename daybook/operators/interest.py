"""Daily interest: eligibility, pricing at the day's rate, payouts and rule variants.

Rules (``InterestPolicy``): a wallet earns on day D when its start-of-day balance
is strictly above the threshold and it did not move on D-1; the whole balance
earns, at each rate row of day D, rounded half up to 4 places, kept if above 0.

Interest is computed on the span route of :mod:`daybook.operators.balances`: spans
that can never be eligible are dropped before expanding to days, and the rate
feed (a calendar-sized table) is joined by day, which Catalyst broadcasts when its
measured size is under the broadcast threshold and sort-merges otherwise.
"""

from __future__ import annotations

import sys
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import end_of_day, interest_amount, money, signed_amount
from daybook.operators.balances import (
    zero,
    balance_spans,
    daily_movements,
    expand_spans,
    processing_bounds,
    wallet_history,
)
from daybook.operators.timeseries import date_bounds
from daybook.policy import DEFAULT_POLICY, MOVEMENT_ANY, InterestPolicy

INTEREST_COLUMNS = ["user_id", "interest_date", "eligible_principal", "rate", "interest_earned"]
PAYOUT_COLUMNS = ["user_id", "timestamp", "transaction_type", "amount"]


def _threshold(policy: InterestPolicy):
    return F.lit(Decimal(str(policy.threshold))).cast("decimal(20,4)")


def _spans_and_bounds(ledger, rates, bounds, policy):
    daily = daily_movements(ledger, policy)
    if bounds is None:
        bounds = processing_bounds(ledger, rates)
    return balance_spans(daily), bounds


def eligibility(ledger: DataFrame, rates: DataFrame, bounds: DataFrame | None = None,
                policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every user-day with its start-of-day balance, movement flag and eligible principal."""
    spans, bounds = _spans_and_bounds(ledger, rates, bounds, policy)
    p = expand_spans(spans, bounds)
    known = F.col("user_id").isNotNull()
    sod = F.when(known, F.col("sod")).otherwise(zero())
    moved = known & F.col("moved_prev_day")
    principal = F.when((sod > _threshold(policy)) & ~moved, sod).otherwise(zero())
    return p.select(
        "user_id", F.col("date").alias("interest_date"),
        money(principal).alias("eligible_principal"),
        money(sod).alias("balance_sod"),
        moved.alias("had_transactions_on_prev_day"),
    )


def eligible_days(ledger: DataFrame, rates: DataFrame, bounds: DataFrame | None = None,
                  policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Only the user-days with eligible principal above 0: (user_id, interest_date, eligible_principal)."""
    return eligible_in_spans(*_spans_and_bounds(ledger, rates, bounds, policy), policy)


def eligible_periods(spans: DataFrame, bounds: DataFrame, policy: InterestPolicy = DEFAULT_POLICY,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Periods within ``bounds`` in which a wallet is eligible on every day with one principal: first, last, eligible_principal.

    A balance span has at most two: its active day, and the days after it. ``carry`` names span columns to keep.
    """
    d, thr = F.col("active_day"), _threshold(policy)

    def period(earns, first, last, balance: str):
        return F.when(earns & (F.col(balance) > thr) & (F.col(balance) > 0), F.struct(
            F.greatest(first, "first_day").alias("first"), F.least(last, "last_day").alias("last"),
            money(balance).alias("eligible_principal")))

    moved_before = F.coalesce((F.col("prev_day") == F.date_sub(d, 1)) & F.col("prev_moved"), F.lit(False))
    after = F.date_add(d, F.when(F.col("moved"), 2).otherwise(1))
    periods = F.array(period(~moved_before, d, d, "opening"),
                      period(F.lit(True), after, F.coalesce(F.date_sub("next_day", 1), "last_day"), "closing"))
    known = spans.where(F.col("user_id").isNotNull() & ((F.col("closing") > thr) | (F.col("opening") > thr)))
    return known.crossJoin(F.broadcast(bounds.select("first_day", "last_day"))).select(
        "user_id", *carry, F.inline(periods)).where("first <= last")


def days_of_periods(periods: DataFrame) -> DataFrame:
    """One row per day of each period of :func:`eligible_periods`."""
    return periods.select("user_id", F.explode(F.sequence("first", "last")).alias("interest_date"), "eligible_principal")


def eligible_in_spans(spans: DataFrame, bounds: DataFrame, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """The eligible user-days of balance spans that fall within ``bounds``; see :func:`eligible_days`."""
    return days_of_periods(eligible_periods(spans, bounds, policy))


def price_interest(eligible: DataFrame, rates: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Attach every rate row of the day and keep rounded interest above 0; ``keep`` names further columns to carry."""
    r = rates.where(F.col("date").isNotNull()).select(F.col("date").alias("interest_date"), "rate", *[c for c in keep if c in rates.columns])
    priced = eligible.join(r, on="interest_date", how="inner")
    return priced.select(
        "user_id", "interest_date", "eligible_principal", "rate",
        interest_amount("eligible_principal", "rate").alias("interest_earned"), *keep,
    ).where(F.col("interest_earned") > 0)


def daily_interest(ledger: DataFrame, rates: DataFrame, bounds: DataFrame | None = None,
                   policy: InterestPolicy = DEFAULT_POLICY, keep: tuple[str, ...] = ()) -> DataFrame:
    """Daily interest of each eligible user-day at each of that day's rate rows; see ``price_interest``.

    Only days with a rate pay, so without ``bounds`` the days from the first to the last rate are enough.
    """
    if bounds is None:
        bounds = date_bounds(rates.select("date"))
    return price_interest(eligible_days(ledger, rates, bounds, policy), rates, keep)


def interest_payouts(interest: DataFrame, policy: InterestPolicy = DEFAULT_POLICY,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Each interest row as a ledger deposit stamped at the end of its day; ``keep`` carries extra columns."""
    return interest.select(
        "user_id",
        end_of_day("interest_date", policy.payout_time).alias("timestamp"),
        F.lit(policy.payout_type).alias("transaction_type"),
        money("interest_earned").alias("amount"),
        *keep,
    )


def eligible_without_rate(ledger: DataFrame, rates: DataFrame, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Eligible user-days whose day has no rate row with a non-NULL rate."""
    usable = rates.where(F.col("date").isNotNull() & F.col("rate").isNotNull()).select(
        F.col("date").alias("interest_date")
    ).distinct()
    return eligible_days(ledger, rates, None, policy).join(usable, "interest_date", "left_anti").select(
        "user_id", "interest_date", "eligible_principal"
    )


# --------------------------------------------------------------------------- minimum balance

def _held_through_previous_day(daily: DataFrame, bounds: DataFrame, rates: DataFrame, policy: InterestPolicy,
                               held_of, extra: tuple[str, ...]) -> DataFrame:
    """Interest on the money held through the whole previous day; no movement rule.

    ``daily`` has one row per (user, active day) with ``net``, ``moved`` and the
    ``extra`` columns; ``held_of(opening)`` gives, for an active day, the money held
    through all of it. On day t the principal is: the held money of t-1 when t-1 is
    active, else the balance carried since the last active day (nothing moved).
    """
    spans = balance_spans(daily.where(F.col("user_id").isNotNull()), carry=extra)
    held = held_of(F.col("opening"))
    w = Window.partitionBy("user_id").orderBy("active_day")
    spans = spans.select("*", held.alias("held"), F.lag(held).over(w).alias("prev_held"))
    p = expand_spans(spans, bounds, carry=("prev_day", "closing", "opening", "held", "prev_held"))
    t, d = F.col("date"), F.col("active_day")
    principal = (
        F.when(t == F.date_add(d, 1), F.col("held"))
        .when(t > d, F.col("closing"))
        .when((t == d) & (F.col("prev_day") == F.date_sub(d, 1)), F.col("prev_held"))
        .when(t == d, F.col("opening"))
        .otherwise(zero())
    )
    eligible = p.select("user_id", F.col("date").alias("interest_date"), money(principal).alias("eligible_principal"))
    eligible = eligible.where(F.col("eligible_principal") > _threshold(policy))
    return price_interest(eligible, rates)


def min_balance_interest(ledger: DataFrame, rates: DataFrame, bounds: DataFrame | None = None,
                         policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Interest on the lowest balance held through the whole previous day; no movement rule.

    The money held through day d is the lower of its opening balance and every
    running balance of that day's rows. The history gives both in one pass.
    """
    if bounds is None:
        bounds = processing_bounds(ledger, rates)
    history = wallet_history(ledger.where(F.col("user_id").isNotNull()), policy, keep=("transaction_type", "amount"))
    day_low = F.min(F.coalesce(F.col("balance_after_transaction"), zero())).alias("day_low")
    return _held_through_previous_day(daily_movements(history, policy, day_low), bounds, rates, policy,
                                      lambda opening: F.least(opening, F.col("day_low")), ("day_low",))


def parcel_interest(ledger: DataFrame, rates: DataFrame, bounds: DataFrame | None = None,
                    policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Interest only on money parcels held unmoved for a whole day; deposits never disqualify older money.

    Money leaves a wallet first in, first out. The parcels that earn on day D are
    those already in the wallet when D-1 began and not taken out during D-1: the
    opening balance of D-1 less that day's outflows, never below 0. Money that
    arrived on D-1 has not been held a whole day and does not earn yet. The
    principal must exceed the threshold, as in the daily rule; there is no other
    movement rule. Outflows are the rows whose signed amount is negative.
    """
    change = signed_amount("transaction_type", "amount", policy.debit_type)
    daily = ledger.groupBy("user_id", F.col("transaction_date").alias("date")).agg(
        F.sum(change).alias("net"),
        F.max(F.lit(True)).alias("moved"),
        F.coalesce(F.sum(F.when(change < 0, -change)), zero()).alias("outflow"),
    )
    if bounds is None:
        bounds = processing_bounds(ledger, rates)
    return _held_through_previous_day(daily, bounds, rates, policy,
                                      lambda opening: F.greatest(opening - F.col("outflow"), zero()), ("outflow",))


# --------------------------------------------------------------------------- path-dependent runs

_SCALE_MONEY = 10 ** 4
_SCALE_RATE = 10 ** 8  # money x rate has 12 places; interest keeps 4, so this is the scale of the product too
#: Wallets times days that are computed together.
_CELLS = 1_000_000


def _rounded_interest(principal: np.ndarray, rate: int) -> np.ndarray:
    """round-half-up(principal x rate) in 1/10^4 units, from scaled integers; 0 where it would be negative.

    The principal is multiplied in two parts, so that no product passes 64 bits unless the interest does.
    """
    high, low = np.divmod(np.abs(principal), _SCALE_RATE)
    if int(high.max(initial=0)) * abs(rate) >= 1 << 62:
        raise OverflowError("interest of one day is too large")
    amount = high * abs(rate) + (low * abs(rate) + _SCALE_RATE // 2) // _SCALE_RATE
    return np.where((principal < 0) == (rate < 0), amount, 0)


def _decimals(units: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Scaled integers as decimals: 128 bits each, of which the upper half repeats the sign."""
    return pa.Array.from_buffers(kind, len(units), [None, pa.py_buffer(np.column_stack([units, units >> 63]).tobytes())])


def _credited_run(threshold: Decimal, credit_is_movement: bool):
    """The day loop over many wallets at once, on scaled integers (money in 1/10^4, rates in 1/10^8)."""
    thr = int(Decimal(threshold) * _SCALE_MONEY)

    def paid(periods: pa.ListArray, days: np.ndarray, rates: list[np.ndarray]):
        """Day, wallet, principal, rate and interest of all that ``periods`` of some wallets earn."""
        n, of = len(periods), periods.flatten()
        first, last, units = (of.field(name).to_numpy() for name in ("first", "last", "units"))
        begin, end = np.searchsorted(days, first), np.searchsorted(days, last, "right")
        length = end - begin
        day = np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)
        wallet = np.repeat(np.repeat(np.arange(n), periods.value_lengths().to_numpy()), length)
        own, open_ = np.zeros((len(days), n), np.int64), np.zeros((len(days), n), bool)
        own[day, wallet], open_[day, wallet] = np.repeat(units, length), True
        credited, today = np.zeros(n, np.int64), np.zeros(n, np.int64)
        for i in range(len(days)):
            principal = own[i] + credited
            earns = open_[i] & (principal > thr)
            if credit_is_movement and i and days[i] - days[i - 1] == 1:
                earns &= today == 0
            today = np.zeros(n, np.int64)
            for rate in rates[i].tolist():
                amount = np.where(earns, _rounded_interest(principal, rate), 0)
                today += amount
                who = np.flatnonzero(amount)
                yield np.full(len(who), days[i]), who, principal[who], np.full(len(who), rate), amount[who]
            credited += today

    def run(batches):
        days = rates = None
        for batch in batches:
            if days is None:  # the first row of a partition brings the rates
                feed = batch.column("feed")[0].values
                day, units = (feed.field(name).to_numpy() for name in ("day", "units")) if feed is not None else ([], [])
                order = np.argsort(day, kind="stable")
                days, starts = np.unique(np.asarray(day, np.int32)[order], return_index=True)
                rates = np.split(np.asarray(units, np.int64)[order], starts[1:])
            if not len(days):
                continue
            step = max(1, _CELLS // len(days))
            for at in range(0, batch.num_rows, step):
                some = batch.slice(at, step)
                day, who, principal, rate, amount = map(np.concatenate, zip(*paid(some.column("periods"), days, rates)))
                yield pa.RecordBatch.from_arrays(
                    [some.column("user_id").take(pa.array(who)), pa.array(day, pa.int32()).cast(pa.date32()),
                     _decimals(principal, pa.decimal128(18, 4)), _decimals(rate, pa.decimal128(10, 8)),
                     _decimals(amount, pa.decimal128(18, 4))], names=INTEREST_COLUMNS)

    return run


def credited_interest(ledger: DataFrame, rates: DataFrame, bounds: DataFrame | None = None,
                      policy: InterestPolicy = DEFAULT_POLICY, credit_is_movement: bool = False) -> DataFrame:
    """Interest where each day's interest is credited at day end and earns from then on.

    With ``credit_is_movement`` a credit also counts as movement on its day, which is
    what posting every payout back to the ledger before the next daily run does.

    Each day depends on the day before, but no wallet on another. So each wallet becomes one row
    with the periods in which it may earn, at most two for each active day, and the days
    are gone through once for many wallets together. Wallets that are never above the threshold on
    their own balances can never earn (credits only start from an eligible day) and are skipped.
    """
    spans, bounds = _spans_and_bounds(ledger, rates, bounds, policy)
    d = F.col("active_day")

    def period(first, last, balance):
        return F.struct(F.unix_date(F.greatest(first, "first_day")).alias("first"), F.unix_date(F.least(last, "last_day")).alias("last"),
                        (F.col(balance) * _SCALE_MONEY).cast("bigint").alias("units"))

    moved_before = F.coalesce((F.col("prev_day") == F.date_sub(d, 1)) & F.col("prev_moved"), F.lit(False))
    on_the_day = F.when(~moved_before, period(d, d, "opening"))
    after = period(F.date_add(d, F.when(F.col("moved"), 2).otherwise(1)), F.coalesce(F.date_sub("next_day", 1), "last_day"), "closing")
    in_range = F.filter(F.array_compact(F.array(on_the_day, after)), lambda p: p["first"] <= p["last"])
    wallets = spans.where(F.col("user_id").isNotNull()).crossJoin(F.broadcast(bounds.select("first_day", "last_day"))).groupBy(
        "user_id").agg(F.flatten(F.collect_list(in_range)).alias("periods"), F.max(F.greatest("opening", "closing")).alias("most"))
    # The rate feed is calendar-sized. It goes along with the first row of each partition only.
    feed = rates.where("date IS NOT NULL AND rate IS NOT NULL").agg(F.collect_list(F.struct(
        F.unix_date("date").alias("day"), (F.col("rate") * _SCALE_RATE).cast("bigint").alias("units"))).alias("feed"))
    row_in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    given = wallets.where(F.col("most") > _threshold(policy)).crossJoin(F.broadcast(feed)).select(
        "user_id", "periods", F.when(row_in_partition == 0, F.col("feed")).alias("feed"))
    # Ship the step by value so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return given.mapInArrow(_credited_run(policy.threshold, credit_is_movement), (
        "user_id string, interest_date date, eligible_principal decimal(18,4), rate decimal(10,8), interest_earned decimal(18,4)"))


def compounded_daily_interest(ledger, rates, bounds=None, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Daily compounding within one run; credited interest is not movement."""
    return credited_interest(ledger, rates, bounds, policy, credit_is_movement=False)


def payout_feedback_runs(ledger, rates, bounds=None, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """All payouts of running the job once per day, posting each day's payouts first.

    Payouts raise later balances and count as movement on their own day, so the
    following day never earns; an idle wallet earns on alternate days.
    """
    if policy.movement != MOVEMENT_ANY:
        raise ValueError("payout feedback runs use the default movement rule")
    return interest_payouts(credited_interest(ledger, rates, bounds, policy, credit_is_movement=True), policy)
