"""Wallet balances: per-transaction history, daily closings and the users x days panel.

Design (balance spans). A balance only changes on days a wallet is active, so the
work is done at that grain and expanded to calendar days last:

1. ``daily_movements``: one row per (user, day) with the net change, counts and
   movement flags. It is a plain aggregation, so Spark combines map-side first and
   a hot wallet shrinks to at most one row per day before anything is shuffled.
2. ``balance_spans``: one window per user over those day rows gives the running
   balance and the previous and next active day. Each row is a span of days over
   which the balance does not change. A user has at most one row per calendar day,
   so no window group is bigger than the calendar, however hot the wallet.
3. ``expand_spans``: spans are clipped to a one-row bounds frame (broadcast; it is a
   global aggregate, so it has exactly one row) and expanded with
   ``explode(sequence())``, a narrow step. The users x days panel is never shuffled.

The per-transaction history is a prefix sum over pieces of wallets. A few rows of the
ledger, chosen by hash, are the places where wallets are cut: a wallet with few rows is
hardly ever cut, one with a third of all rows thousands of times. Each piece is summed
by itself, and the totals of the pieces before it are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import is_debit, money, signed_amount
from daybook.operators.timeseries import date_bounds
from daybook.policy import (
    DEFAULT_POLICY,
    MOVEMENT_ANY,
    MOVEMENT_EXCEPT_PAYOUTS,
    MOVEMENT_WITHDRAWALS,
    InterestPolicy,
)

#: Rows between two cuts of a wallet, on average.
ROWS_IN_A_PIECE = 1_000_000
#: Upper bound for the number of cuts, so that they can be broadcast. Larger ledgers get longer pieces.
MOST_CUTS = 100_000


def zero():
    """A decimal(18,4) zero, the default of every balance."""
    return F.lit(0).cast("decimal(18,4)")


def _signed(policy: InterestPolicy):
    return signed_amount("transaction_type", "amount", policy.debit_type)


# --------------------------------------------------------------------------- history

def wallet_cuts(rows: DataFrame, order: list[str], piece_rows: int) -> DataFrame:
    """Places at which wallets are cut: ``_cut_user`` with the sorted ``order`` values ``_cuts``.

    One row in ``piece_rows`` is a cut, chosen by a hash of its first ``order`` values, so every
    computation of the same ledger finds the same ones. Of more than ``MOST_CUTS``, those with the
    smallest hashes are taken, which again lie evenly over all rows.
    """
    hashed = rows.select("user_id", F.struct(*order).alias("_at"), F.xxhash64("user_id", *order[:2]).alias("_hash"))
    return (hashed.where(F.pmod("_hash", F.lit(piece_rows)) == 0).distinct()
            .orderBy("_hash", "user_id", "_at").limit(MOST_CUTS)
            .groupBy(F.col("user_id").alias("_cut_user")).agg(F.array_sort(F.collect_list("_at")).alias("_cuts")))


def _cuts_before(cuts: Column, at: Column) -> Column:
    """How many of the sorted ``cuts`` are at most ``at``, by binary search."""
    def step(found: Column, width: Column) -> Column:
        further = found + width
        return F.when((further <= F.size(cuts)) & (F.get(cuts, further - 1) <= at), further).otherwise(found)

    widths = F.array(*[F.lit(1 << bit) for bit in reversed(range(MOST_CUTS.bit_length()))])
    return F.aggregate(widths, F.lit(0), step)


def running_sums(rows: DataFrame, order: list[str], values: list[str],
                 piece_rows: int | None = ROWS_IN_A_PIECE) -> DataFrame:
    """Running sums of ``values`` per user_id in ``order``, whatever the number of rows of a wallet.

    Wallets are cut into pieces of about ``piece_rows`` rows (see :func:`wallet_cuts`; None cuts
    none). A wallet without cuts is one window. Where no wallet has any, Spark drops the part of the
    plan for pieces as it runs, and the rows stay partitioned by wallet for what follows.
    Adds ``run_<value>`` columns; NULL values add nothing (a running sum is NULL while every
    value so far is NULL). The NULL user is one group of its own.
    """
    def summed(some: DataFrame, *keys: str) -> DataFrame:
        upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return some.select("*", *[F.sum(v).over(upto).alias("run_" + v) for v in values])

    if piece_rows is None:
        return summed(rows, "user_id")
    cuts = F.broadcast(wallet_cuts(rows, order, piece_rows))
    same = F.col("user_id").eqNullSafe(F.col("_cut_user"))
    whole = summed(rows.join(cuts, same, "left_anti"), "user_id")
    pieces = rows.join(cuts, same).select(*rows.columns, _cuts_before(F.col("_cuts"), F.struct(*order)).alias("_piece"))
    totals = pieces.groupBy("user_id", "_piece").agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy("user_id").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    openings = F.broadcast(totals.select(  # at most two rows for each cut
        F.col("user_id").alias("_open_user"), F.col("_piece").alias("_open_piece"),
        *[F.sum(v).over(earlier).alias("_open_" + v) for v in values]))
    joined = summed(pieces, "user_id", "_piece").join(
        openings, F.col("user_id").eqNullSafe(F.col("_open_user")) & (F.col("_piece") == F.col("_open_piece")))
    return whole.unionByName(joined.select(*rows.columns, *[
        F.when(F.col("_open_" + v).isNull(), F.col("run_" + v))
        .otherwise(F.col("_open_" + v) + F.coalesce(F.col("run_" + v), F.lit(0))).alias("run_" + v) for v in values]))


def wallet_history(ledger: DataFrame, policy: InterestPolicy = DEFAULT_POLICY, keep: tuple[str, ...] = (),
                   piece_rows: int | None = ROWS_IN_A_PIECE) -> DataFrame:
    """Balance after each ledger row, per user, ordered by timestamp then txn_id.

    Ties in (timestamp, txn_id) are broken by load time, type and signed amount.
    ``balance_after_transaction`` is NULL while every amount so far is NULL. The NULL
    user is one group of its own. Wallets are cut into pieces of about ``piece_rows`` rows,
    one task each; any setting gives the same result.
    ``keep`` names extra ledger columns to carry through (e.g. type and amount).
    """
    rows = ledger.select(
        "user_id", "txn_id", "timestamp", "transaction_date", *keep,
        _signed(policy).cast("decimal(38,4)").alias("change"),
        F.col("loaded_at").alias("_tie_loaded"), F.col("transaction_type").alias("_tie_type"),
    )
    # Rows equal in (user, timestamp, txn_id) should be identical copies; when a feed
    # breaks that, the earlier-loaded row goes first so every run gives one answer.
    order = ["timestamp", "txn_id", "_tie_loaded", "_tie_type", "change"]
    out = running_sums(rows, order, ["change"], piece_rows)
    return out.select(
        "txn_id", "user_id", "timestamp", "transaction_date", *keep,
        money(F.col("run_change")).alias("balance_after_transaction"),
    )


# --------------------------------------------------------------------------- daily grain

def movement_flag(policy: InterestPolicy = DEFAULT_POLICY):
    """Row-level flag: does this row count as movement under the policy's rule."""
    if policy.movement == MOVEMENT_ANY:
        return F.lit(True)
    if policy.movement == MOVEMENT_WITHDRAWALS:
        return is_debit("transaction_type", policy.debit_type)
    if policy.movement == MOVEMENT_EXCEPT_PAYOUTS:
        return ~F.col("transaction_type").eqNullSafe(F.lit(policy.payout_type))
    raise ValueError(policy.movement)


def daily_movements(ledger: DataFrame, policy: InterestPolicy = DEFAULT_POLICY, *more: Column) -> DataFrame:
    """One row per (user_id, day) with activity: net change, row counts, movement flag and ``more`` aggregates."""
    return ledger.groupBy("user_id", F.col("transaction_date").alias("date")).agg(
        F.sum(_signed(policy)).alias("net"),
        F.count("amount").alias("amounts"),
        F.count(F.lit(1)).alias("rows"),
        F.max(movement_flag(policy)).alias("moved"),
        *more,
    )


def daily_closing(ledger: DataFrame, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Closing balance of each user on each day with rows; every row of the day counts."""
    w = Window.partitionBy("user_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily_movements(ledger, policy).select(
        "user_id", "date", money(F.sum("net").over(w)).alias("closing_balance")
    )


def balance_spans(daily: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Active days as spans: balance through the day, before it, and neighbouring active days."""
    w = Window.partitionBy("user_id").orderBy("date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        "user_id",
        F.col("date").alias("active_day"),
        F.coalesce(F.sum("net").over(upto), zero()).alias("closing"),
        F.coalesce(F.sum("net").over(before), zero()).alias("opening"),
        F.sum("net").over(upto).alias("closing_or_null"),
        F.lag("date").over(w).alias("prev_day"),
        F.lead("date").over(w).alias("next_day"),
        F.col("moved"),
        F.lag("moved").over(w).alias("prev_moved"),
        *carry,
    )


def expand_spans(spans: DataFrame, bounds: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per user and day of [first_day, last_day] from the spans, with the day's values.

    Columns: user_id, date, active_day, eod (balance at day end), sod (balance at day
    start, carrying in everything before first_day), moved_prev_day (movement on the
    day before) and is_active (the day itself has rows). The NULL user gets rows too;
    callers decide what its values mean. ``carry`` names span columns to keep.
    """
    b = F.broadcast(bounds.select("first_day", "last_day"))
    s = spans.crossJoin(b)
    lo = F.when(F.col("prev_day").isNull(), F.col("first_day")).otherwise(
        F.greatest(F.col("active_day"), F.col("first_day"))
    )
    hi = F.least(F.coalesce(F.date_sub(F.col("next_day"), 1), F.col("last_day")), F.col("last_day"))
    s = s.where(lo <= hi).select("*", F.explode(F.sequence(lo, hi)).alias("date"))
    t, d = F.col("date"), F.col("active_day")
    moved_prev = (
        ((t == F.date_add(d, 1)) & F.col("moved"))
        | ((t == d) & (F.col("prev_day") == F.date_sub(d, 1)) & F.coalesce(F.col("prev_moved"), F.lit(False)))
    )
    return s.select(
        "user_id", "date", "active_day",
        F.when(t >= d, F.col("closing")).otherwise(zero()).alias("eod"),
        F.when(t > d, F.col("closing")).when(t == d, F.col("opening")).otherwise(zero()).alias("sod"),
        F.coalesce(moved_prev, F.lit(False)).alias("moved_prev_day"),
        (t == d).alias("is_active"),
        "closing_or_null",
        *carry,
    )


def processing_bounds(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """One-row (first_day, last_day) over ledger days and non-NULL rate dates, without a keyed shuffle."""
    return date_bounds(ledger.select("transaction_date"), rates.select("date"))


def _panel(ledger: DataFrame, rates: DataFrame | None, bounds: DataFrame | None,
           policy: InterestPolicy) -> DataFrame:
    daily = daily_movements(ledger, policy)
    if bounds is None:
        if rates is None:
            raise ValueError("give rates or explicit bounds")
        bounds = processing_bounds(ledger, rates)
    return expand_spans(balance_spans(daily), bounds)


def eod_balances(ledger: DataFrame, rates: DataFrame | None = None, bounds: DataFrame | None = None,
                 policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """End-of-day balance of every user on every day of the range.

    The range is the processing range of ledger and rates, or ``bounds`` (a one-row
    first_day/last_day frame) when given; balances before the first day carry in.
    The NULL user, if present, has 0 on every day.
    """
    p = _panel(ledger, rates, bounds, policy)
    return p.select(
        "user_id", "date",
        money(F.when(F.col("user_id").isNotNull(), F.col("eod")).otherwise(zero())).alias("eod_balance"),
    )


def negative_balance_days(ledger: DataFrame, rates: DataFrame, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """End-of-day balance rows below 0. Only spans with a balance below 0 are expanded to days."""
    spans = balance_spans(daily_movements(ledger.where(F.col("user_id").isNotNull()), policy)).where("closing < 0")
    days = expand_spans(spans, processing_bounds(ledger, rates))
    return days.select("user_id", "date", money("eod").alias("eod_balance")).where("eod_balance < 0")


def sparse_balances(ledger: DataFrame, rates: DataFrame | None = None, bounds: DataFrame | None = None,
                    policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """User-day panel with the closing balance on active days and NULL elsewhere."""
    p = _panel(ledger, rates, bounds, policy)
    bal = F.when(F.col("is_active") & F.col("user_id").isNotNull(), F.col("closing_or_null"))
    return p.select("user_id", "date", money(bal).alias("balance"))


def sod_balances(ledger: DataFrame, rates: DataFrame | None = None, bounds: DataFrame | None = None,
                 policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Start-of-day balance of every user on every day (the previous day's closing)."""
    p = _panel(ledger, rates, bounds, policy)
    return p.select(
        "user_id", F.col("date").alias("interest_date"),
        money(F.when(F.col("user_id").isNotNull(), F.col("sod")).otherwise(zero())).alias("balance_sod"),
    )


def previous_day_activity(ledger: DataFrame, rates: DataFrame | None = None, bounds: DataFrame | None = None,
                          policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Start-of-day balance and whether the user moved on the previous day, per user and day."""
    p = _panel(ledger, rates, bounds, policy)
    known = F.col("user_id").isNotNull()
    return p.select(
        "user_id", F.col("date").alias("interest_date"),
        money(F.when(known, F.col("sod")).otherwise(zero())).alias("balance_sod"),
        (known & F.col("moved_prev_day")).alias("had_transactions_on_prev_day"),
    )


def activity_days(ledger: DataFrame) -> DataFrame:
    """Each user's active days: any row of any type, NULL amounts included."""
    return (
        ledger.select("user_id", F.col("transaction_date").alias("activity_date"))
        .distinct()
        .select("user_id", "activity_date", F.lit(True).alias("had_transactions_on_activity_date"))
    )


# --------------------------------------------------------------------------- point in time

def balances_as_of(ledger: DataFrame, instant=None, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each non-NULL user's balance counting rows at or before ``instant`` (all rows if None).

    One aggregation keyed on user; users with no row before the instant still appear
    with balance 0, 0 transactions and a NULL last time.
    """
    known = ledger.where(F.col("user_id").isNotNull())
    if instant is None:
        cond = F.lit(True)
    else:
        cond = F.col("timestamp") <= F.lit(str(instant)).cast("timestamp_ntz")
    signed = _signed(policy)
    return known.groupBy("user_id").agg(
        money(F.coalesce(F.sum(F.when(cond, signed)), zero())).alias("balance"),
        F.count(F.when(cond, F.lit(1))).alias("transactions"),
        F.max(F.when(cond, F.col("timestamp"))).alias("last_timestamp"),
    )


def current_balances(ledger: DataFrame, policy: InterestPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each non-NULL user's balance after all rows, row count and latest time."""
    return balances_as_of(ledger, None, policy)
