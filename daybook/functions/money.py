"""Money expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.policy import MONEY_SCALE, MONEY_TYPE, RATE_SCALE, SUM_TYPE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_debit(transaction_type, debit_type: str = "withdrawal") -> Column:
    """True only for the exact debit type; case, spaces and NULL all credit."""
    return F.coalesce(_col(transaction_type) == F.lit(debit_type), F.lit(False))


def signed_amount(transaction_type, amount, debit_type: str = "withdrawal") -> Column:
    """The amount as it changes the balance: negated for the debit type, else as given."""
    amt = _col(amount)
    return F.when(is_debit(transaction_type, debit_type), -amt).otherwise(amt)


def money(c) -> Column:
    """Cast to decimal(18,4), the output type of every amount and balance."""
    return _col(c).cast(MONEY_TYPE)


def money_sum(c) -> Column:
    """Cast to decimal(28,4), the output type of totals over many rows."""
    return _col(c).cast(SUM_TYPE)


def interest_amount(principal, rate) -> Column:
    """principal x rate, exact, rounded half up to 4 places.

    decimal(18,4) x decimal(10,8) is an exact decimal(29,12); rounding it once keeps
    the result free of double rounding.
    """
    return money(F.round(money(principal) * _col(rate), MONEY_SCALE))


def units(amount, scale: int = MONEY_SCALE) -> Column:
    """An amount as a whole number of 1/10^scale, for arithmetic on very many rows."""
    return (_col(amount) * 10 ** scale).cast("bigint")


def interest_units(principal: str, rate: str) -> Column:
    """Columns in 1/10^4 and 1/10^8: the :func:`interest_amount` in 1/10^4 where that is above 0, else 0 or less.

    The principal is multiplied in two parts, so that no product passes 64 bits unless the interest does.
    """
    one = 10 ** RATE_SCALE
    return F.expr(f"({principal} div {one}) * {rate} + (({principal} % {one}) * {rate} + {one // 2}) div {one}")


def end_of_day(day, time_of_day: str = "23:59:59") -> Column:
    """Day -> timestamp_ntz at the given wall-clock time of that day."""
    hours, minutes, seconds = map(int, time_of_day.split(":"))
    return _col(day).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(minutes), F.lit(seconds))
