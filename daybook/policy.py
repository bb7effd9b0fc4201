"""The interest rule set.

Every rule the jobs apply is a field of :class:`InterestPolicy`, so a caller can
change the threshold or the payout tag without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

# Money is exact: amounts, balances and interest are decimal(18,4); rates are decimal(10,8).
MONEY_PRECISION = 18
MONEY_SCALE = 4
RATE_PRECISION = 10
RATE_SCALE = 8
# Sums of money are carried at decimal(28,4) before being cast back for output.
SUM_PRECISION = 28

MONEY_TYPE = f"decimal({MONEY_PRECISION},{MONEY_SCALE})"
RATE_TYPE = f"decimal({RATE_PRECISION},{RATE_SCALE})"
SUM_TYPE = f"decimal({SUM_PRECISION},{MONEY_SCALE})"

# Which rows count as movement on the previous day.
MOVEMENT_ANY = "any"  # every ledger row, whatever its type or amount
MOVEMENT_WITHDRAWALS = "withdrawals"  # only rows whose type is exactly the debit type
MOVEMENT_EXCEPT_PAYOUTS = "except_payouts"  # every row except posted-back interest


@dataclass(frozen=True)
class InterestPolicy:
    """Rules of the daily interest job.

    threshold: a start-of-day balance must be strictly above this to earn.
    debit_type: the one exact transaction type that takes money out of a wallet.
    payout_type: transaction type given to interest posted back to the ledger.
    payout_time: wall-clock time of day at which a payout is stamped.
    movement: which rows on the previous day disqualify a wallet (see MOVEMENT_*).
    """

    threshold: Decimal = Decimal("100")
    debit_type: str = "withdrawal"
    payout_type: str = "interest_deposit"
    payout_time: str = "23:59:59"
    movement: str = MOVEMENT_ANY

    def with_threshold(self, threshold) -> "InterestPolicy":
        return replace(self, threshold=Decimal(str(threshold)))

    def with_movement(self, movement: str) -> "InterestPolicy":
        if movement not in (MOVEMENT_ANY, MOVEMENT_WITHDRAWALS, MOVEMENT_EXCEPT_PAYOUTS):
            raise ValueError(f"unknown movement rule {movement!r}")
        return replace(self, movement=movement)


DEFAULT_POLICY = InterestPolicy()
