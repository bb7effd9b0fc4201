"""daybook: wallet ledgers and daily interest as lazy Spark DataFrame jobs.

From a ledger of wallet movements and a feed of daily rates it builds running
balances, end-of-day balance panels, interest eligibility, daily interest in exact
decimal arithmetic and payout rows ready to post back to the ledger, plus the
quality reports, reconciliations and streaming jobs around them.
"""

from daybook.policy import DEFAULT_POLICY, InterestPolicy

__all__ = ["DEFAULT_POLICY", "InterestPolicy"]
