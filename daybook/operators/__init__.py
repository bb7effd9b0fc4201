"""Lazy DataFrame -> DataFrame operators: balances, interest, payouts, quality and analytics."""
