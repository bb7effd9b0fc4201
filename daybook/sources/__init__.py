"""Inputs and outputs: ledger, rate and payout readers, CSV, and versioned result tables."""
