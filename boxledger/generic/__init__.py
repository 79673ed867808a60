"""Ledger rules applied to generic, non-vehicle tables."""
