"""Accounting: inventory transaction valuation, account derivation, ledger posting and period close."""
