"""The receipt interface: deduplicates, validates, matches and forwards inbound purchase receipts."""
