"""ML models trained and evaluated on a time-based train/test split."""
