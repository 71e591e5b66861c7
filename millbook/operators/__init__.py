"""Relational operators designed to handle data skew."""
