"""Cleaning rules and row count reconciliation for orders and customers."""
