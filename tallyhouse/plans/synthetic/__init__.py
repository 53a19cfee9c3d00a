"""Deterministic synthetic ledgers of any size, with injected fraud for testing alerts."""
