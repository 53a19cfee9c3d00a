"""Tallyhouse: Spark jobs for a bank-ledger data warehouse and its analytics."""

__version__ = "0.1.0"
