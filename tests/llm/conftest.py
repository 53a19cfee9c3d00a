import pytest


@pytest.fixture(scope="session")
def corpus(bank) -> str:
    """Return the directory of the supplied corpus tables, which also holds the ledger tables."""
    return bank
