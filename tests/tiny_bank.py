"""Synthetic bank dataset small enough to verify by hand. All names and emails are fictional."""

from datetime import date, datetime
from decimal import Decimal

from tallyhouse import schema
from tests.rows import movement

OPENED_DATE = date(2023, 1, 1)
RECEIVED_AT = datetime(2026, 10, 1)

LEDGER = [
    movement(1, 11, "100", "Deposit", "2024-01-05 09:00"),
    movement(2, 11, "10", "Withdrawal", "2024-01-05 09:00"),
    movement(3, 11, "10", "Transfer", "2024-01-05 10:00"),
    movement(4, 11, "10", "Fee", "2024-01-07 11:00"),
    movement(5, 12, "90", "Deposit", None, 2),
    movement(6, 12, "10", "Withdrawal", "2024-01-06 10:00", 2, 20240106),
    movement(7, 12, "10", "Withdrawal", "2024-01-06 11:00", 2, 20240106),
    movement(8, 12, "10", "Withdrawal", "2024-01-06 12:00", 2, 20240106),
    movement(9, 13, "0.02", "Withdrawal", "2024-01-06 09:00", 1, 20240106),
    movement(10, 13, "0.02", "Withdrawal", "2024-01-06 10:00", 1, 20240106),
    movement(11, 13, "0.02", "Withdrawal", "2024-01-06 11:00", 1, 20240106),
    movement(12, 13, "0.02", "Deposit", "2024-01-06 12:00", None, 20240106),
    movement(13, 14, "5", "Deposit", "2024-01-06 09:00", 2, 20240106),
    movement(14, 14, "5", "Deposit", "2024-01-06 10:00", 2, 20240106),
    movement(15, 14, "5", "Deposit", "2024-01-06 11:00", 2, 20240106),
    movement(16, None, "1", "Withdrawal", "2024-01-06 09:00", 2, None),
    movement(17, None, "1", "Withdrawal", "2024-01-06 10:00", 2, None),
    movement(18, None, "1", "Withdrawal", "2024-01-06 11:00", 2, None),
    movement(19, None, "1", "Withdrawal", "2024-01-06 12:00", 2, None),
]

FEED = [
    LEDGER[0],
    movement(20, 13, "0.03", "Withdrawal", "2024-02-01 09:00", 1, 20240201),
    movement(21, 14, "5", "Deposit", "2024-02-01 09:00", 2, 20240201),
    movement(21, 14, "5", "Deposit", "2024-02-01 09:00", 2, 20240201),
    movement(22, 12, "1", "Withdrawal", "2024-01-06 11:00", 2, 20240201),
    movement(23, 11, "400", "Deposit", None, 1, 20240201),
]


def make_staged_line(
    line_number: int, batch_id: int, txn_id: str | None, account_id: int, amount: str
) -> tuple:
    return (
        line_number,
        batch_id,
        txn_id,
        account_id,
        1,
        20261001,
        "Deposit",
        Decimal(amount),
        RECEIVED_AT,
        RECEIVED_AT,
    )


TABLES = {
    schema.BRANCHES: [(1, "BR-0001", "North", "Town"), (2, "BR-0002", "South", "Port")],
    schema.CUSTOMERS: [
        (1, "Owner A", "a@mail.example", "Low", None),
        (2, "Owner B", "ghost1@bank.example", "High", None),
    ],
    schema.ACCOUNTS: [
        (11, 1, "Checking", True, OPENED_DATE),
        (12, 2, "Savings", True, OPENED_DATE),
        (13, 1, "Credit", False, OPENED_DATE),
        (14, None, "Savings", True, OPENED_DATE),
    ],
    schema.TRANSACTIONS: LEDGER,
    schema.FEED: FEED,
    schema.STAGED_BRANCHES: [
        (1, "BR-0003", "East", "Hill"),
        (2, "BR-0001", "East", "Hill"),
    ],
    schema.STAGED_CUSTOMERS: [
        (1, "Owner C", "c@mail.example", None, RECEIVED_AT),
        (2, "Owner A2", "a@mail.example", "High", RECEIVED_AT),
        (3, None, "d@mail.example", "Low", RECEIVED_AT),
    ],
    schema.STAGED_ACCOUNTS: [
        (1, "c@mail.example", "Checking", None, OPENED_DATE),
        (2, "d@mail.example", "Checking", True, OPENED_DATE),
    ],
    schema.STAGED_TRANSACTIONS: [
        make_staged_line(1, 1, "new-1", 11, "1.005"),
        make_staged_line(1, 1, "new-1", 11, "1.005"),
        make_staged_line(2, 2, "new-2", 11, "2"),
        make_staged_line(3, 2, "new-3", 15, "3"),
        make_staged_line(4, 3, "t000001", 11, "4"),
        make_staged_line(5, 3, "new-5", 11, "9999999999999.995"),
    ],
}
