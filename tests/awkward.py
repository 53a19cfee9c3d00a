"""Small synthetic input tables that cover the edge cases the schemas allow.

The data is skewed: one account, timestamp, customer, email and staged id each cover about a third
of their table. It includes tied arrival numbers, orphaned foreign keys, amounts at the limits of
their type, timestamps on each rule's boundaries and inside a daylight-saving gap, and deliberately
malformed text. All names and emails are fictitious.
"""

import itertools
import random
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyhouse import schema

HOT_ACCOUNT = 2**40
HOT_CUSTOMER = 7
# This time falls in New York's daylight-saving gap.
HOT_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 123456)
MAX_AMOUNT = Decimal("9999999999999.99")
TICK = timedelta(microseconds=1)

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash\\n\\",
    "\\N",
    "tab\there",
    "nul\0byte",
    "#hash",
    "Žofie \U00010437",
    "\N{ZERO WIDTH NO-BREAK SPACE}marked",
]
TYPES = (
    ["Deposit"] * 8
    + ["Withdrawal"] * 5
    + ["Transfer"] * 4
    + ["Fee", "deposit", "Deposit ", ""]
)
TIERS = ["Low", "Low", "Medium", "High", "low", "", None]
INVALID_DATE_IDS = [
    None,
    20230101,
    20270101,
    20250229,
    20251301,
    20250100,
    20250431,
    0,
    -101,
    2**31 - 1,
]


class EdgeCaseTables:
    """Generate each input table as a list of tuples in ``rows``, deterministically per seed."""

    def __init__(self, seed: int = 1):
        self.random = random.Random(seed)
        self.branch_ids = [3, 4, 9, 27, 2**35]
        self.account_ids = [HOT_ACCOUNT, -5, *range(100, 220, 3)]
        self.emails = [f"user{i}@mail.example" for i in range(24)]
        self.emails += [" USER1@mail.example ", "user2@mail.example"]
        self.emails += ["Ü@mail.example", "ü@mail.example"]
        transactions = self._ledger()
        self.rows = {
            schema.BRANCHES: self._branches(),
            schema.CUSTOMERS: self._customers(),
            schema.ACCOUNTS: self._accounts(),
            schema.TRANSACTIONS: transactions,
            schema.FEED: self._feed(transactions),
            schema.STAGED_BRANCHES: self._staged_branches(),
            schema.STAGED_CUSTOMERS: self._staged_customers(),
            schema.STAGED_ACCOUNTS: self._staged_accounts(),
            schema.STAGED_TRANSACTIONS: self._staged_transactions(transactions),
            schema.POSTING_LINES: self._posting_lines(),
            schema.REVIEWS: self._reviews(),
        }
        for rows in self.rows.values():
            self.random.shuffle(rows)

    def _pick(self, *choices: object) -> object:
        return self.random.choice(choices)

    def _mostly(self, default: object, *edge_cases: object) -> object:
        return default if self.random.random() < 0.88 else self._pick(*edge_cases)

    def _moment(self) -> datetime:
        return datetime(2024, 1, 1) + timedelta(
            minutes=10 * self.random.randrange(140_000)
        )

    def _branches(self) -> list[tuple]:
        codes = ["BR-0001", "BR-0001", "BR-0002", "BR-0003", "BR-0004", "BR-0005"]
        regions = ["North", "North", "north", "Søuth, far", "", "Idle"]
        branch_ids = [*self.branch_ids, 77]
        return [
            (*branch, self._pick(*EDGE_CASE_STRINGS))
            for branch in zip(branch_ids, codes, regions)
        ]

    def _customers(self) -> list[tuple]:
        names = EDGE_CASE_STRINGS + [f"Person {i}" for i in range(len(self.emails))]
        customer_ids = itertools.count(HOT_CUSTOMER, 2)
        return [
            (*customer, self._pick(*TIERS), self._pick(HOT_TIMESTAMP, None))
            for customer in zip(customer_ids, names, self.emails)
        ]

    def _accounts(self) -> list[tuple]:
        def pick_customer_id() -> int | None:
            random_id = HOT_CUSTOMER + 2 * self.random.randrange(20)
            return self._mostly(
                self._pick(HOT_CUSTOMER, random_id, random_id), None, 9_999
            )

        return [
            (
                account_id,
                HOT_CUSTOMER if account_id == HOT_ACCOUNT else pick_customer_id(),
                self._pick(*schema.ACCOUNT_TYPES, "checking"),
                self._pick(True, True, False, None),
                self._pick(date(1970, 1, 1), self._moment().date()),
            )
            for account_id in [*self.account_ids, *range(300, 312), 999]
        ]

    def _movement(
        self, account_id: int | None, txn_type: str, amount: object, ts: datetime | None
    ) -> tuple:
        booked_at = (ts or self._moment()) + timedelta(days=self._mostly(0, -40, -1, 1))
        return (
            str(uuid.UUID(int=self.random.getrandbits(128))),
            account_id,
            self._mostly(self._pick(*self.branch_ids), None, 555),
            self._mostly(int(f"{booked_at:%Y%m%d}"), *INVALID_DATE_IDS),
            txn_type,
            Decimal(amount),
            ts,
            self._pick(500, self.random.randrange(1_000), self.random.randrange(1_000)),
        )

    def _random_movement(self) -> tuple:
        account_id = self._mostly(self._pick(*self.account_ids), None, 2**41)
        amount = self._pick(
            Decimal(int(2 ** self.random.uniform(0, 22))) / 100, "20.00", "7.50"
        )
        nearby_ts = HOT_TIMESTAMP + timedelta(
            seconds=30 * self.random.randrange(-300, 300)
        )
        return self._movement(
            self._pick(HOT_ACCOUNT, account_id, account_id),
            self._pick(*TYPES),
            self._mostly(amount, "0.00", "-20.00", "-0.01", "25000.00"),
            self._mostly(self._pick(HOT_TIMESTAMP, nearby_ts, self._moment()), None),
        )

    def _patterns(self) -> list[tuple]:
        """Generate transactions that put accounts at or near a rule's threshold."""
        start = datetime(2024, 3, 10, 1, 0)
        minute = timedelta(minutes=1)
        hour = timedelta(hours=1)
        day = timedelta(days=1)
        half_year = timedelta(days=180)
        amounts_by_account = {
            300: ["0.02"] * 4,
            301: ["0.02"] * 3,
            302: ["5.00"] * 7 + ["-5.00"],
            303: ["90.00", "10.00", "10.00", "10.00"],
            304: ["-1.00", "-2.00", "-9.00", "0.00"],
            305: [MAX_AMOUNT] * 5 + [MAX_AMOUNT - Decimal("0.01")],
            306: [Decimal(int(1.9**power)) for power in range(40)],
        }
        offsets_by_account = {
            307: [n * hour for n in (0, 1, 2, 3, 3, 5, 7, 9, 10, 13, 15, 17, 19)],
            308: [
                0 * minute,
                minute,
                10 * minute,
                *(n * minute + TICK for n in (2, 11, 41)),
            ],
            309: [
                0 * day,
                half_year,
                half_year,
                half_year + day,
                2 * half_year + day - TICK,
            ],
        }
        specs = [
            (account_id, self._pick(*TYPES), amount, self._moment())
            for account_id, amounts in amounts_by_account.items()
            for amount in amounts
        ]
        specs += [
            (account_id, "Withdrawal", "3.00", start + offset)
            for account_id, offsets in offsets_by_account.items()
            for offset in offsets
        ]
        specs += [
            (310, "Deposit", "8.00", start),
            (310, "Deposit", "8.00", start + minute),
        ]
        delays = (-TICK, 0 * hour, hour, hour + TICK)
        specs += [(310, "Transfer", "8.00", start + delay) for delay in delays]
        # Transfer chain from a salami-slicing account, with tied and out-of-order times and a cycle.
        chain = [300, *range(400, 430), 410]
        for hop, (payer, payee) in enumerate(zip(chain, chain[1:])):
            ts, amount = (
                start + (hop // 3 - 4 * (hop == 25)) * hour,
                Decimal("0.02") + hop,
            )
            specs += [(payer, "Transfer", amount, ts), (payee, "Deposit", amount, ts)]
        for _ in range(40):
            ts = self._moment()
            parties = [self._pick(405, *range(500, 540)), self._pick(540, 541)]
            payer, payee = self.random.sample(parties, 2)
            specs += [(payer, "Transfer", "77.00", ts), (payee, "Deposit", "77.00", ts)]
        return [self._movement(*spec) for spec in specs]

    def _ledger(self) -> list[tuple]:
        return self._patterns() + [self._random_movement() for _ in range(1_900)]

    def _feed(self, transactions: list[tuple]) -> list[tuple]:
        rows = [self._random_movement() for _ in range(250)]
        rows += [
            self._movement(300, "Fee", "0.03", None),
            self._movement(301, "Fee", "0.02", self._moment()),
            self._movement(303, "Fee", "0.00", datetime(2024, 1, 1)),
            self._movement(999, "Deposit", "-1.00", self._moment()),
        ]
        return rows + rows[:1] * 120 + rows[:20] + self.random.sample(transactions, 20)

    def _staged_branches(self) -> list[tuple]:
        codes = [
            "BR-0001",
            "br-0001",
            "BR-9",
            "BR-8".ljust(20),
            "BR-8".ljust(25),
            "B" * 21,
            None,
        ]
        return [
            (
                row_id,
                code,
                self._mostly("East", None, "r" * 51),
                self._mostly("Town", None),
            )
            for row_id, code in enumerate(codes * 2)
        ]

    def _staged_email(self) -> str | None:
        new_email = f"new{self.random.randrange(25)}@mail.example"
        email = self._pick(self.emails[0], self._pick(*self.emails), new_email)
        return self._mostly(
            email, None, "", "e" * 151, "pad@x".ljust(150), "pad@x".ljust(160)
        )

    def _staged_customers(self) -> list[tuple]:
        names = [None, "\U00010437" * 100, "n" * 101, "n".ljust(120), "n" * 100 + "\t"]
        return [
            (
                3 * i,
                self._mostly(self._pick(*EDGE_CASE_STRINGS), *names),
                self._staged_email(),
                self._mostly(self._pick(*TIERS), "t" * 21, "High".ljust(30)),
                self._pick(HOT_TIMESTAMP, HOT_TIMESTAMP + TICK, self._moment()),
            )
            for i in range(150)
        ]

    def _staged_accounts(self) -> list[tuple]:
        return [
            (
                5 * i,
                self._mostly(
                    self._staged_email(), "nobody@mail.example", "user2@mail.example"
                ),
                self._mostly("Savings", None, "t" * 31, "Credit".ljust(40)),
                self._pick(True, False, None),
                self._mostly(date(2026, 10, 1), None),
            )
            for i in range(120)
        ]

    def _staged_transactions(self, transactions: list[tuple]) -> list[tuple]:
        amounts = [
            "9999999999999.9949",
            "9999999999999.9950",
            "-9999999999999.9950",
            "1e15",
        ]
        rows = []
        for row_id in range(400):
            txn_id, account_id, branch_id, date_id, txn_type, amount, ts, _ = (
                self._random_movement()
            )
            amount += Decimal(self._pick("0", "0.0049", "0.0050", "-0.0050"))
            if row_id % 3:
                txn_id = self._mostly(
                    self._pick(txn_id, "repeated"), None, self._pick(*transactions)[0]
                )
                txn_type = self._mostly(txn_type, None, "t" * 31, "Deposit".ljust(45))
                amount = self._mostly(amount, None, *map(Decimal, amounts))
            batch_id = self._pick(0, 1 + row_id // 2, 1 + row_id // 2)
            rows.append(
                (
                    row_id,
                    batch_id,
                    txn_id,
                    account_id,
                    branch_id,
                    date_id,
                    txn_type,
                    amount,
                    ts,
                    HOT_TIMESTAMP,
                )
            )
        return rows + rows[:1] * 150 + rows[:40]

    def _posting_lines(self) -> list[tuple]:
        ids = ["", "007", "9" * 18, "9" * 19, "-3", " 3", "3\n", "١٢"]
        date_ids = ["", "20250229", "20231231", "2025011", "+2025011", "99999999"]
        amounts = ["1.005", "-1.005", "-0.004", "12.300000000000001", "0" * 50 + "1.5"]
        amounts += [
            "0.004" + "9" * 60,
            "9999999999999.994",
            "9999999999999.995",
            "1" * 45,
        ]
        amounts += ["", "1.", ".5", "1e3", "NaN", "$4", "+1", "1\n", "-"]
        lines = [
            ",".join(
                [
                    self._mostly(str(self._pick(*self.account_ids[:4])), *ids),
                    self._mostly("9", *ids),
                    self._mostly("20240229", *date_ids),
                    self._mostly(self._pick(*TYPES), "t" * 31, "Deposit".ljust(45)),
                    self._pick("40", *amounts),
                ]
            )
            for _ in range(300)
        ]
        lines += [
            None,
            None,
            "",
            "1,2,3",
            ",,,,,",
            "account_id,branch_id,date_id,type,amount",
        ]
        return list(enumerate(lines))

    def _reviews(self) -> list[tuple]:
        account_ids = [*self.account_ids, *range(300, 312), 999, 12_345]
        return [
            (
                review_id,
                self._pick(
                    HOT_ACCOUNT, self._pick(*account_ids), self._pick(*account_ids)
                ),
                datetime(2026, self._pick(10, 11, 12), 1),
                self._pick(True, False, False, None),
            )
            for review_id in range(150)
        ]
