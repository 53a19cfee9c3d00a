"""Table schemas for the ledger: columns, types, defaults and constraints.

Parquet enforces none of these rules. They are declared here once and applied to whole batches by
``tallyhouse.operators.constraints``.
"""

from dataclasses import dataclass
from datetime import datetime

MONEY = "decimal(15,2)"
MONEY_SUM = "decimal(25,2)"
CONTROL_TOTAL = "decimal(38,2)"

# Values recognized by the reports. They are not enforced, so the tables also accept other strings.
TRANSACTION_TYPES = ("Deposit", "Withdrawal", "Transfer")
ACCOUNT_TYPES = ("Checking", "Savings", "Credit")
RISK_TIERS = ("Low", "Medium", "High")
DEPOSIT, WITHDRAWAL, TRANSFER = TRANSACTION_TYPES

# Jobs never read the system clock, which keeps reruns deterministic. They use this load time
# unless the caller provides one.
DEFAULT_LOAD_TIME = datetime(2027, 1, 1)

# Sentinel for columns that default to the load time.
LOAD_TIME = object()


@dataclass(frozen=True)
class Field:
    """A column and its constraints.

    For a foreign key, ``parent`` names the table whose primary key non-null values must match.
    """

    name: str
    type: str
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    parent: str | None = None
    default: object = None
    known_values: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """A table schema: its name, columns and optional primary key."""

    name: str
    fields: tuple[Field, ...]
    key: str | None = None

    @classmethod
    def plain(cls, name: str, /, **column_types: str) -> "Table":
        """Declare a table without constraints."""
        return cls(
            name, tuple(Field(column, type_) for column, type_ in column_types.items())
        )

    def extended(self, name: str, /, **column_types: str) -> "Table":
        """Declare a table that extends this schema with additional columns."""
        return Table(
            name, self.fields + Table.plain(name, **column_types).fields, self.key
        )

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)


BRANCHES = Table(
    "dim_branches",
    (
        Field("branch_id", "bigint", required=True, unique=True),
        Field("branch_code", "string", required=True, unique=True, max_length=20),
        Field("region", "string", required=True, max_length=50),
        Field("city", "string", required=True, max_length=50),
    ),
    key="branch_id",
)

CUSTOMERS = Table(
    "dim_customers",
    (
        Field("customer_id", "bigint", required=True, unique=True),
        Field("full_name", "string", required=True, max_length=100),
        Field("email", "string", required=True, unique=True, max_length=150),
        Field(
            "risk_tier", "string", max_length=20, default="Low", known_values=RISK_TIERS
        ),
        Field("created_at", "timestamp_ntz", default=LOAD_TIME),
    ),
    key="customer_id",
)

ACCOUNTS = Table(
    "dim_accounts",
    (
        Field("account_id", "bigint", required=True, unique=True),
        Field("customer_id", "bigint", parent=CUSTOMERS.name),
        Field(
            "account_type",
            "string",
            required=True,
            max_length=30,
            known_values=ACCOUNT_TYPES,
        ),
        Field("is_active", "boolean", default=True),
        Field("opened_date", "date", required=True),
    ),
    key="account_id",
)

DATES = Table(
    "dim_date",
    (
        Field("date_id", "int", required=True, unique=True),
        Field("full_date", "date", required=True),
        Field("year", "int", required=True),
        Field("quarter", "int", required=True),
        Field("month", "int", required=True),
        Field("month_name", "string", required=True, max_length=20),
        Field("day_of_week", "string", required=True, max_length=20),
        Field("is_weekend", "boolean", required=True),
    ),
    key="date_id",
)

# Warehouse schema of the fact table. ``seq`` is the arrival order.
LEDGER = Table(
    "fact_transactions",
    (
        Field("transaction_id", "string", required=True, unique=True),
        Field("account_id", "bigint", parent=ACCOUNTS.name),
        Field("branch_id", "bigint", parent=BRANCHES.name),
        Field("date_id", "int", parent=DATES.name),
        Field(
            "transaction_type",
            "string",
            required=True,
            max_length=30,
            known_values=TRANSACTION_TYPES,
        ),
        Field("amount", MONEY, required=True),
        Field("post_transaction_balance", MONEY_SUM, required=True),
        Field("execution_timestamp", "timestamp_ntz", default=LOAD_TIME),
        Field("seq", "bigint", required=True),
    ),
    key="transaction_id",
)

# Source schema of the fact table, before balances are posted, and its incremental feed.
TRANSACTIONS = Table(
    LEDGER.name,
    tuple(field for field in LEDGER.fields if field.name != "post_transaction_balance"),
    key=LEDGER.key,
)
FEED = TRANSACTIONS.extended("ledger_feed")

# Staging tables for raw input. ``line_id`` is the arrival order; duplicate deliveries are possible.
STAGED_BRANCHES = Table.plain(
    "stg_branches",
    line_id="bigint",
    branch_code="string",
    region="string",
    city="string",
)
STAGED_CUSTOMERS = Table.plain(
    "stg_customers",
    line_id="bigint",
    full_name="string",
    email="string",
    risk_tier="string",
    received_at="timestamp_ntz",
)
STAGED_ACCOUNTS = Table.plain(
    "stg_accounts",
    line_id="bigint",
    owner_email="string",
    account_type="string",
    is_active="boolean",
    opened_date="date",
)
STAGED_TRANSACTIONS = Table.plain(
    "stg_transactions",
    line_id="bigint",
    batch_id="bigint",
    transaction_id="string",
    account_id="bigint",
    branch_id="bigint",
    date_id="int",
    transaction_type="string",
    amount="decimal(20,4)",
    execution_timestamp="timestamp_ntz",
    received_at="timestamp_ntz",
)
POSTING_LINES = Table.plain("posting_lines", line_id="bigint", raw_line="string")

# Target table for each staging table, ordered with parent tables first.
TARGETS = {
    STAGED_BRANCHES: BRANCHES,
    STAGED_CUSTOMERS: CUSTOMERS,
    STAGED_ACCOUNTS: ACCOUNTS,
    STAGED_TRANSACTIONS: LEDGER,
}

REVIEWS = Table.plain(
    "account_reviews",
    review_id="bigint",
    account_id="bigint",
    reviewed_at="timestamp_ntz",
    is_fraud="boolean",
)

SOURCE_TABLES = (BRANCHES, CUSTOMERS, ACCOUNTS, TRANSACTIONS)
WAREHOUSE_TABLES = (BRANCHES, CUSTOMERS, ACCOUNTS, DATES, LEDGER)
