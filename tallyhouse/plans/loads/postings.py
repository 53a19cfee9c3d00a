"""Parse and load text postings: ``account_id,branch_id,date_id,transaction_type,amount``.

Quoting is not supported and whitespace is not trimmed. An empty id or date is parsed as null.
Postings have no transaction id or timestamp; both are assigned at load time.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    isnull,
    lit,
    regexp_replace,
    size,
    split,
    when,
)

from tallyhouse.functions.dates import CALENDAR, Calendar
from tallyhouse.functions.draws import DEFAULT_SEED
from tallyhouse.operators.constraints import (
    apply_defaults,
    is_too_long,
    cast_for_storage,
)
from tallyhouse.operators.keys import assign_uuids
from tallyhouse.plans.loads.steps import (
    LEDGER_AND_PARENTS,
    append_transactions,
    load_once,
    open_warehouse,
    build_quarantine_table,
)
from tallyhouse.plans.loads.transactions import get_line_outcomes
from tallyhouse.schema import DEFAULT_LOAD_TIME, LEDGER, MONEY, POSTING_LINES, Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table, union_all
from tallyhouse.sources.warehouse import Commit, Warehouse

WELL_FORMED = "ok"
POSTING_FIELDS = ("account_id", "branch_id", "date_id", "transaction_type", "amount")
POSTINGS = Table.plain(
    "postings", line_id="bigint", **{name: LEDGER[name].type for name in POSTING_FIELDS}
)
MALFORMED_LINES = build_quarantine_table(POSTING_LINES)

ID_PATTERN = r"\A[0-9]{0,18}\z"
DATE_PATTERN = r"\A[0-9]{8}\z"
# Captures the sign, up to 13 digits after leading zeros, and the 3 decimals needed for rounding.
AMOUNT_PATTERN = r"\A(-?)0*([0-9]{1,13})(?:(\.[0-9]{1,3})[0-9]*+)?\z"


def _parse_amount(text: Column) -> Column:
    """Parse an amount of any precision and round to cents; null if malformed or out of range."""
    truncated = regexp_replace(text, AMOUNT_PATTERN, "$1$2$3")
    return when(text.rlike(AMOUNT_PATTERN), truncated).try_cast(MONEY)


def parse_postings(lines: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Parse each line into five typed columns and a ``status`` holding its first error, if any.

    The parsed values are only valid where the status is ``WELL_FORMED``.
    """
    parts = col("parts")
    type_field = LEDGER["transaction_type"]
    account, branch, day, type_, amount = (get(parts, index) for index in range(5))
    typed_df = lines.withColumn("parts", split("raw_line", ",")).withColumns(
        {
            "account_id": when(account.rlike(ID_PATTERN), account).try_cast("bigint"),
            "branch_id": when(branch.rlike(ID_PATTERN), branch).try_cast("bigint"),
            "date_id": when(day.rlike(DATE_PATTERN), day).try_cast("int"),
            "transaction_type": type_,
            "amount": _parse_amount(amount),
        }
    )

    def is_malformed(text: Column, parsed_value: Column | str) -> Column:
        return (text != "") & isnull(parsed_value)

    status = (
        when(parts.isNull() | (size(parts) != len(POSTING_FIELDS)), "bad_shape")
        .when(
            is_malformed(account, "account_id") | is_malformed(branch, "branch_id"),
            "bad_id",
        )
        .when(is_malformed(day, calendar.day_of()), "bad_date")
        .when(is_too_long(type_, type_field.max_length), "bad_type")
        .when(isnull("amount"), "bad_amount")
        .otherwise(WELL_FORMED)
    )
    parsed_df = typed_df.withColumns(
        {"status": status, type_field.name: cast_for_storage(type_field)}
    )
    return parsed_df.drop("parts")


def parse_posting_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write well-formed postings as typed rows, quarantine the rest, and report on every line."""
    parsed_df = materialize(parse_postings(read_table(spark, data_dir, POSTING_LINES)))
    is_well_formed = col("status") == WELL_FORMED
    with Warehouse(spark, location).begin("parse postings") as commit:
        valid_df, malformed_df = run_concurrently(
            spark,
            [
                lambda: commit.replace(POSTINGS, parsed_df.filter(is_well_formed)),
                lambda: commit.replace(
                    MALFORMED_LINES, parsed_df.filter(~is_well_formed)
                ),
            ],
        )
    all_lines_df = union_all(
        [valid_df.withColumn("status", lit(WELL_FORMED)), malformed_df]
    )
    return all_lines_df.select("line_id", "status", *POSTING_FIELDS)


def transaction_uuids(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each posting line a unique UUID that is deterministic across retries."""
    return assign_uuids(read_table(spark, data_dir, POSTING_LINES), "line_id", seed)


def append_postings(
    commit: Commit, lines: DataFrame, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Parse lines and load them as transactions executed at ``load_time``.

    Transaction ids are seeded with the commit label, so a retry generates the same ids, while a
    different input that reuses line numbers gets new ones.
    """
    parsed_df = materialize(parse_postings(lines))
    is_well_formed = col("status") == WELL_FORMED
    commit.append(MALFORMED_LINES, parsed_df.filter(~is_well_formed))
    postings = parsed_df.filter(is_well_formed).select(POSTINGS.columns)
    keyed_df = assign_uuids(postings, "line_id", commit.version.label)
    staged_df = apply_defaults(keyed_df, LEDGER, load_time).selectExpr(
        "*", "bigint(NULL) AS batch_id", "execution_timestamp AS received_at"
    )
    return append_transactions(commit, staged_df)


def load_posting_lines(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Load text postings into the ledger and return each line's status and balance."""
    warehouse = open_warehouse(spark, data_dir, location, LEDGER_AND_PARENTS)
    lines = read_table(spark, data_dir, POSTING_LINES)
    version = load_once(
        warehouse,
        "load postings",
        [lines],
        lambda commit: append_postings(commit, lines, load_time),
    )
    malformed_df = warehouse.written_by(version, MALFORMED_LINES)
    return union_all([get_line_outcomes(warehouse, version), malformed_df]).select(
        "line_id", "status", "account_id", "amount", "post_transaction_balance"
    )
