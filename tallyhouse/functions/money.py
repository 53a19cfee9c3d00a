"""Money arithmetic. Amounts stay decimal, so sums and comparisons are exact."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.schema import DEPOSIT, MONEY_SUM, TRANSFER, WITHDRAWAL


def is_deposit() -> Column:
    return col("transaction_type") == DEPOSIT


def is_outflow() -> Column:
    """Match withdrawals and transfers. Other debits, such as fees, do not count as outflows."""
    return col("transaction_type").isin(WITHDRAWAL, TRANSFER)


def signed_amount() -> Column:
    """Return a transaction's balance change: deposits add, and all other types subtract."""
    amount = col("amount")
    return when(is_deposit(), amount).otherwise(-amount)


def deposit_amount() -> Column:
    """Return the amount for deposits, or null for other types."""
    return when(is_deposit(), col("amount"))


def outflow_amount() -> Column:
    """Return the amount for withdrawals and transfers, or null for other types."""
    return when(is_outflow(), col("amount"))


def coalesce_zero(value: Column | str, data_type: str = MONEY_SUM) -> Column:
    return coalesce(value, lit(0)).cast(data_type)


def money_sum(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def exceeds_mean(
    amount: Column, total: Column, count: Column | int, factor: int | Decimal
) -> Column:
    """Check whether ``amount`` is strictly above ``factor`` times the mean ``total / count``.

    Spark rounds a decimal mean to six places, which can hide an amount just above the threshold,
    so both sides are multiplied by the count instead.
    """
    if isinstance(factor, float):
        raise TypeError(
            "factor must be an int or a Decimal; a float makes the test inexact"
        )
    return amount * count > total * factor
