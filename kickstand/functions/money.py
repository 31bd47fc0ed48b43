"""Monetary column expressions. Amounts use decimal types so that sums do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickstand.functions import ColumnOrName, to_column

MONEY_TYPE = "decimal(28,2)"


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the amounts and cast to `MONEY_TYPE`, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TYPE)


def debit() -> Column:
    """Return a payment's total debit across the bonus balance and the card."""
    return zero_if_null("debit_bonus") + zero_if_null("debit_fiat")


def credit() -> Column:
    """Return a payment's total credit across the bonus balance and the card."""
    return zero_if_null("credit_bonus") + zero_if_null("credit_fiat")


def currency() -> Column:
    """Return the culture code that identifies a payment's currency. Amounts are never converted."""
    return F.coalesce("debit_culture", "credit_culture")


def covered_by_bonus() -> Column:
    """Return the part of the debit covered by the prior bonus balance. Negative debits are not clamped to zero."""
    return F.when(
        F.col("bonus_before") > 0, F.least("bonus_before", debit())
    ).otherwise(0)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )
