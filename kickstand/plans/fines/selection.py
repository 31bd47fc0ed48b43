"""Filters for fine payments. The warehouse has no payment type, so fines are identified by comment text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions import ColumnOrName
from kickstand.functions.money import MONEY_TYPE, debit
from kickstand.functions.text import CaseFold, contains_keyword

FINE_KEYWORD = "штраф"


def is_fine(case_fold: CaseFold = "ascii") -> Column:
    """Return whether a payment's comment contains the fine keyword. Also matches fine refunds."""
    return contains_keyword("comment_text", FINE_KEYWORD, case_fold)


def is_normalized_fine() -> Column:
    """Return whether the normalized comment would contain the fine keyword, without the cost of `normalize_comment`."""
    return F.lower("comment_text").rlike("[0-9]*".join(FINE_KEYWORD))


def is_fine_charge() -> Column:
    """Return whether a payment is a fine with a positive debit."""
    return is_fine() & (debit() > 0)


def deduplicate_payments(payments: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `payment_id` and the given columns, with one row per payment.

    Rows sharing an ID are exact duplicates, so a distinct on these columns removes them without shuffling the rest.
    """
    return payments.select("payment_id", *columns).distinct()


def fines(payments: DataFrame, *columns: ColumnOrName) -> DataFrame:
    return deduplicate_payments(payments.filter(is_fine()), *columns)


def charges(payments: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per fine charge, with `payment_id`, the given columns and `debit`."""
    return deduplicate_payments(
        payments.filter(is_fine_charge()),
        *columns,
        debit().cast(MONEY_TYPE).alias("debit"),
    )
