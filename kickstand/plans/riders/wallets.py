"""Bonus wallet reconciliation. Validates the balance recorded on each payment, which the fine report's GMV uses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions import ColumnOrName
from kickstand.functions.money import MONEY_TYPE, debit, money_sum, zero_if_null
from kickstand.operators.folds import greatest, least, total
from kickstand.operators.timeline import Timeline
from kickstand.plans.fines.selection import is_fine, deduplicate_payments

_PAYMENT_ORDER = ("created_utc", "payment_id")


def find_balance_mismatches(payments: DataFrame) -> DataFrame:
    """Find payments whose opening balance differs from the previous closing balance. Null balances are not checked."""
    closing_balance = (
        F.col("bonus_before")
        + zero_if_null("credit_bonus")
        - zero_if_null("debit_bonus")
    )
    ledger = _build_ledger(
        payments, "bonus_before", closing_balance.alias("bonus_after")
    )
    discrepancy = F.col("bonus_before") - F.col("previous.bonus_after")
    return (
        ledger.before(previous=greatest(F.struct(*_PAYMENT_ORDER, "bonus_after")))
        .rows.filter(discrepancy != 0)
        .select(
            *("payment_id", "account_id"),
            F.col("previous.payment_id").alias("previous_id"),
            "bonus_before",
            F.col("previous.bonus_after").cast(MONEY_TYPE).alias("expected"),
            discrepancy.cast(MONEY_TYPE).alias("gap"),
        )
    )


def replay_balances(payments: DataFrame) -> DataFrame:
    """Replay each wallet from its opening balance without overdraft, and sum the debit amounts it could cover.

    Each payment updates the balance to max(balance + change, 0). This recurrence has a closed form (Lindley, 1952):
    the cumulative net change, plus the greater of the opening balance and the negated running minimum of that net
    change. Both terms are running aggregates, so even the largest wallet is replayed in parallel.
    """
    ledger = _build_ledger(
        payments,
        zero_if_null("bonus_before").alias("recorded"),
        zero_if_null("credit_bonus").alias("paid_in"),
        F.greatest(debit(), F.lit(0)).alias("asked"),
        is_fine().alias("is_fine"),
    )
    change = F.col("paid_in") - F.col("asked")
    replayed = ledger.through(
        net=total(change), first=least(F.struct(*_PAYMENT_ORDER, "recorded"))
    ).before(low=least("net"))

    opening_balance = F.col("first.recorded")
    available_balance = (
        F.col("net") + F.col("asked") + F.greatest(opening_balance, -F.col("low"))
    )
    covered_amount = F.least(F.greatest(available_balance, F.lit(0)), "asked")
    return replayed.rows.groupBy("account_id").agg(
        F.count("*").alias("payments"),
        (F.sum(change) + F.greatest(F.min(opening_balance), -F.min("net")))
        .cast(MONEY_TYPE)
        .alias("closing_balance"),
        money_sum(covered_amount).alias("covered"),
        money_sum(F.when(F.col("is_fine"), covered_amount)).alias("fine_covered"),
    )


def _build_ledger(payments: DataFrame, *columns: ColumnOrName) -> Timeline:
    entries = deduplicate_payments(
        payments.dropna(subset="account_id"), "account_id", "created_utc", *columns
    )
    return Timeline.of(entries, ["account_id"], _PAYMENT_ORDER)
