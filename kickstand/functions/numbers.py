"""Parse numbers from spreadsheet cells and format numbers for digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickstand.functions import ColumnOrName
from kickstand.functions.money import MONEY_TYPE, zero_if_null

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
# Spreadsheet precision limit. Manually entered numbers with more digits are treated as invalid.
SHEET_DIGITS = 15


def parse_amount(cell: ColumnOrName, digits: int | None = SHEET_DIGITS) -> Column:
    """Parse an amount with no-break spaces as thousands separators and a decimal comma. Return null if invalid.

    `digits` limits the integer digits; None allows any value that fits `MONEY_TYPE`. Ties round away from zero.
    """
    return _normalize_numeric_text(cell, digits, decimals="[0-9]").try_cast(MONEY_TYPE)


def parse_count(cell: ColumnOrName, digits: int | None = SHEET_DIGITS) -> Column:
    """Parse an integer in the same format as `parse_amount`: `7,0` returns 7 and `7,5` returns null."""
    return F.substring_index(
        _normalize_numeric_text(cell, digits, decimals="0"), ".", 1
    ).try_cast("bigint")


def _normalize_numeric_text(
    cell: ColumnOrName, digits: int | None, decimals: str
) -> Column:
    normalized = F.translate(cell, "," + NO_BREAK_SPACE, ".")
    return F.when(
        normalized.rlike(
            rf"\A-?[0-9]{{1,{digits or ''}}}(\.{decimals}{{1,{SHEET_DIGITS}}})?\z"
        ),
        normalized,
    )


def format_thousands(number: ColumnOrName, decimals: int = 0) -> Column:
    """Format a number with spaces as thousands separators, treating null as zero.

    Uses half-even rounding on a double's exact binary value. Negative values that round to zero keep their sign.
    """
    return F.replace(
        F.format_number(zero_if_null(number), decimals), F.lit(","), F.lit(" ")
    )
