"""Column expressions for text matching, normalization and templating."""

from __future__ import annotations

import string
from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickstand.functions import ColumnOrName, to_column

CaseFold = Literal["ascii", "unicode"]

_ASCII_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def contains_keyword(
    text: ColumnOrName, keyword: str, fold: CaseFold = "ascii"
) -> Column:
    """Check whether the text contains the keyword, ignoring case for A-Z only (`ascii`) or all letters (`unicode`)."""
    if fold == "unicode":
        return F.lower(text).contains(keyword.lower())
    if fold != "ascii":
        raise ValueError(f"fold must be 'ascii' or 'unicode', not {fold!r}")
    if set(keyword).isdisjoint(string.ascii_letters):
        # Case folding cannot affect the match here, and skipping it allows predicate pushdown.
        return to_column(text).contains(keyword)
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return lowercased.contains(keyword.translate(_ASCII_TO_LOWER))


def normalize_comment(comment: ColumnOrName) -> Column:
    """Lowercase a comment, remove digits and collapse whitespace so that variants of the same phrase match."""
    without_digits = F.regexp_replace(F.lower(comment), "[0-9]+", "")
    return F.trim(F.regexp_replace(without_digits, "[ \t\r\n\N{NO-BREAK SPACE}]+", " "))


def fill_template(template: str, fields: Mapping[str, Column]) -> Column:
    """Replace each `{name}` placeholder in the template with the corresponding string column."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            if name not in fields:
                raise ValueError(
                    f"the template asks for {name!r}; the known fields are {sorted(fields)}"
                )
            parts.append(fields[name])
    return F.concat(*parts)


def escape_html(text: ColumnOrName) -> Column:
    escaped = to_column(text)
    for character, entity in _HTML_ENTITIES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped
