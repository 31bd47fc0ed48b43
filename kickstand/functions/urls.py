"""Parse URLs logged by the chat bot. The bot does not URL-encode values, so they are not decoded or trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickstand.functions import ColumnOrName, to_column

_PARAMETER = r"[^?&=]*+=[^?&]*+"
_PARSEABLE_URL = rf"\A[^?]*+\?{_PARAMETER}(?:&{_PARAMETER})*+\z"


def has_parseable_query(url: ColumnOrName) -> Column:
    """Check that the URL has exactly one `?` and that every query parameter contains an `=`."""
    return to_column(url).rlike(_PARSEABLE_URL)


def base_url(url: ColumnOrName) -> Column:
    """Return the URL without its query string, or null if the URL cannot be parsed."""
    return F.when(has_parseable_query(url), F.substring_index(url, "?", 1))


def url_params(url: ColumnOrName) -> Column:
    """Return the query parameters as an ordered array of (name, value) structs, or null if the URL cannot be parsed."""

    def parse_param(param: Column) -> Column:
        value = F.substr(param, F.instr(param, "=") + 1)
        return F.struct(
            F.substring_index(param, "=", 1).alias("name"), value.alias("value")
        )

    return F.when(has_parseable_query(url), F.transform(_split_query(url), parse_param))


def url_param(url: ColumnOrName, name: str) -> Column:
    """Return the last value of the named query parameter."""
    matches = F.filter(_split_query(url), lambda param: param.startswith(f"{name}="))
    return F.when(
        has_parseable_query(url),
        F.substr(F.try_element_at(matches, F.lit(-1)), F.lit(len(name) + 2)),
    )


def _split_query(url: ColumnOrName) -> Column:
    return F.split(F.substring_index(url, "?", -1), "&")
