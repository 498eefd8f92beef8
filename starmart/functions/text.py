"""Normalize names and parse typed values from strings.

Parsing is stricter than a cast, which would accept ``1.20E+04`` as an amount or ``2024-04`` as a
date. Invalid input returns null and never raises an error. The patterns end in ``\\z`` because
``$`` would also match before a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+\.[0-9]+\z"
AMOUNT_PATTERN = r"^[+-]?[0-9]{1,12}(\.[0-9]{1,2})?\z"
DATE_PATTERN = r"^(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}\z"

PATTERNS_BY_TYPE = {
    "bigint": INTEGER_PATTERN,
    "int": INTEGER_PATTERN,
    "decimal(14,2)": AMOUNT_PATTERN,
    "date": DATE_PATTERN,
}


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def normalize_name(name: Column | str) -> Column:
    """Lowercase and trim a name and collapse repeated spaces, returning null if it is blank."""
    return trim_to_null(F.regexp_replace(F.lower(name), " +", " "))


def parse(text: Column, data_type: str) -> Column:
    """Parse text as a type in ``PATTERNS_BY_TYPE``, returning null if malformed or out of range."""
    return F.when(text.rlike(PATTERNS_BY_TYPE[data_type]), text.try_cast(data_type))
