"""Shared helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def sql_text(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def number_array(
    numbers: Iterable[float | Decimal | None], element_type: str
) -> Column:
    """Build a constant array sent to the JVM in one call; ``lit`` needs one call per element."""
    elements = ",".join("null" if number is None else str(number) for number in numbers)
    return F.from_json(F.lit(f"[{elements}]"), f"array<{element_type}>")
