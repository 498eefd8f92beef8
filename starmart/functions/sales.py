"""Derived columns, aggregations and validation rules for sales."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import as_column, coalesce_zero
from starmart.functions.dates import utc_day

MONEY_TOTAL = "decimal(24,2)"
LATE_AFTER_DAYS = 30


def model_category(model_id: Column | str = "model_id", delimiter: str = "-") -> Column:
    """Return the model ID prefix before the first delimiter, or the whole ID if there is none."""
    return F.substring_index(model_id, delimiter, 1)


def unit_price(
    revenue: Column | str = "revenue", units: Column | str = "units_sold"
) -> Column:
    """Return revenue per unit, or null if either input is null or ``units`` is zero."""
    return F.try_divide(as_column(revenue).cast("double"), units)


def money_sum(amount: Column | str = "revenue") -> Column:
    """Sum amounts exactly, using a fixed decimal type so re-aggregation does not widen it."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sales_totals() -> tuple[Column, Column]:
    """Sum ``units_sold`` and ``revenue``, keeping the column names and treating nulls as 0."""
    return coalesce_zero(F.sum("units_sold")).alias("units_sold"), coalesce_zero(
        money_sum()
    ).alias("revenue")


def has_valid_price() -> Column:
    """Check for positive revenue and units, excluding returns, giveaways and missing values."""
    return F.expr("revenue > 0 AND units_sold > 0")


def is_late(after_days: int = LATE_AFTER_DAYS) -> Column:
    """Flag rows ingested more than ``after_days`` days after the sale; null without a sale date."""
    return F.datediff(utc_day("ingested_at"), "date_id") > after_days


def validation_rules() -> dict[str, Column]:
    """Map rule names to violation predicates for raw rows; null where a required input is null."""
    has_null_id = (
        "dealer_id IS NULL OR branch_id IS NULL OR model_id IS NULL OR date_id IS NULL"
    )
    return {
        "missing_id": F.expr(f"{has_null_id} OR model_id = ''"),
        "missing_measure": F.expr("units_sold IS NULL OR revenue IS NULL"),
        "zero_units": F.expr("units_sold = 0"),
        "sign_mismatch": F.expr("sign(units_sold) * sign(revenue) < 0"),
        "year_mismatch": F.expr("sale_year <> year(date_id)"),
        "future_date": F.col("date_id") > utc_day("ingested_at"),
    }
