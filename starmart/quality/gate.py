"""Data quality gate that rejects an entire delivery when too many rows fail validation.

A few invalid rows are expected and go to quarantine. Many violations of the same rule indicate a
broken source.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.sales import validation_rules

# Maximum percentage of a delivery's rows that may violate each validation rule.
MAX_PERCENT = {
    "missing_id": 8,
    "missing_measure": 5,
    "zero_units": 2,
    "sign_mismatch": 1,
    "year_mismatch": 5,
    "future_date": 1,
}


class UnfitDelivery(Exception):
    """Raised when a delivery's violations of a validation rule exceed its threshold."""


def check_thresholds(
    delivery: DataFrame, thresholds: Mapping[str, int] = MAX_PERCENT
) -> DataFrame:
    """Count each rule's violations and check them against its threshold, in a single pass."""
    rules = validation_rules()
    rule_stats = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(rules[rule]).alias("broken_rows"),
            F.count("*").alias("row_count"),
            F.lit(threshold).alias("max_percent"),
        )
        for rule, threshold in thresholds.items()
    )
    return (
        delivery.agg(F.array(*rule_stats).alias("findings"))
        .select(F.inline("findings"))
        .withColumn("passed", F.expr("100 * broken_rows <= max_percent * row_count"))
    )


def enforce_thresholds(
    delivery: DataFrame, thresholds: Mapping[str, int] = MAX_PERCENT
) -> None:
    """Raise ``UnfitDelivery`` with the violation counts of any rules over their threshold."""
    failed_rules = check_thresholds(delivery, thresholds).filter("NOT passed").collect()
    if failed_rules:
        messages = (
            f"{row.rule} in {row.broken_rows} of {row.row_count} rows"
            for row in failed_rules
        )
        raise UnfitDelivery("; ".join(messages))
