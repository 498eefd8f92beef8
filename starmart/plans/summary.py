"""Monthly summary per dealer, updated incrementally for new, late-arriving and corrected sales.

A ledger table tracks which version of each sale was aggregated. A correction retracts that version
from its group and adds the new version to the group it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import period_of
from starmart.functions.sales import money_sum
from starmart.operators.stack import union_with_label
from starmart.plans.current_sales import merge_sales
from starmart.plans.totals import add_to_totals
from starmart.schema import PERIOD
from starmart.sources.tables import VersionedTable

GROUP = ("dealer_id", "sale_month")
MEASURES = ("units_sold", "revenue")
LEDGER_VERSION = "ledger_version"


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    # Non-null counts distinguish a true sum of 0 from one whose values have all been retracted.
    return (
        deltas.groupBy(*GROUP)
        .agg(
            F.sum("sign").alias("sale_count"),
            F.expr("sum(sign * CAST(units_sold AS bigint)) AS units_sold"),
            money_sum(F.expr("if(sign > 0, revenue, -revenue)")).alias("revenue"),
            F.expr("sum(if(units_sold IS NULL, 0, sign)) AS known_units"),
            F.expr("sum(if(revenue IS NULL, 0, sign)) AS known_revenues"),
        )
        .withColumn(PERIOD, period_of("sale_month"))
    )


def refresh_summary(
    delivery: DataFrame, summary: VersionedTable, ledger: VersionedTable
) -> None:
    """Apply a delivery to the summary and its ledger, both partitioned by ``PERIOD``.

    The summary's metadata records the ledger version it is consistent with. If a refresh stops
    between the two commits, the next one first rolls the ledger back to that version.
    """
    sale_month = F.trunc("date_id", "month").alias("sale_month")
    sales = delivery.select(
        "sale_id", "ingested_at", "dealer_id", sale_month, *MEASURES
    )

    if summary.exists():
        expected_version = summary.current.notes[LEDGER_VERSION]
        if ledger.current.number != expected_version:
            ledger.restore(expected_version)
        merge_result = merge_sales(sales, ledger)
        deltas = union_with_label(
            "sign", {1: merge_result.added(), -1: merge_result.removed()}
        )
    else:
        merge_sales(sales, ledger)
        deltas = union_with_label("sign", {1: ledger.read()})
    metadata = {LEDGER_VERSION: ledger.current.number}
    add_to_totals(
        _aggregate_deltas(deltas), summary, GROUP, keep="sale_count > 0", notes=metadata
    )


def read_summary(summary: VersionedTable) -> DataFrame:
    """Return sale count, units and revenue per dealer and month. A sum of only nulls is null."""
    return summary.read().selectExpr(
        *GROUP,
        "sale_count",
        "if(known_units > 0, units_sold, NULL) AS units_sold",
        "if(known_revenues > 0, revenue, NULL) AS revenue",
    )
