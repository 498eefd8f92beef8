"""Fact table loads: full refresh, merge on the four surrogate keys, and date range backfill.

The fact table is partitioned by the quarter of the date that its date key references. Rows with
equal keys therefore share a partition, and a merge or backfill rewrites only the affected quarters.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import coalesce_zero
from starmart.functions.dates import period_of, periods_between
from starmart.functions.sales import money_sum, unit_price
from starmart.operators.lookup import HotKeys, join_groups, lookup
from starmart.operators.stack import union_all
from starmart.operators.star import Dimensions, with_surrogate_keys
from starmart.schema import DATE, FACT_COLUMNS, FACT_KEYS, PERIOD
from starmart.session import run_concurrently
from starmart.sources.schemas import align_to_schema
from starmart.sources.scratch import materialize
from starmart.sources.tables import StagedLoad, VersionedTable
from starmart.sources.versions import Notes


def with_fact_period(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Add the period partition column to fact rows from an external source."""
    day = F.col(DATE.natural_key).try_cast("date")
    periods = date_dim.select(DATE.key, period_of(day).alias(PERIOD))
    return lookup(fact, periods, DATE.key).select(
        *FACT_COLUMNS, coalesce_zero(PERIOD).alias(PERIOD)
    )


def select_fact_columns(keyed_sales: DataFrame, *extra_columns: str) -> DataFrame:
    """Project silver rows with surrogate keys to the fact columns and period."""
    resolved_date = F.when(
        F.isnotnull(DATE.key), F.col(DATE.natural_key).try_cast("date")
    )
    return keyed_sales.select(
        *extra_columns, *FACT_COLUMNS, period_of(resolved_date).alias(PERIOD)
    )


def build_fact_rows(
    silver: DataFrame, dimensions: Dimensions, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Build one fact row per silver row: four surrogate keys, three measures and the period."""
    return select_fact_columns(with_surrogate_keys(silver, dimensions, hot_keys))


def align_to_fact_schema(fact: VersionedTable, df: DataFrame) -> DataFrame:
    """Align fact rows to the exact columns and types of the target table."""
    schema = fact.current.schema
    return align_to_schema(df, schema, "The sales").select(*schema.names or df.columns)


def refresh_fact(
    silver: DataFrame,
    fact: VersionedTable,
    dimensions: Dimensions,
    notes: Notes | None = None,
    hot_keys: HotKeys | None = None,
) -> None:
    """Overwrite the whole fact table with one row per silver row."""
    fact.replace(build_fact_rows(silver, dimensions, hot_keys), notes)


def merge_fact(
    silver: DataFrame,
    fact: VersionedTable,
    dimensions: Dimensions,
    notes: Notes | None = None,
    hot_keys: HotKeys | None = None,
) -> StagedLoad:
    """Upsert sales into the fact table on its four keys, and return the load of upserted rows.

    Sales are aggregated per key combination. Each aggregate replaces all existing rows with those
    keys (null-safe match), so the input must be complete for every combination it contains.
    Aggregates are written once, to their final location. Only overlapping partitions are joined.
    """
    aggregated = (
        build_fact_rows(silver, dimensions, hot_keys)
        .groupBy(*FACT_KEYS, PERIOD)
        .agg(F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units_sold"))
        .withColumn("unit_price", unit_price())
    )
    missing_fields = (
        field for field in fact.current.schema if field.name not in aggregated.columns
    )
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in missing_fields
    )
    # The aggregation's shuffle already distributes rows evenly, so skip a second shuffle on write.
    incoming = fact.stage(
        aggregated.select(*null_columns, *FACT_COLUMNS, PERIOD), gather=False
    )
    loads = [incoming]
    shared_partitions = set(fact.partitions()) & set(incoming.partitions)
    if shared_partitions:
        incoming_keys = fact.read_load(incoming, shared_partitions).select(*FACT_KEYS)
        retained = lookup(
            fact.read(partitions=shared_partitions),
            incoming_keys,
            FACT_KEYS,
            "anti",
            null_safe=True,
        )
        loads.append(fact.stage(retained))
    fact.publish(*loads, replacing=shared_partitions, notes=notes)
    return incoming


def with_merge_status(fact: VersionedTable, merge_load: StagedLoad) -> DataFrame:
    """Read the fact table after a merge, with each row marked "inserted", "updated" or "kept"."""
    pre_merge = fact.read(merge_load.base.number, partitions=merge_load.partitions)
    existing_keys = (
        pre_merge.select(*FACT_KEYS).distinct().withColumn("status", F.lit("updated"))
    )
    incoming = join_groups(fact.read_load(merge_load), existing_keys, FACT_KEYS)
    retained = fact.read_except(merge_load).withColumn("status", F.lit("kept"))
    return incoming.fillna({"status": "inserted"}).unionByName(retained).drop(PERIOD)


def merge_preview(
    sales: DataFrame, fact: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return old and new totals for each key combination that a merge would insert or change.

    Both sides are unioned and aggregated together, which avoids a potentially skewed join. Existing
    rows for dates absent from the sales cannot change, and are filtered out before aggregating.
    """

    def prefix_measures(df: DataFrame, prefix: str) -> DataFrame:
        measures = (
            f"revenue AS {prefix}_revenue",
            f"units_sold AS {prefix}_units",
            f"1 AS {prefix}_rows",
        )
        return df.selectExpr(*FACT_KEYS, *measures)

    sale_dates = with_surrogate_keys(
        sales.select(DATE.natural_key).distinct(), {DATE: dimensions[DATE]}
    )
    existing = lookup(
        fact, materialize(sale_dates.select(DATE.key)), DATE.key, "semi", null_safe=True
    )
    totals = (
        union_all(
            [
                prefix_measures(existing, "old"),
                prefix_measures(with_surrogate_keys(sales, dimensions), "new"),
            ]
        )
        .groupBy(*FACT_KEYS)
        .agg(
            *(money_sum(name).alias(name) for name in ("old_revenue", "new_revenue")),
            *(F.sum(name).alias(name) for name in ("old_units", "new_units")),
            *(F.count(name).alias(name) for name in ("old_rows", "new_rows")),
        )
    )
    is_unchanged = (
        "old_rows > 0 AND old_revenue <=> new_revenue AND old_units <=> new_units"
    )
    return totals.filter(f"new_rows > 0 AND NOT ({is_unchanged})").selectExpr(
        *FACT_KEYS,
        "if(old_rows = 0, 'insert', 'update') AS status",
        "old_revenue",
        "new_revenue",
        "old_units",
        "new_units",
    )


def date_keys_between(
    date_dim: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the surrogate keys of the dates in an inclusive range."""
    return date_dim.filter(
        F.col(DATE.natural_key).between(start_date, end_date)
    ).select(DATE.key)


def backfill_fact(
    silver: DataFrame,
    fact: VersionedTable,
    dimensions: Dimensions,
    start_date: date,
    end_date: date,
    set_aside: VersionedTable,
) -> None:
    """Atomically reload the fact rows in a date range from silver, leaving other rows unchanged.

    A sale whose date is missing from the date dimension would get a null date key, so no later
    backfill could match it. Such sales are written to ``set_aside`` instead, replacing any rows
    from an earlier backfill of the same dates.
    """
    if start_date > end_date:
        raise ValueError(f"The range from {start_date} to {end_date} holds no day")
    in_range = F.col(DATE.natural_key).between(start_date, end_date)
    sales = silver.filter(in_range)
    date_dim = dimensions[DATE]

    unmatched = lookup(
        sales, date_dim.select(DATE.natural_key), DATE.natural_key, "anti"
    )
    previous_unmatched = (
        [set_aside.read().filter(~in_range)] if set_aside.exists() else []
    )

    periods = periods_between(start_date, end_date)
    backfill_date_keys = date_keys_between(date_dim, start_date, end_date)
    retained = lookup(
        fact.read(partitions=periods), backfill_date_keys, DATE.key, "anti"
    )
    reloaded = build_fact_rows(sales, dimensions).filter(F.isnotnull(DATE.key))

    staged, _ = run_concurrently(
        fact.spark,
        [
            lambda: fact.stage(union_all([retained, reloaded])),
            lambda: set_aside.replace(union_all([*previous_unmatched, unmatched])),
        ],
    )
    fact.publish(staged, replacing=periods)
