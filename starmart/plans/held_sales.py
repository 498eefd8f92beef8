"""Late-arriving dimensions: hold sales until their members are loaded, then release them.

In the fact table, a null key for an unknown member would be indistinguishable from one for a null
natural key, so the full sale row is held in a separate table. A fact table created by these loads
includes the sale id; an existing one keeps its schema.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import true_condition_names
from starmart.operators.stack import union_all
from starmart.operators.star import Dimensions, with_surrogate_keys
from starmart.plans.facts import select_fact_columns, align_to_fact_schema
from starmart.schema import FACT_KEYS
from starmart.sources.tables import VersionedTable

MISSING_DIMENSIONS = "waiting_for"

# Key of the held table's note that stores the id of the release in progress.
RELEASE = "release"


def with_missing_dimensions(silver: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add surrogate keys and ``MISSING_DIMENSIONS``, the dimensions lacking a row's non-null id."""
    missing_conditions = {
        dimension.name: F.isnotnull(dimension.natural_key) & F.isnull(dimension.key)
        for dimension in sorted(dimensions, key=lambda dimension: dimension.name)
    }
    return with_surrogate_keys(silver, dimensions).withColumn(
        MISSING_DIMENSIONS, true_condition_names(missing_conditions)
    )


def get_resolved_fact_rows(keyed_sales: DataFrame) -> DataFrame:
    """Return fact rows for the sales with no missing dimension members."""
    return select_fact_columns(
        keyed_sales.filter(F.col(MISSING_DIMENSIONS) == ""), "sale_id"
    )


def get_unresolved_sales(keyed_sales: DataFrame) -> DataFrame:
    """Return the sales with at least one missing dimension member."""
    return keyed_sales.filter(F.col(MISSING_DIMENSIONS) != "")


def _finish_release(held_table: VersionedTable, fact: VersionedTable) -> None:
    release_id = held_table.current.notes.get(RELEASE)
    if release_id is None:
        return
    commit_marker = {f"{RELEASE} from {held_table.root}": release_id}
    if not fact.has_notes(commit_marker):
        fact.append(
            align_to_fact_schema(fact, get_resolved_fact_rows(held_table.read())),
            commit_marker,
        )
    held_table.replace(get_unresolved_sales(held_table.read()), {RELEASE: None})


def release_held_sales(
    held_table: VersionedTable, fact: VersionedTable, dimensions: Dimensions
) -> None:
    """Move held sales whose dimension members now all exist to the fact table, exactly once.

    The sales to release are first recorded in the held table. A release interrupted after that is
    completed by the next one, even if the dimensions have changed in between.
    """
    _finish_release(held_table, fact)
    sales = held_table.read().drop(*FACT_KEYS, MISSING_DIMENSIONS)
    held_table.replace(
        with_missing_dimensions(sales, dimensions), {RELEASE: uuid4().hex}
    )
    _finish_release(held_table, fact)


def union_loaded_and_held_sales(
    fact: VersionedTable, held_table: VersionedTable
) -> DataFrame:
    """Return all loaded and held sales with their keys, measures and any missing dimensions."""
    all_sales = union_all([fact.read(), held_table.read()]).fillna(
        {MISSING_DIMENSIONS: ""}
    )
    return all_sales.select(
        "sale_id", *FACT_KEYS, "revenue", "units_sold", MISSING_DIMENSIONS
    )
