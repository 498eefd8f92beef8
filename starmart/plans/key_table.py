"""Surrogate keys for natural keys with fact-table cardinality, such as sale ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import prefilter_by_keys
from starmart.operators.slices import number_rows
from starmart.operators.star import get_max_keys
from starmart.sources.tables import VersionedTable

LOAD_NUMBER = "load_number"


def load_keys(
    df: DataFrame, table: VersionedTable, natural_key: str, surrogate_key: str
) -> int:
    """Assign sequential surrogate keys to new ids, in id order, and return the number assigned.

    Only the new ids are written, each with the number of the load that added it.
    """
    ids = df.select(natural_key).dropna().distinct()
    high_water_marks = {surrogate_key: 0, LOAD_NUMBER: 0}
    if table.exists():
        existing = table.read()
        existing_ids = prefilter_by_keys(existing.select(natural_key), ids, natural_key)
        ids = ids.join(existing_ids, natural_key, "anti")
        high_water_marks = {
            **get_max_keys(existing, surrogate_key),
            LOAD_NUMBER: table.current.notes[LOAD_NUMBER],
        }

    numbered, new_id_count = number_rows(ids, [natural_key], surrogate_key)
    if new_id_count or not table.exists():
        load_number = high_water_marks[LOAD_NUMBER] + 1
        column_exprs = {
            surrogate_key: F.col(surrogate_key) + high_water_marks[surrogate_key],
            LOAD_NUMBER: F.lit(load_number),
        }
        table.append(
            numbered.withColumns(column_exprs), notes={LOAD_NUMBER: load_number}
        )
    return new_id_count
