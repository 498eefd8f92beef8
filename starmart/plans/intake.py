"""Parse a raw text delivery into typed bronze rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import true_condition_names
from starmart.functions.text import parse, trim_to_null
from starmart.plans.silver import add_delivery
from starmart.session import run_concurrently
from starmart.sources.tables import VersionedTable

FIELD_TYPES = {
    "sale_id": "bigint",
    "branch_id": "bigint",
    "dealer_id": "bigint",
    "date_id": "date",
    "sale_year": "int",
    "units_sold": "int",
    "revenue": "decimal(14,2)",
}

ORIGINAL = "original"


def parse_lines(raw_df: DataFrame) -> DataFrame:
    """Parse each field to its target type, and preserve the raw row in ``original``.

    Blank and malformed fields become null. Malformed fields are also listed in ``bad_columns``.
    """
    parsed_columns = {
        field: parse(F.trim(field), data_type)
        for field, data_type in FIELD_TYPES.items()
    }
    malformed_conditions = {
        field: F.isnull(field) & F.isnotnull(trim_to_null(f"{ORIGINAL}.{field}"))
        for field in sorted(FIELD_TYPES)
    }
    return raw_df.withColumns(
        {**parsed_columns, ORIGINAL: F.struct(*raw_df.columns)}
    ).withColumn("bad_columns", true_condition_names(malformed_conditions))


def ingest_text_delivery(
    raw_df: DataFrame,
    bronze: VersionedTable,
    quarantine: VersionedTable,
    delivery_name: str,
) -> None:
    """Append parsed rows to bronze, and malformed rows to quarantine in their raw form.

    If the job is interrupted after one of the two writes, a rerun performs only the remaining one.
    """
    parsed = parse_lines(raw_df)
    accepted = parsed.filter("bad_columns = ''").select(*raw_df.columns)
    rejected = parsed.filter("bad_columns <> ''").select(f"{ORIGINAL}.*", "bad_columns")
    run_concurrently(
        bronze.spark,
        [
            partial(add_delivery, accepted, bronze, delivery_name),
            partial(add_delivery, rejected, quarantine, delivery_name),
        ],
    )
