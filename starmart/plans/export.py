"""Export the star schema as one denormalized table for tools that do not support joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.operators.star import Dimensions, with_dimension_attributes
from starmart.sources.plain_folder import PlainFolder

YEAR = "calendar_year"
WIDE_COLUMNS = (
    "date_id",
    "dealer_id",
    "dealer_name",
    "branch_id",
    "branch_name",
    "model_id",
    "model_category",
    "revenue",
    "units_sold",
    "unit_price",
)


def export_wide(
    fact_df: DataFrame, dimensions: Dimensions, output_path: str
) -> PlainFolder:
    """Overwrite the export with one denormalized row per fact row, partitioned by year.

    Rows with a null year get their own partition. ``output_path`` holds standard partitioned
    Parquet that any tool can read, in full or for a single year.
    """
    wide_df = with_dimension_attributes(fact_df, dimensions).selectExpr(
        *WIDE_COLUMNS, f"year(date_id) AS {YEAR}"
    )
    export_folder = PlainFolder(fact_df.sparkSession, output_path)
    export_folder.replace(wide_df, partition_by=YEAR)
    return export_folder
