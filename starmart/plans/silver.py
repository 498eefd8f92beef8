"""Bronze to silver: every raw row, plus its model category and unit price."""

from __future__ import annotations

import logging
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starmart.functions.columns import true_condition_names
from starmart.functions.sales import model_category, unit_price, validation_rules
from starmart.session import get_observed_metrics, run_concurrently
from starmart.sources.bronze import query_folder
from starmart.sources.plain_folder import PlainFolder
from starmart.sources.schemas import align_to_schema
from starmart.sources.tables import VersionedTable
from starmart.sources.versions import Notes

log = logging.getLogger(__name__)

# Columns required to build the star schema. Any other column passes through to silver.
REQUIRED_COLUMNS = (
    "branch_id",
    "branch_name",
    "dealer_id",
    "dealer_name",
    "model_id",
    "date_id",
    "units_sold",
    "revenue",
)

# Table metadata keys: the deliveries appended since the last full build, and that build's source
# files, ID, row count and latest ingestion time.
DELIVERIES = "deliveries"
SOURCE = "source"
BUILD = "build"
BUILD_ROW_COUNT = "built_rows"
BUILD_WATERMARK = "built_until"

Table = PlainFolder | VersionedTable


def to_silver(bronze: DataFrame) -> DataFrame:
    """Add the derived columns to a batch or streaming bronze DataFrame."""
    return bronze.withColumns(
        {"model_category": model_category(), "unit_price": unit_price()}
    )


def _ingestion_time_micros(rows: DataFrame) -> Column:
    ingested_at = F.col("ingested_at") if "ingested_at" in rows.columns else F.lit(None)
    return F.unix_micros(ingested_at.try_cast("timestamp"))


def build_silver(
    bronze: DataFrame, silver: PlainFolder, metadata: Notes | None = None
) -> DataFrame:
    """Overwrite silver and return a DataFrame that reads the written folder by path."""
    observation = Observation()
    metrics = F.count("*").alias(BUILD_ROW_COUNT), F.max(
        _ingestion_time_micros(bronze)
    ).alias(BUILD_WATERMARK)
    silver_df = to_silver(bronze).observe(observation, *metrics)
    staged = silver.stage(silver_df)
    defaults = {
        DELIVERIES: [],
        SOURCE: None,
        BUILD: uuid4().hex,
        BUILD_ROW_COUNT: 0,
        BUILD_WATERMARK: None,
    }
    silver.swap_in(
        staged,
        silver_df.schema,
        {**defaults, **get_observed_metrics(observation), **(metadata or {})},
    )
    return query_folder(silver.spark, silver.root)


def is_included_in_last_build(rows: DataFrame, silver: PlainFolder) -> bool:
    """Return whether the last full build included all these rows, regardless of their source path.

    Silver is not scanned if the delivery has a row newer than the build's watermark.
    """
    watermark = silver.current.notes.get(BUILD_WATERMARK)
    if watermark is None:
        return False
    min_micros, max_micros = rows.agg(
        F.min(_ingestion_time_micros(rows)), F.max(_ingestion_time_micros(rows))
    ).first()
    if max_micros is None or max_micros > watermark:
        return False
    bounds = (F.timestamp_micros(F.lit(micros)) for micros in (min_micros, max_micros))
    existing_df = silver.read().filter(
        F.col("ingested_at").between(*bounds) | F.isnull("ingested_at")
    )
    incoming_df = align_to_schema(rows, existing_df.schema, "The delivery").select(
        *existing_df.columns
    )
    return incoming_df.exceptAll(existing_df).isEmpty()


def append_rows(
    rows: DataFrame, table: Table, source_name: str, metadata: Notes
) -> None:
    """Append rows to a table by column name, without rewriting existing data.

    New columns extend the schema and read as null for existing rows. An incompatible type in an
    existing column fails the load before anything is written; the error includes ``source_name``.
    """
    table.append(
        align_to_schema(rows, table.current.schema, source_name),
        {**metadata, SOURCE: None},
    )


def add_delivery(rows: DataFrame, table: Table, delivery: str) -> bool:
    """Append a named delivery unless it is already loaded. Return True if it was appended."""
    loaded_deliveries = table.current.notes.get(DELIVERIES, [])
    if delivery in loaded_deliveries:
        return False
    append_rows(rows, table, delivery, {DELIVERIES: [*loaded_deliveries, delivery]})
    return True


def add_validated_delivery(
    bronze: DataFrame, silver: Table, quarantine: Table, delivery: str
) -> None:
    """Append a delivery's valid rows to silver and quarantine the rest with their ``reasons``.

    If the job stops after one of the two writes, a rerun performs only the missing write.
    """
    validated_df = bronze.withColumn(
        "reasons", true_condition_names(validation_rules())
    )
    valid_df = to_silver(validated_df.filter("reasons = ''").drop("reasons"))
    run_concurrently(
        silver.spark,
        [
            partial(add_delivery, valid_df, silver, delivery),
            partial(
                add_delivery, validated_df.filter("reasons <> ''"), quarantine, delivery
            ),
        ],
    )


def cast_column(rows: DataFrame, column: str, data_type: str) -> DataFrame:
    """Cast one column for a consumer that needs another type, and log the resulting schema."""
    cast_df = rows.withColumn(column, F.col(column).cast(data_type))
    log.info(
        "Schema with %s as %s: %s", column, data_type, cast_df.schema.simpleString()
    )
    return cast_df
