"""Streaming writes to plain Parquet folders, with exactly-once semantics from Spark's file sink."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.silver import to_silver
from starmart.session import settings_unless_set
from starmart.streaming.batches import Schedule

# Keep streaming state on disk in RocksDB instead of the JVM heap, and checkpoint only changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _start_parquet_sink(
    df: DataFrame, folder: str, schedule: Schedule
) -> StreamingQuery:
    return schedule.start(df.writeStream.format("parquet").option("path", folder))


def ingest_silver(bronze: DataFrame, folder: str, schedule: Schedule) -> StreamingQuery:
    """Append every bronze row to a silver folder, adding its model category and unit price."""
    return _start_parquet_sink(to_silver(bronze), folder, schedule)


def _deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side step, so it would otherwise shuffle every copy of a
    heavily duplicated row to a single task.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_keys = batch[key].dictionary_encode().indices.to_numpy()
            yield batch.take(np.unique(encoded_keys, return_index=True)[1])

    return df.mapInArrow(keep_first_per_key, df.schema)


def drop_redeliveries(
    bronze: DataFrame, folder: str, schedule: Schedule
) -> StreamingQuery:
    """Deduplicate on all columns except ``ingested_at`` and append each row's first occurrence.

    Duplicates can arrive arbitrarily late, so state is never evicted. The state store holds a
    SHA-256 digest instead of the full row, because remarks can be long.
    """
    row_json = F.to_json(
        F.struct(*(name for name in bronze.columns if name != "ingested_at"))
    )
    hashed_df = bronze.withColumn("digest", F.unhex(F.sha2(row_json, 256)))
    deduplicated_df = (
        _deduplicate_within_batches(hashed_df, "digest")
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    with settings_unless_set(bronze.sparkSession, LARGE_STATE_SETTINGS):
        return _start_parquet_sink(deduplicated_df, folder, schedule)
