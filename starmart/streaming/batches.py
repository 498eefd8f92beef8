"""Streaming reads from a landing folder and exactly-once micro-batch writes to tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart.schema import SALES_SCHEMA
from starmart.sources.scratch import scratch_scope
from starmart.sources.tables import VersionedTable
from starmart.sources.versions import Notes

log = logging.getLogger(__name__)


def read_sales_stream(
    spark: SparkSession,
    folder: str,
    schema: str = SALES_SCHEMA,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream Parquet files from a landing folder and its subfolders, reading each file once."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(
        folder, recursiveFileLookup=True
    )


def infer_landing_schema(spark: SparkSession, folder: str) -> str:
    """Return the landing files' merged schema as DDL, or ``SALES_SCHEMA`` if there are no files."""
    try:
        landing_df = spark.read.parquet(
            folder, mergeSchema=True, recursiveFileLookup=True
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return SALES_SCHEMA
    return landing_df.schema.toDDL()


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location, on shared storage, and trigger interval of a streaming query.

    If ``every`` is set (e.g. "5 minutes"), the query keeps running at that interval. Otherwise it
    processes all available data and stops.
    """

    checkpoint: str
    every: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, resuming from its checkpoint."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class Batch:
    """A micro-batch. On restart, Spark replays an unfinished batch with the same batch ID.

    Committing ``notes`` together with the data lets a load detect batches it has already applied.
    """

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def notes(self) -> Notes:
        """The commit metadata that marks this batch as applied to a table."""
        return {self.stream_id: self.number}

    def is_new_to(self, table: VersionedTable) -> bool:
        """Return whether this batch is newer than the last one the stream committed to the table."""
        return table.current.notes.get(self.stream_id, -1) < self.number

    def append_once(self, df: DataFrame, table: VersionedTable) -> None:
        """Append this batch's output idempotently, skipping it if it is already committed."""
        if self.is_new_to(table):
            table.append(df, self.notes)


def for_each_batch(
    stream_df: DataFrame, load_batch: Callable[[Batch], None], schedule: Schedule
) -> StreamingQuery:
    """Start a streaming query that calls ``load_batch`` on each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a new stream's batch 0 is not seen as a replay.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            load_batch(
                Batch(batch_df, f"stream {query_id or schedule.checkpoint}", batch_id)
            )
        log.info("Finished batch %d of the stream at %s", batch_id, schedule.checkpoint)

    return schedule.start(stream_df.writeStream.foreachBatch(process_batch))
