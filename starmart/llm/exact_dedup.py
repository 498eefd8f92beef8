"""Exact deduplication against a persistent index of the texts seen so far."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.rows import coalesce_empty, materialize_to_scratch, temp_column_name
from starmart.operators.lookup import lookup
from starmart.session import shuffle_partitions
from starmart.sources import files

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_SPACE = r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]"


def text_digest(text: Column | str) -> Column:
    """Return a text's SHA-256 with whitespace runs collapsed to one space. Null counts as empty."""
    return F.unhex(
        F.sha2(F.regexp_replace(coalesce_empty(text), _IRREGULAR_SPACE, " "), 256)
    )


class DigestIndex:
    """An index with one row per distinct text ever added: its digest and the retained document's id.

    The index is a Parquet table at ``location``, bucketed and sorted by digest. Each batch is
    joined against it bucket by bucket, so the index is never shuffled or rewritten. ``buckets``
    is fixed when the index is created and defaults to the session's shuffle partitions. Concurrent
    writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, location: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        location = files.qualify_path(spark, location)
        buckets_path = f"{location}/buckets.txt"
        if not files.exists(spark, buckets_path):
            files.create_text(
                spark, buckets_path, str(buckets or shuffle_partitions(spark))
            )
        self.buckets = int(files.read_text(spark, buckets_path))
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"The index at {location} has {self.buckets} buckets, not {buckets}."
            )
        self.table = f"digest_index_{sha256(location.encode()).hexdigest()[:16]}"
        files.make_folder(spark, f"{location}/digests")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
            " LOCATION {folder}",
            folder=f"{location}/digests",
        )

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return df.join(self.read().hint("merge"), "digest", "left_anti")

    def add(
        self,
        documents: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        instalments: int = 1,
    ) -> DataFrame:
        """Append a batch's new texts to the index and flag which of its rows are kept.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (rows with that text in this batch), ``kept``
        and ``digest``. For each text, the document with the smallest id in the earliest batch is
        kept; null ids sort last. Of rows with the same id and text, one is kept. Null and empty
        texts are treated as equal, other columns are ignored, and an empty batch is a no-op.

        Adding a batch is idempotent, so an interrupted load can simply be retried. A large batch
        can be appended in ``instalments`` of ascending id ranges, each committed separately.
        """
        digests_df = materialize_to_scratch(
            documents.select(
                F.col(id_col).cast("long").alias("doc_id"),
                text_digest(text_col).alias("digest"),
                F.monotonically_increasing_id().alias("row"),
            )
        )
        for chunk in _split_by_id_range(digests_df, instalments):
            # Materialise to avoid skew: Spark may otherwise join first and send all duplicates to one task.
            distinct_digests = materialize_to_scratch(
                chunk.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
            )
            new_digests = self.unseen(distinct_digests).repartition(
                self.buckets, "digest"
            )
            new_digests.write.insertInto(self.table)

        first_row = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row"))["row"]
        groups = digests_df.groupBy("digest").agg(
            F.count("*").alias("group_size"), first_row.alias("first_row")
        )
        groups = materialize_to_scratch(
            groups.join(self.read().hint("merge"), "digest")
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (
            F.col("row") == F.col("first_row")
        )
        return lookup(digests_df, groups, "digest").select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
        )

    def drop_copies(
        self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Add a batch to the index and return the rows that ``add`` keeps, with all their columns."""
        key_col = temp_column_name()
        rank_col = temp_column_name()

        def build_join_key(doc_id_col: str, digest: Column) -> Column:
            return F.concat_ws(":", F.base64(digest), F.col(doc_id_col).cast("long"))

        retained_df = self.add(documents, id_col, text_col).filter("kept")
        retained_keys = materialize_to_scratch(
            retained_df.select(build_join_key("doc_id", F.col("digest")).alias(key_col))
        )
        # Rows with the same id and digest may differ elsewhere, and a retry must keep the same row.
        other_cols = F.struct(documents.colRegex(f"`(?!{re.escape(text_col)}$).*`"))
        dedup_window = Window.partitionBy(key_col).orderBy(
            F.xxhash64(text_col, F.to_json(other_cols))
        )
        keyed_df = documents.withColumn(
            key_col, build_join_key(id_col, text_digest(text_col))
        )
        return (
            lookup(keyed_df, retained_keys, key_col, "semi")
            .withColumn(rank_col, F.row_number().over(dedup_window))
            .filter(F.col(rank_col) == 1)
            .drop(key_col, rank_col)
        )


def _split_by_id_range(df: DataFrame, num_chunks: int) -> list[DataFrame]:
    """Split the rows into id ranges of roughly equal row count, with null ids in the last."""
    probabilities = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = (
        sorted(set(df.approxQuantile("doc_id", probabilities, 0.01)))
        if probabilities
        else []
    )
    range_key = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("inf")))
    ranges = pairwise([float("-inf"), *boundaries, float("inf")])
    return [df.filter((range_key > low) & (range_key <= high)) for low, high in ranges]
