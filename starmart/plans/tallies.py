"""Silver statistics for the fact load, collected as observed metrics during the dimension loads."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starmart.functions.dates import period_of
from starmart.operators.lookup import HOT_KEY_TASK_FRACTION, HotKeys
from starmart.schema import DATE, DIMENSIONS, NATURAL_KEYS, Dimension
from starmart.session import get_observed_metrics, shuffle_partitions


class MemberStats:
    """Silver row counts per dimension member, plus daily sales checksums if ``checksums`` is set."""

    def __init__(self, silver: DataFrame, row_count: int, checksums: bool) -> None:
        self._silver = silver
        self._row_count = row_count
        self._checksums = checksums
        self._watched: dict[Dimension, Observation] = {}

    def members(self, dimension: Dimension) -> DataFrame:
        """Return pre-aggregated rows that produce the same dimension as silver.

        The caller must load the result so that its observation completes.
        """
        self._watched[dimension] = Observation()
        return self._groups(dimension).observe(
            self._watched[dimension], self._finding(dimension)
        )

    def hot_members(self) -> HotKeys:
        """Return each hot key's fraction of rows by natural key column, where it was observed."""
        hot_keys = {}
        for dimension in DIMENSIONS:
            if dimension != DATE and (hot_groups := self._noted(dimension)) is not None:
                hot_keys[dimension.natural_key] = row_fractions = Counter()
                for group in hot_groups:
                    row_fractions[group["member"]] += group["rows"] / self._row_count
        return hot_keys

    def quarter_checksums(self) -> dict[str, int]:
        """Return a checksum of each quarter's sales for change detection."""
        daily_stats = self._noted(DATE)
        if daily_stats is None:
            daily_stats = json.loads(
                self._groups(DATE).agg(self._finding(DATE)).first()[0]
            )
        checksums = Counter()
        for day in daily_stats:
            checksums[str(day["quarter"])] += day["checksum"]
        return dict(checksums)

    def _groups(self, dimension: Dimension) -> DataFrame:
        agg_exprs = [F.count("*").alias("rows")]
        if dimension.renameable and "ingested_at" in self._silver.columns:
            agg_exprs.append(F.max("ingested_at").alias("ingested_at"))
        if dimension == DATE:
            hash_columns = (*NATURAL_KEYS, "revenue", "units_sold")
            # xxhash64 skips nulls, so include a null indicator for each column.
            row_hash = (
                F.xxhash64(*hash_columns, *map(F.isnull, hash_columns))
                if self._checksums
                else F.lit(0)
            )
            agg_exprs.append(F.sum(row_hash.cast("decimal(20)")).alias("checksum"))
        return self._silver.groupBy(dimension.natural_key, *dimension.attributes).agg(
            *agg_exprs
        )

    def _finding(self, dimension: Dimension) -> Column:
        """Build the metric expression: one checksum per day, or at most two hot keys per task.

        Collecting into a set prevents duplicates from task retries.
        """
        if dimension == DATE:
            quarter = period_of(F.col(DATE.natural_key).try_cast("date")).alias(
                "quarter"
            )
            entry = F.struct(quarter, "checksum")
        else:
            rows_per_task = self._row_count / shuffle_partitions(
                self._silver.sparkSession
            )
            key_hash = F.xxhash64(dimension.natural_key).alias("member")
            is_hot = F.col("rows") >= HOT_KEY_TASK_FRACTION * rows_per_task
            entry = F.when(is_hot, F.struct(key_hash, *dimension.attributes, "rows"))
        return F.to_json(F.collect_set(entry)).alias("found")

    def _noted(self, dimension: Dimension) -> list[dict] | None:
        """Return the statistics observed for a dimension.

        Return None if the load was skipped, or if Spark pruned the observation because nothing
        changed.
        """
        metrics = (
            get_observed_metrics(self._watched[dimension])
            if dimension in self._watched
            else {}
        )
        return json.loads(metrics["found"]) if metrics else None
