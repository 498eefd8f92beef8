"""Skew-aware joins between a large DataFrame and lookup tables of any size.

A table below the session's broadcast threshold is broadcast. A larger one uses a shuffle join,
with each hot key salted across a number of tasks proportional to its share of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import shuffle_partitions
from starmart.sources.scratch import materialize

# Fraction of rows sampled to detect hot keys. Sampling only affects which task joins a row:
# every row is joined, and the result is the same whichever keys are flagged as hot.
SKEW_SAMPLE_FRACTION = 0.01

# A key is hot if its rows would fill this fraction of an average shuffle partition.
HOT_KEY_TASK_FRACTION = 0.5

# Several small salt buckets per task keep the load even when two hash to the same partition.
SALTS_PER_TASK = 8

# Helper columns, with a random suffix to avoid colliding with the caller's columns.
_ORIGIN, _SALT = (f"_{name}_{uuid4().hex[:8]}" for name in ("origin", "salt"))

# KeyFrequencies maps each hot key's hash to its fraction of the rows; HotKeys has one per column.
KeyFrequencies = Mapping[int, float]
HotKeys = Mapping[str, KeyFrequencies]


@dataclass(frozen=True)
class Lookup:
    """An equi-join to ``table`` on the ``on`` columns, with an optional ``where`` condition.

    ``how`` is "left", "inner", "semi" or "anti". With ``null_safe``, null matches null. Pass known
    ``hot`` keys to skip the scan that detects them.
    """

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    null_safe: bool = False
    where: Column | None = None
    hot: KeyFrequencies | None = None


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table's size is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark knows the size of files. It does not count on filters or aggregates to shrink them, so
    materialize a table that is much smaller than its input.
    """
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)) <= threshold


def _find_hot_keys(
    df: DataFrame, join_keys: Sequence[Sequence[str]]
) -> list[KeyFrequencies]:
    """Find, in one pass, the values of each join key that would fill at least half a partition.

    There are at most two such values per partition, which bounds the rows collected to the driver.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    hashes = F.array(*(F.xxhash64(*key) for key in join_keys))
    top_counts = (
        df.sample(SKEW_SAMPLE_FRACTION, seed=0)
        .select(F.posexplode(hashes).alias("key", "hash"))
        .groupingSets([["key", "hash"], ["key"]], "key", "hash")
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_first("hash"))
        .take(len(join_keys) * (2 * num_partitions + 1))
    )
    sample_sizes = {
        key_index: count
        for key_index, key_hash, count in top_counts
        if key_hash is None
    }
    hot_keys: list[dict[int, float]] = [{} for _ in join_keys]
    for key_index, key_hash, count in top_counts:
        if (
            key_hash is not None
            and num_partitions * count / sample_sizes[key_index]
            >= HOT_KEY_TASK_FRACTION
        ):
            hot_keys[key_index][key_hash] = count / sample_sizes[key_index]
    return hot_keys


def _salt_count(
    key_types: Mapping[str, str], frequencies: KeyFrequencies, num_partitions: int
) -> Column:
    """Return the number of salt buckets for each row's key: 1 unless the key is hot.

    Hashes depend on the data type, so both sides of the join cast their keys to the same types.
    """
    key_sql = ", ".join(
        f"try_cast(`{column}` AS {dtype})" for column, dtype in key_types.items()
    )
    hashes = ", ".join(f"{key_hash}L" for key_hash in frequencies)
    counts = {
        key_hash: math.ceil(share * num_partitions * SALTS_PER_TASK)
        for key_hash, share in frequencies.items()
    }
    entries = ", ".join(f"{key_hash}L, {count}" for key_hash, count in counts.items())
    return F.expr(
        f"if(xxhash64({key_sql}) IN ({hashes}), map({entries})[xxhash64({key_sql})], 1)"
    )


def _join(df: DataFrame, join: Lookup) -> DataFrame:
    right_keys = {column: f"_their_{column}" for column in join.on}
    equality_op = "<=>" if join.null_safe else "="
    keys_match = F.expr(
        " AND ".join(
            f"`{left}` {equality_op} `{right}`" for left, right in right_keys.items()
        )
    )
    condition = keys_match if join.where is None else keys_match & join.where
    table = join.table.withColumnsRenamed(right_keys)
    return df.join(table, condition, join.how).drop(*right_keys.values())


def _salted_join(df: DataFrame, join: Lookup, frequencies: KeyFrequencies) -> DataFrame:
    """Join with salting: each hot-key row gets one salt, and lookup rows are replicated to all."""
    if not frequencies:
        return _join(df, join)
    key_types = dict(df.select(*join.on).dtypes)
    num_salts = _salt_count(key_types, frequencies, shuffle_partitions(df.sparkSession))
    table = join.table.withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    salted = df.withColumn(_SALT, F.pmod(_ORIGIN, num_salts))
    return _join(salted, replace(join, table=table, on=[*join.on, _SALT])).drop(_SALT)


def lookup_all(df: DataFrame, joins: Sequence[Lookup]) -> DataFrame:
    """Apply joins that do not depend on one another.

    Tables too large to broadcast share one extra pass over the key columns to detect skew.
    """
    broadcast_joins, shuffle_joins = [], []
    for join in joins:
        (broadcast_joins if fits_broadcast(join.table) else shuffle_joins).append(join)

    # Run shuffle joins first, while the rows are still narrow.
    if shuffle_joins:
        hot_keys = [join.hot for join in shuffle_joins]
        if None in hot_keys:
            hot_keys = _find_hot_keys(df, [join.on for join in shuffle_joins])
        # Salts derive from the input partition id, so exact duplicates are spread too. They do not
        # depend on row order, so a retried task sends each row to the same partition as before.
        if any(hot_keys):
            key_hash = F.hash(*sorted({column for join in joins for column in join.on}))
            df = df.withColumn(
                _ORIGIN, key_hash.cast("bigint") + F.spark_partition_id()
            )
        for join, frequencies in zip(shuffle_joins, hot_keys):
            df = _salted_join(df, join, frequencies)
        df = df.drop(_ORIGIN)
    for join in broadcast_joins:
        df = _join(df, replace(join, table=F.broadcast(join.table)))
    return df


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join ``df`` to one table; see ``Lookup`` for the options."""
    join_keys = [on] if isinstance(on, str) else on
    return lookup_all(df, [Lookup(table, join_keys, how, null_safe, where)])


def lookup_each(
    df: DataFrame, tables: Mapping[str, DataFrame], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left-join one table per key column."""
    joins = [
        Lookup(table, [key], hot=(hot_keys or {}).get(key))
        for key, table in tables.items()
    ]
    return lookup_all(df, joins)


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join two DataFrames on null-safe keys. Both have one row per group, so no key is hot."""
    return _join(left, Lookup(right, keys, null_safe=True))


def prefilter_by_keys(table: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``table``, keeping at least the rows whose key occurs in ``df``.

    If the table is too large to broadcast but the keys are not, as with a daily batch against
    years of history, a broadcast semi-join filters it during the scan. This keeps a later join
    from shuffling the whole table.
    """
    if fits_broadcast(table):
        return table
    keys = materialize(df.select(key).distinct())
    return (
        materialize(lookup(table, keys, key, "semi")) if fits_broadcast(keys) else table
    )
