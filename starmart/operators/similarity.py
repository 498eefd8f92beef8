"""Similarity self-join that finds all text pairs at edit distance 1 or 2 without a cross join.

Each text is split into six segments. Two edits affect at most two segments, so the other four
appear unchanged, at known offsets, in the other text. Each text is therefore indexed by a blocking
key (a hash) for every combination of four segments, and probes the keys under which a match of
equal or shorter length would be indexed.

Texts in the same bucket can only differ in the two excluded segments, called the remainder.
Oversized buckets, such as those caused by a common legal suffix, are split by applying the same
scheme to the remainders until no bucket is oversized. There are no false negatives.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import lookup
from starmart.operators.stack import union_all
from starmart.session import shuffle_partitions
from starmart.sources.scratch import materialize

MAX_EDITS = 2
NUM_SEGMENTS = 6

# Buckets with up to this many indexed texts are compared directly; larger ones are split further.
MAX_BUCKET_SIZE = 64


class EditPattern(NamedTuple):
    """Two edited segments, with the length delta of the first (shift) and of both (growth)."""

    first: int
    second: int
    shift: int = 0
    growth: int = 0


# A deletion followed by an insertion is covered by symmetry: from the other text's side, the
# insertion comes first. Adjacent segments have no characters between them to shift.
_NONADJACENT_LENGTH_DELTAS = ((0, 0), (1, 0), (0, 1), (1, 1), (1, 2))
_ADJACENT_LENGTH_DELTAS = ((0, 0), (0, 1), (0, 2))

_INDEX_PATTERNS = [
    EditPattern(first, second) for first, second in combinations(range(NUM_SEGMENTS), 2)
]
_PROBE_PATTERNS = [
    EditPattern(first, second, shift, growth)
    for first, second in combinations(range(NUM_SEGMENTS), 2)
    for shift, growth in (
        _ADJACENT_LENGTH_DELTAS if second == first + 1 else _NONADJACENT_LENGTH_DELTAS
    )
]


def _generate_blocking_keys(df: DataFrame, patterns: list[EditPattern]) -> DataFrame:
    """For each pattern, hash the unedited segments into ``hash`` and leave the others in ``rest``.

    ``size`` is the length of the indexed text a pattern targets and determines the segment offsets.
    """

    def segment_start_expr(segment: str) -> str:
        return f"CAST(({segment}) * size DIV {NUM_SEGMENTS} AS int)"

    def substring_expr(start: str, end: str) -> str:
        return f"substr(rest, {start} + 1, {end} - {start})"

    pattern_structs = ", ".join(f"struct{tuple(pattern)}" for pattern in patterns)
    unedited_exprs = (
        substring_expr("0", "from_1"),
        substring_expr("to_1", "from_2"),
        substring_expr("to_2", "own_size"),
    )
    return (
        df.selectExpr("id", "hash", "rest", "length(rest) AS own_size")
        .selectExpr(
            "*",
            f"inline(array({pattern_structs})) AS ({', '.join(EditPattern._fields)})",
        )
        .selectExpr("*", "own_size - growth AS size")
        .selectExpr(
            "*",
            f"{segment_start_expr('first')} AS from_1",
            f"{segment_start_expr('first + 1')} + shift AS to_1",
            f"{segment_start_expr('second')} + shift AS from_2",
            f"{segment_start_expr('second + 1')} + growth AS to_2",
        )
        .filter("size >= 0 AND from_2 <= to_2")
        .selectExpr(
            "id",
            f"xxhash64(hash, size, first, second, {', '.join(unedited_exprs)}) AS hash",
            f"concat({substring_expr('from_1', 'to_1')}, {substring_expr('from_2', 'to_2')}) AS rest",
            "size",
        )
    )


def _match_within_buckets(probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return id pairs ``a < b`` that share a hash and whose remainders are within ``MAX_EDITS``."""
    # Force a sort-merge join: Spark underestimates the exploded size and might broadcast this side.
    candidates_df = index_df.selectExpr(
        "hash", "id AS other_id", "rest AS other_rest"
    ).hint("merge")
    return (
        probe_df.join(candidates_df, "hash")
        .filter(f"id <> other_id AND levenshtein(rest, other_rest, {MAX_EDITS}) >= 0")
        .selectExpr("least(id, other_id) AS a", "greatest(id, other_id) AS b")
    )


def _generate_candidate_pairs(texts_df: DataFrame, max_bucket_size: int) -> DataFrame:
    # Key generation explodes the row count, so repartition first even if the input is small.
    repartitioned_df = texts_df.repartition(
        shuffle_partitions(texts_df.sparkSession), "id"
    )
    index_df = probe_df = repartitioned_df.selectExpr(
        "id", "0L AS hash", "text AS rest"
    )
    pair_dfs = []
    while True:
        index_df, probe_df = _generate_blocking_keys(
            index_df, _INDEX_PATTERNS
        ), _generate_blocking_keys(probe_df, _PROBE_PATTERNS)
        # Once segments are single characters, texts that share a hash are true matches.
        bucket_sizes_df = (
            index_df.filter(F.col("size") > NUM_SEGMENTS).groupBy("hash").count()
        )
        hot_keys_df = materialize(
            bucket_sizes_df.filter(F.col("count") > max_bucket_size).select("hash")
        )
        if hot_keys_df.isEmpty():
            return union_all(
                [*pair_dfs, _match_within_buckets(probe_df, index_df)]
            ).distinct()
        pair_dfs.append(
            _match_within_buckets(
                *(
                    lookup(df, hot_keys_df, "hash", "anti")
                    for df in (probe_df, index_df)
                )
            )
        )
        index_df = materialize(lookup(index_df, hot_keys_df, "hash", "semi"))
        probe_df = materialize(lookup(probe_df, hot_keys_df, "hash", "semi"))


def find_similar_texts(
    texts_df: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return similar pairs ``text_a < text_b`` and their edit ``distance`` from a one-column input."""
    distinct_df = texts_df.toDF("text").dropna().distinct()
    texts_with_ids_df = materialize(
        distinct_df.withColumn("id", F.monotonically_increasing_id())
    )
    return (
        _generate_candidate_pairs(texts_with_ids_df, max_bucket_size)
        .join(texts_with_ids_df.toDF("one", "a"), "a")
        .join(texts_with_ids_df.toDF("other", "b"), "b")
        .selectExpr("least(one, other) AS text_a", "greatest(one, other) AS text_b")
        .withColumn("distance", F.levenshtein("text_a", "text_b", MAX_EDITS))
        .filter("distance > 0")
    )
