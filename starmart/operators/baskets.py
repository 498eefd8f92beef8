"""Count item co-occurrences across baskets without enumerating each basket's pairs.

Given a 0/1 incidence matrix X with a row per basket and a column per item, the counts are X.T @ X.
Each task computes the product for its own baskets, and Spark sums the nonzero cells. Items are
split into blocks, so a task holds one tile of the result at a time regardless of the item count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import lookup
from starmart.operators.slices import number_rows
from starmart.session import run_concurrently, shuffle_partitions
from starmart.sources.scratch import materialize

# Items per block. At this size a tile of counts takes 8 MB.
TILE_ITEMS = 1024
BASKETS_PER_BATCH = 1024


def _build_tiles(
    indexed: DataFrame, basket_cols: Sequence[str], num_items: int, tile_size: int
) -> DataFrame:
    """Return a row per basket and ``tile`` it touches, with its item indices ``a`` and ``b``."""
    blocks = indexed.groupBy(
        *basket_cols, F.expr(f"number DIV {tile_size} AS block")
    ).agg(F.sort_array(F.collect_list("number")).alias("numbers"))
    if num_items <= tile_size:
        multi_item_baskets = blocks.filter("size(numbers) > 1")
        return multi_item_baskets.selectExpr(
            "0L AS tile", "numbers AS a", "numbers AS b"
        )
    # A basket has one row per block, so this self-join is small relative to the basket itself.
    left, right = (blocks.toDF(*basket_cols, f"block_{side}", side) for side in "ab")
    return (
        left.join(right, list(basket_cols))
        .filter("block_a <= block_b")
        .selectExpr(
            f"block_a * {math.ceil(num_items / tile_size)} + block_b AS tile", "a", "b"
        )
        .repartition(shuffle_partitions(indexed.sparkSession))
    )


def _count_cooccurrences(tiles: DataFrame, tile_size: int) -> DataFrame:
    """Count, per partition, the ``baskets`` containing each pair of item indices ``a < b``."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_boundaries = np.flatnonzero(np.diff(batch["tile"].to_numpy())) + 1
            starts = np.union1d(
                tile_boundaries, np.arange(0, len(batch), BASKETS_PER_BATCH)
            )
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield batch.slice(start, end - start)

    def build_incidence_matrix(baskets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        item_indices, columns = np.unique(
            baskets.flatten().to_numpy(), return_inverse=True
        )
        matrix = np.zeros((len(baskets), len(item_indices)), np.float32)
        matrix[
            np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy()),
            columns,
        ] = 1
        return item_indices, matrix

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile_chunks in groupby(
            iter_chunks(batches), lambda chunk: chunk["tile"][0].as_py()
        ):
            totals = np.zeros((tile_size, tile_size), np.int64)
            for chunk in tile_chunks:
                (a, matrix_a), (b, matrix_b) = build_incidence_matrix(
                    chunk["a"]
                ), build_incidence_matrix(chunk["b"])
                totals[np.ix_(a % tile_size, b % tile_size)] += (
                    matrix_a.T @ matrix_b
                ).astype(np.int64)
            rows, columns = np.nonzero(totals)
            cells = {
                "a": a[0] // tile_size * tile_size + rows,
                "b": b[0] // tile_size * tile_size + columns,
                "baskets": totals[rows, columns],
            }
            yield pa.record_batch(cells).filter(cells["a"] < cells["b"])

    # Baskets with similar first and last items share most items, so sorting keeps products small.
    sorted_tiles = tiles.sortWithinPartitions(
        "tile", F.array_min("a"), F.array_max("b")
    )
    return sorted_tiles.mapInArrow(count_pairs, "a bigint, b bigint, baskets bigint")


def pair_counts(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_baskets: int,
    tile: int = TILE_ITEMS,
) -> DataFrame:
    """Return pairs ``item_a < item_b`` found in at least ``min_baskets`` baskets, with lift."""
    basket_items = materialize(df.select(*basket_cols, item_col).distinct())
    # Prune items below the minimum support: they cannot be part of a frequent pair.
    frequent_items = (
        basket_items.groupBy(item_col).count().filter(F.col("count") >= min_baskets)
    )
    (item_index, num_items), num_baskets = run_concurrently(
        df.sparkSession,
        [
            lambda: number_rows(frequent_items, [item_col], "place"),
            basket_items.select(*basket_cols).distinct().count,
        ],
    )
    item_index = item_index.selectExpr("place - 1 AS number", item_col, "count")

    indexed = lookup(basket_items, item_index.drop("count"), item_col, "inner")
    pairs = (
        _count_cooccurrences(_build_tiles(indexed, basket_cols, num_items, tile), tile)
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("baskets_both"))
        .filter(F.col("baskets_both") >= min_baskets)
    )
    for side in "ab":
        pairs = pairs.join(
            item_index.toDF(side, f"item_{side}", f"baskets_{side}"), side
        )
    lift = f"double(baskets_both) * {num_baskets} / (double(baskets_a) * baskets_b) AS lift"
    return pairs.selectExpr(
        "item_a", "item_b", "baskets_both", "baskets_a", "baskets_b", lift
    )
