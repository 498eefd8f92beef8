"""Detect benchmark items in a corpus, even when their numbers, names or units were changed.

Both sides are normalised to templates, and short token windows are joined on their hashes. Windows
with the same offset between document and item position form an *alignment*. Its substitutions count
only if they are consistent: a name or number gets the same replacement everywhere, and distinct
values stay distinct.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.bloom import BloomFilter
from starmart.llm.packed import offsets
from starmart.llm.rows import (
    join_text_results,
    coalesce_empty,
    materialize_to_scratch,
    text_key,
    temp_column_name,
)
from starmart.llm.templates import Tokens
from starmart.llm.workers import iter_block_slices, map_batches
from starmart.operators.lookup import lookup


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding that a document contains a benchmark item.

    Matching windows must cover ``min_coverage`` of the item's tokens, or ``enough_tokens`` of them.
    An item shorter than a window is matched in full, unless it has fewer than ``shortest_item``
    tokens, in which case it is skipped to avoid chance matches. ``min_consistency`` allows for
    numbers that happen to be equal on one side only.
    """

    window: int = 8
    shortest_item: int = 5
    min_coverage: float = 0.7
    enough_tokens: int = 13
    min_consistency: float = 0.8


def _keyed_texts(df: DataFrame, text_col: str) -> DataFrame:
    text = F.make_valid_utf8(coalesce_empty(text_col))
    return df.select(text_key(text_col).alias("key"), text.alias("text"))


def _extract_windows(
    texts: DataFrame, widths: Sequence[int], bloom_filter: BloomFilter | None
) -> DataFrame:
    """Return the template windows that pass the Bloom filter, with the values of their ``slots``.

    Without a filter, the texts are treated as the benchmark items to search for.
    """

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in (
            batch[block]
            for batch in batches
            for block in iter_block_slices(batch["text"])
        ):
            tokens = Tokens(chunk["text"].to_pylist())
            views = (
                (width, view)
                for width in widths
                for view in tokens.windows(width, sought=bloom_filter is None)
            )
            for width, view in views:
                candidates = (
                    bloom_filter.passing(view.hashes)
                    if bloom_filter
                    else np.arange(len(view.hashes))
                )
                if not len(candidates):
                    continue
                starts = view.starts[candidates]
                text_indices = tokens.text[starts]
                token_indices = starts[:, None] + np.arange(width)
                is_slot = view.hidden[token_indices]
                yield {
                    "key": chunk["key"].take(text_indices),
                    "template": view.hashes[candidates].view(np.int64),
                    "position": starts - tokens.bounds[text_indices],
                    "slots": pa.ListArray.from_arrays(
                        offsets(is_slot.sum(axis=1)),
                        tokens.values[token_indices[is_slot]].view(np.int64),
                    ),
                    "width": np.full(len(starts), width),
                    "n_tokens": np.diff(tokens.bounds)[text_indices],
                }

    schema = "key binary, template long, position int, slots array<long>, width int, n_tokens int"
    return map_batches(texts, generate_windows, schema)


def _slot_consistency(slot_pairs: Column) -> Column:
    """Score the distinct (item value, document value) pairs: 1 if one-to-one, otherwise lower."""
    distinct_counts = (
        F.size(F.array_distinct(slot_pairs[side])) for side in ("item_slots", "slots")
    )
    return F.coalesce(
        F.try_divide(F.least(*distinct_counts), F.size(slot_pairs)), F.lit(1.0)
    )


def _find_overlaps(matches: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return the (document text, item text) pairs whose matching windows meet a coverage threshold."""
    group_cols = ("key", "item_key", "n_tokens", "width")
    is_verbatim = F.col("item_slots") == F.col("slots")
    slot_pairs = F.array_distinct(
        F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))
    )
    alignments = matches.groupBy(
        *group_cols, F.col("position") - F.col("item_position")
    ).agg(
        F.collect_set("item_position").alias("matched"),
        F.collect_set(F.when(is_verbatim, F.col("item_position"))).alias("verbatim"),
        (_slot_consistency(slot_pairs) >= config.min_consistency).alias("consistent"),
    )

    def count_covered_tokens(starts: Column) -> Column:
        starts = F.array_distinct(F.flatten(F.collect_set(starts)))
        positions = F.transform(
            starts, lambda start: F.sequence(start, start + F.col("width") - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    covered = F.col("covered")
    return (
        alignments.groupBy(*group_cols)
        .agg(
            count_covered_tokens(F.expr("if(consistent, matched, verbatim)")).alias(
                "covered"
            ),
            count_covered_tokens(F.col("verbatim")).alias("verbatim"),
        )
        .withColumn("coverage", covered / F.col("n_tokens"))
        .filter(
            (F.col("coverage") >= config.min_coverage)
            | (covered >= config.enough_tokens)
        )
        .selectExpr(
            "key", "item_key", "coverage", "covered > verbatim AS reparameterised"
        )
    )


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    output: str = "benchmark_items",
    config: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Add or replace the ``output`` column, listing the benchmark items found in each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matches are sorted by item id and include
    the item's token ``coverage`` and whether it was ``reparameterised``. Document windows are
    pre-filtered map-side with a Bloom filter built from the benchmark.

    The result depends only on the full text, so ids may be null and duplicate rows get the same
    result. Null or empty documents and items never match, a duplicated item is listed once, and
    different items with identical text are all listed. An empty benchmark produces no matches.
    """
    items = _keyed_texts(benchmark, "text").distinct()
    item_windows = materialize_to_scratch(
        _extract_windows(items, range(config.shortest_item, config.window + 1), None)
        .filter(F.col("width") == F.least("n_tokens", F.lit(config.window)))
        .withColumnsRenamed(
            {name: f"item_{name}" for name in ("key", "position", "slots")}
        )
    )
    widths = [row.width for row in item_windows.select("width").distinct().collect()]
    bloom_filter = BloomFilter.of(item_windows.select("template"))
    doc_windows = _extract_windows(
        _keyed_texts(documents, text_col), widths, bloom_filter
    )
    doc_windows = materialize_to_scratch(
        doc_windows.drop("width", "n_tokens").distinct()
    )

    overlaps = materialize_to_scratch(
        _find_overlaps(lookup(doc_windows, item_windows, "template", "inner"), config)
    )
    item_ids = benchmark.select(
        text_key("text").alias("item_key"), "item_id"
    ).distinct()
    matched_items = F.collect_list(F.struct("item_id", "coverage", "reparameterised"))
    findings = materialize_to_scratch(
        lookup(overlaps, item_ids, "item_key", "inner")
        .groupBy("key")
        .agg(F.sort_array(matched_items).alias("finding"))
    )
    return join_text_results(documents, text_col, findings, output, F.array())


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    config: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Return, unchanged, the rows for which ``find_benchmark_items`` finds no match."""
    matches_col = temp_column_name()
    annotated_df = find_benchmark_items(
        documents, benchmark, text_col, matches_col, config
    )
    return annotated_df.filter(F.size(matches_col) == 0).drop(matches_col)
