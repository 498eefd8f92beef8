"""Corpus-wide exact substring deduplication, using a suffix array built per bucket.

A *window* is the first ``min_bytes`` of a suffix. Spark buckets suffixes by their window's
minimizer, the q-gram with the lowest hash. Identical windows share a minimizer, as do long runs of
adjacent suffixes, which are therefore shuffled as one *segment* of text. Only segments that share a
bucket are fetched, and each task sorts its suffixes by bucket-pointer refinement.

A bucket that is too large for a task is re-bucketed with longer q-grams. At the last level q is the
window size, so buckets hold only identical windows, which are deduplicated before the shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.packed import PackedTexts, RangeHashes, change_mask
from starmart.llm.rows import coalesce_empty, materialize_to_scratch, text_key
from starmart.llm.suffix_sort import find_repeated_ranges
from starmart.llm.workers import iter_block_slices, map_batches
from starmart.operators.lookup import lookup
from starmart.session import shuffle_partitions

BUCKET_BYTES = 1 << 20

# Q-gram size at each bucketing level, as a fraction of the window size.
_QGRAM_FRACTIONS = (0.2, 0.64, 0.92, 1.0)

# Maximum number of windows per overlapping piece of a long text, and per segment of periodic text.
_PIECE_WINDOWS = 1 << 16
_SEGMENT_WINDOWS = 1 << 10

_SCAN_BYTES, _SORT_BYTES = 1 << 16, 1 << 17
_POSITION_BITS = np.uint64(24)
_SPAN_SCHEMA = "key binary, start long, end long"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _split_into_segments(
    pieces: Sequence[bytes], window_size: int, qgram_size: int
) -> dict[str, np.ndarray]:
    """Split pieces by minimizer. ``recurs`` flags segments with multiple minimizer positions."""
    packed = PackedTexts.of_bytes(pieces)
    qgram_hashes = RangeHashes(packed.units).sliding(qgram_size)
    sort_keys = qgram_hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(qgram_hashes), dtype=np.uint64
    )
    minimizers = _sliding_minimum(sort_keys, window_size - qgram_size + 1)

    is_run_start = change_mask(minimizers)
    is_run_start[packed.breaks[:-1] + 1] = True
    starts = np.flatnonzero(is_run_start[1:]) + 1
    piece_ids = np.searchsorted(packed.breaks, starts) - 1
    in_bounds = starts + window_size <= packed.breaks[piece_ids + 1]
    starts = starts[in_bounds]
    piece_ids = piece_ids[in_bounds]
    bucket = qgram_hashes[minimizers[starts] & ~(~np.uint64(0) << _POSITION_BITS)]
    offset = starts - packed.breaks[piece_ids] - 1

    first_runs = np.flatnonzero(
        change_mask(bucket)
        | change_mask(piece_ids)
        | change_mask(offset // _SEGMENT_WINDOWS)
    )
    next_starts = np.append(starts[first_runs][1:], len(packed.units))
    ends = np.minimum(
        next_starts + window_size - 1, packed.breaks[piece_ids[first_runs] + 1]
    )
    return {
        "row": piece_ids[first_runs],
        "offset": offset[first_runs],
        "length": ends - starts[first_runs],
        "bucket": bucket[first_runs].view(np.int64),
        "recurs": np.diff(first_runs, append=len(starts)) > 1,
    }


def _build_segments(pieces: DataFrame, window_size: int, qgram_size: int) -> DataFrame:
    """Compute the position and bucket of each segment.

    Identical segments within a batch are flagged ``copied``, meaning all of their windows repeat.
    Only one of them is ``needed`` for comparison, which keeps common passages out of the shuffle.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            contents, parts = batch["content"].to_pylist(), []
            for block in iter_block_slices(batch["content"], _SCAN_BYTES):
                parts.append(
                    _split_into_segments(contents[block], window_size, qgram_size)
                )
                parts[-1]["row"] += block.start
            segments = {
                name: np.concatenate([part[name] for part in parts])
                for name in parts[0]
            }

            _, bucket_ids, bucket_sizes = np.unique(
                segments["bucket"], return_inverse=True, return_counts=True
            )
            candidates = np.flatnonzero(bucket_sizes[bucket_ids] > 1)
            locations = zip(
                *(
                    segments[name][candidates].tolist()
                    for name in ("row", "offset", "length")
                )
            )
            canonical_ids = np.arange(len(bucket_ids))
            seen = {}
            for segment_id, (row, offset, length) in zip(
                candidates.tolist(), locations
            ):
                content = contents[row][offset : offset + length]
                canonical_ids[segment_id] = seen.setdefault(content, segment_id)
            yield segments | {
                "key": batch["key"].take(segments["row"]),
                "origin": batch["origin"].take(segments["row"]),
                "copied": np.bincount(canonical_ids)[canonical_ids] > 1,
                "needed": canonical_ids == np.arange(len(canonical_ids)),
            }

    schema = (
        "key binary, origin long, offset int, length int, bucket long, "
        "recurs boolean, copied boolean, needed boolean"
    )
    return map_batches(pieces, segment_batches, schema)


def _fetch_candidate_segments(segments: DataFrame, pieces: DataFrame) -> DataFrame:
    """Fetch the content of segments whose bucket may contain a repeat not yet detected."""
    canonical_segments = segments.filter("needed")
    is_candidate = ((F.count("*") > 1) | F.max("recurs")) & ~F.min("copied")
    buckets = (
        canonical_segments.groupBy("bucket")
        .agg(F.sum("length").alias("bucket_bytes"), is_candidate.alias("contested"))
        .filter("contested")
    )
    candidates_by_piece = (
        lookup(
            canonical_segments,
            materialize_to_scratch(buckets.drop("contested")),
            "bucket",
            "inner",
        )
        .groupBy("key", "origin")
        .agg(
            F.collect_set(F.struct("offset", "length", "bucket", "bucket_bytes")).alias(
                "wanted"
            )
        )
    )
    return (
        pieces.join(materialize_to_scratch(candidates_by_piece), ["key", "origin"])
        .select("key", "origin", "content", F.inline(F.sort_array("wanted")))
        .select(
            "bucket",
            "bucket_bytes",
            "key",
            (F.col("origin") + F.col("offset")).alias("origin"),
            F.substring("content", F.col("offset") + 1, "length").alias("content"),
        )
    )


def _batch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Batch (bucket, key, origin, content) rows to amortize sorting, without splitting buckets."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    buffer, buffer_bytes = [], 0
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        for row in bucket_rows:
            buffer.append(row)
            buffer_bytes += len(row[-1])
        if buffer_bytes >= _SORT_BYTES:
            yield buffer
            buffer, buffer_bytes = [], 0
    if buffer:
        yield buffer


def _find_repeats_in_buckets(segments: DataFrame, window_size: int) -> DataFrame:
    """Find the repeated spans within each bucket of segments."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for rows in _batch_by_bucket(batches):
            counts = Counter(row[-1] for row in rows)
            spans = [
                (key, origin, origin + len(text))
                for _, key, origin, text in rows
                if counts[text] > 1
            ]
            unresolved_buckets = {row[0] for row in rows if counts[row[-1]] == 1}
            location_by_text = {
                text: (key, origin)
                for bucket, key, origin, text in rows
                if bucket in unresolved_buckets
            }
            if location_by_text:
                locations = list(location_by_text.values())
                ranges = (
                    column.tolist()
                    for column in find_repeated_ranges(
                        list(location_by_text), window_size
                    )
                )
                for segment_id, start, end in zip(*ranges):
                    key, origin = locations[segment_id]
                    spans.append((key, origin + start, origin + end))
            if spans:
                yield dict(zip(("key", "start", "end"), zip(*spans)))

    partitioned = (
        segments.select("bucket", "key", "origin", "content")
        .repartition(shuffle_partitions(segments.sparkSession), "bucket")
        .sortWithinPartitions("bucket")
    )
    return map_batches(partitioned, find_spans, _SPAN_SCHEMA)


def _find_repeated_spans(
    texts: DataFrame, window_size: int, bucket_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans that together cover every repeated window."""
    origins = F.sequence(
        F.lit(0), F.length("content") - window_size, F.lit(_PIECE_WINDOWS)
    )
    piece = F.substring(
        "content", F.col("origin") + 1, _PIECE_WINDOWS + window_size - 1
    )
    pieces = (
        texts.filter(F.length("content") >= window_size)
        .select("key", "content", F.explode(origins).alias("origin"))
        .select("key", F.col("origin").cast("long"), piece.alias("content"))
    )
    span_dfs = []
    for qgram_size in sorted(
        {max(1, round(fraction * window_size)) for fraction in _QGRAM_FRACTIONS}
    ):
        segments = materialize_to_scratch(
            _build_segments(pieces, window_size, qgram_size)
        )
        span_dfs.append(
            segments.filter("copied").selectExpr(
                "key", "origin + offset AS start", "origin + offset + length AS end"
            )
        )
        candidates = materialize_to_scratch(_fetch_candidate_segments(segments, pieces))
        is_oversized = (F.col("bucket_bytes") > bucket_bytes) & F.lit(
            qgram_size < window_size
        )
        span_dfs.append(
            materialize_to_scratch(
                _find_repeats_in_buckets(candidates.filter(~is_oversized), window_size)
            )
        )
        pieces = candidates.filter(is_oversized).select("key", "origin", "content")
        if pieces.isEmpty():
            break
    return reduce(DataFrame.unionByName, span_dfs)


def _merge_spans(spans: Sequence[dict]) -> list[dict]:
    merged: list[dict] = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(text: bytes, spans: Sequence[dict]) -> bytes:
    starts = [span["start"] for span in spans]
    ends = [span["end"] for span in spans]
    return b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )


def _remove_spans_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        texts = batch["content"].to_pylist()
        removed = [_merge_spans(spans or []) for spans in batch["spans"].to_pylist()]
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": [len(text) for text in texts],
            "removed": removed,
            "remainder": list(map(_remove_spans, texts, removed)),
        }


def remove_repeats(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 200,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (UTF-8 offsets, end exclusive)
    and the ``remainder`` for each row. The remainder is binary because a span may end inside a
    character. Repeats within a document count, even overlapping ones, and all occurrences are
    removed. Matches never cross documents. ``bucket_bytes`` limits task memory and does not affect
    the result.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Ids are passed
    through, so they may be null or non-unique; duplicate rows count as repeats of one another.
    Other columns are ignored, and empty input produces empty output.
    """
    doc_id = F.col(id_col).cast("long")
    texts = documents.select(
        doc_id.alias("doc_id"),
        text_key(
            F.concat_ws(":", coalesce_empty(doc_id.cast("string")), text_col)
        ).alias("key"),
        coalesce_empty(text_col).cast("binary").alias("content"),
    )
    spans = (
        _find_repeated_spans(texts, min_bytes, bucket_bytes)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, remainder binary"
    return map_batches(
        texts.join(materialize_to_scratch(spans), "key", "left").drop("key"),
        _remove_spans_from_batches,
        schema,
    )
