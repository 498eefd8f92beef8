"""Near-duplicate detection with MinHash LSH, without enumerating all pairs in a bucket.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Bucket representatives by LSH band. Buckets with the same minimum id are merged into a
   *neighbourhood*, so documents that collide in many bands are still compared only once or twice.
3. Partition each neighbourhood into *tiles* of bounded size. A task prefilters a tile's pairs by
   signature, verifies them on the full shingle sets, and emits the edges of a spanning forest.
4. For neighbourhoods with multiple tiles, run a second pass over pairs that have not been compared
   and are not yet connected. Large near-duplicate clusters are already connected and add no work.
   Groups that only share boilerplate are pruned, as their shared shingle counts rule out any edge.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starmart.llm.minhash import MinHash
from starmart.llm.rows import coalesce_empty, materialize_to_scratch, temp_column_name
from starmart.llm.stars import find_components
from starmart.llm.workers import iter_block_slices, map_batches
from starmart.operators.lookup import lookup
from starmart.session import shuffle_partitions

TILE_BYTES = 2 << 20

# Fixed overhead added to each member's text size, which caps the number of members per tile.
_MEMBER_BYTES = 2048

# Replicate one in this many members to a second tile to connect large clusters across tiles.
_BRIDGE_INTERVAL = 8


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                block_texts = batch["text"][block].to_pylist()
                shingle_sets = minhash.hashed_sets(block_texts)
                yield {
                    "doc_id": batch["doc_id"][block],
                    "weight": [len(text) + _MEMBER_BYTES for text in block_texts],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_digest": [
                        xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": list(
                        minhash.band_keys(minhash.signatures(shingle_sets))
                    ),
                }

    schema = "doc_id long, weight long, n_shingles long, set_digest binary, buckets array<long>"
    return map_batches(texts, sketch_batches, schema)


def _with_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                shingle_sets = minhash.hashed_sets(batch["text"][block].to_pylist())
                yield {
                    "doc_id": batch["doc_id"][block],
                    "signature": [
                        row.tobytes() for row in minhash.signatures(shingle_sets)
                    ],
                    "text": batch["text"][block],
                }

    return map_batches(
        texts, compute_signatures, "doc_id long, signature binary, text binary"
    )


def _build_neighbourhoods(representatives: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, keyed by the bucket's minimum id (``hub``)."""
    entries = representatives.select(
        "doc_id", "weight", F.explode("buckets").alias("bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("hub"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = lookup(
        entries, materialize_to_scratch(shared_buckets.drop("size")), "bucket", "inner"
    )
    return members.select("hub", "doc_id", "weight").distinct()


def _hash_partition_id(n_partitions_col: str, turn: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.col(n_partitions_col))


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    is_bridge = F.pmod(F.xxhash64("doc_id"), F.lit(_BRIDGE_INTERVAL)) == 0
    tile_ids = F.array(
        _hash_partition_id("n_tiles", 0),
        F.when(is_bridge, _hash_partition_id("n_tiles", 1)),
    )
    return members.select(
        "hub",
        F.explode(F.array_distinct(F.array_compact(tile_ids))).alias("tile"),
        "doc_id",
        F.col("doc_id").alias("label"),
    )


def _block_counts(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Find each neighbourhood's ``largest`` component and count the blocks for it and the rest."""
    weights = members.groupBy("hub", "label").agg(F.sum("weight").alias("weight"))
    counts = weights.groupBy("hub").agg(
        F.max(F.struct("weight", "label"))["label"].alias("largest"),
        F.ceil(F.max("weight") / tile_bytes).alias("n_inside"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_bytes).alias("n_outside"),
    )
    return materialize_to_scratch(counts.filter("n_outside > 0"))


def _filter_linkable_members(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members whose shingle overlap with all other components combined meets the threshold."""

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for sub_batch in (
            batch[block]
            for batch in batches
            for block in iter_block_slices(batch["text"])
        ):
            shingle_sets = [
                hashes.view(np.int64)
                for hashes in minhash.hashed_sets(sub_batch["text"].to_pylist())
            ]
            yield {
                "doc_id": sub_batch["doc_id"],
                "label": sub_batch["label"],
                "shingles": shingle_sets,
            }

    texts = members.select("doc_id", "label").distinct().join(candidates, "doc_id")
    doc_shingles = materialize_to_scratch(
        map_batches(
            texts, hash_shingles, "doc_id long, label long, shingles array<long>"
        )
    )
    entries = doc_shingles.selectExpr("*", "size(shingles) AS size").selectExpr(
        "doc_id", "label", "size", "explode(shingles) AS hash"
    )
    shingle_flags = entries.groupBy("hash").agg(
        (F.min("label") < F.max("label")).alias("is_shared")
    )
    linkable_docs = (
        lookup(
            entries,
            materialize_to_scratch(shingle_flags.filter("is_shared").select("hash")),
            "hash",
            "semi",
        )
        .groupBy("doc_id", "size")
        .count()
        .filter(F.col("count") >= F.col("size") * Decimal(str(minhash.threshold)))
    )
    return members.join(linkable_docs, "doc_id", "left_semi")


def _assign_remaining_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Assign tiles covering every pair with a member outside its neighbourhood's largest component.

    The largest component is hash-partitioned into the last blocks, and all other members into the
    first. A tile is a pair of blocks, at least one of which is outside the largest component.
    """
    in_largest = F.col("label") == F.col("largest")
    n_outside = F.col("n_outside")
    n_blocks = F.col("n_outside") + F.col("n_inside")
    block = F.when(in_largest, n_outside + _hash_partition_id("n_inside", 0)).otherwise(
        _hash_partition_id("n_outside", 0)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_largest, n_outside).otherwise(n_blocks) - 1
    )
    tile = F.least(block, "partner") * n_blocks + F.greatest(block, "partner")
    return (
        lookup(members, block_counts, "hub", "inner")
        .withColumn("partner", F.explode(paired_blocks))
        .select("hub", tile.alias("tile"), "doc_id", "label")
    )


def _links(tiles: DataFrame, candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return verified near-duplicate edges between component labels within each tile."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, tile in groupby(rows, itemgetter(0, 1)):
            _, _, labels, signatures, texts = zip(*tile)
            signature_matrix = np.frombuffer(b"".join(signatures), np.uint32).reshape(
                len(labels), -1
            )
            if edges := list(minhash.spanning_links(labels, signature_matrix, texts)):
                yield dict(zip(("low", "high"), zip(*edges)))

    tiled_candidates = (
        lookup(materialize_to_scratch(tiles), candidates, "doc_id", "inner")
        .select("hub", "tile", "label", "signature", "text")
        .repartition(shuffle_partitions(tiles.sparkSession), "hub", "tile")
        .sortWithinPartitions("hub", "tile", "label", "signature")
    )
    return map_batches(tiled_candidates, find_edges, "low long, high long")


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    relabelled = lookup(df, components.withColumnRenamed("node", "label"), "label")
    return relabelled.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )


def _find_remaining_edges(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, tile_bytes: int
) -> DataFrame:
    """Find edges between components that the initial tiling missed."""
    counts = _block_counts(members, tile_bytes)
    # Comparison is linear with one block outside the largest component. With more, prune first.
    expensive_hubs = counts.filter("n_outside > 1").select("hub")
    if not expensive_hubs.isEmpty():
        linkable_members = _filter_linkable_members(
            materialize_to_scratch(lookup(members, expensive_hubs, "hub", "semi")),
            candidates,
            minhash,
        )
        members = materialize_to_scratch(
            lookup(members, expensive_hubs, "hub", "anti").unionByName(linkable_members)
        )
        counts = _block_counts(members, tile_bytes)
    return _links(_assign_remaining_tiles(members, counts), candidates, minhash)


def _cluster_representatives(
    representatives: DataFrame, texts: DataFrame, minhash: MinHash, tile_bytes: int
) -> DataFrame:
    members = materialize_to_scratch(_build_neighbourhoods(representatives))
    candidate_ids = materialize_to_scratch(members.select("doc_id").distinct())
    candidates = lookup(texts, candidate_ids, "doc_id", "semi").distinct()
    candidates = materialize_to_scratch(_with_signatures(candidates, minhash))

    tile_counts = materialize_to_scratch(
        members.groupBy("hub").agg(
            F.ceil(F.sum("weight") / tile_bytes).alias("n_tiles")
        )
    )
    components = find_components(
        _links(
            _assign_initial_tiles(lookup(members, tile_counts, "hub")),
            candidates,
            minhash,
        )
    )

    multi_tile_hubs = tile_counts.filter("n_tiles > 1").select("hub")
    if multi_tile_hubs.isEmpty():
        return components
    pending_members = lookup(members, multi_tile_hubs, "hub", "semi").withColumn(
        "label", F.col("doc_id")
    )
    pending_members = materialize_to_scratch(_relabel(pending_members, components))
    remaining_edges = materialize_to_scratch(
        _find_remaining_edges(pending_members, candidates, minhash, tile_bytes)
    )
    return (
        components
        if remaining_edges.isEmpty()
        else find_components(components.union(remaining_edges))
    )


def near_duplicate_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    minhash: MinHash = MinHash(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row. Documents
    are linked if the Jaccard similarity of their shingle sets meets the threshold. Each component
    is identified by its minimum document id, and that document is kept. ``tile_bytes`` bounds
    per-task memory and does not affect the result.

    Rows with a null id, null text or no words are never linked and always kept. Duplicate rows
    get identical results, and different texts with the same id share their edges. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        coalesce_empty(text_col).cast("binary").alias("text"),
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    sketches = _compute_sketches(texts, minhash)
    sketches = materialize_to_scratch(
        sketches.withColumn("set_digest", F.when(is_linkable, F.col("set_digest")))
    )
    representatives = materialize_to_scratch(
        sketches.filter(is_linkable)
        .groupBy("set_digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("weight").alias("weight"),
            F.first("buckets").alias("buckets"),
        )
    )
    components = _cluster_representatives(representatives, texts, minhash, tile_bytes)
    labels = representatives.select("set_digest", F.col("doc_id").alias("label"))
    component_id = F.coalesce("label", "doc_id")
    return lookup(
        sketches, materialize_to_scratch(_relabel(labels, components)), "set_digest"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Return the rows whose ids ``near_duplicate_groups`` keeps, preserving all columns."""
    groups = near_duplicate_groups(documents, id_col, text_col, minhash)
    join_key = temp_column_name()
    duplicate_ids = groups.groupBy(F.col("doc_id").alias(join_key)).agg(
        F.max("kept").alias("kept")
    )
    duplicate_ids = materialize_to_scratch(
        duplicate_ids.filter("NOT kept").select(join_key)
    )
    keyed_docs = documents.withColumn(join_key, F.col(id_col).cast("long"))
    return lookup(keyed_docs, duplicate_ids, join_key, "anti").drop(join_key)
