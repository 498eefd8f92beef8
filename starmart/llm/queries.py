"""Queries that apply the corpus operators to a data directory.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality) for a subset
of the documents, and ``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_benchmark_items
from starmart.llm.exact_dedup import DigestIndex
from starmart.llm.language import LanguageModel
from starmart.llm.near_dedup import near_duplicate_groups
from starmart.llm.personal_data import FIXED_FORMAT_KINDS, find_personal_data
from starmart.llm.piece_vocabulary import Vocabulary
from starmart.llm.pieces import sample_encodings
from starmart.llm.quality import QualityClassifier
from starmart.llm.substring_dedup import remove_repeats
from starmart.sources.scratch import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document is in ``fold``, one of ``n_folds`` stable, roughly equal folds."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def default_vocabulary() -> Vocabulary:
    """Load the 32,000-piece vocabulary from the path in the TOKENIZER_DIR environment variable."""
    return Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, verbatim or with numbers and names changed."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_benchmark_items(documents, benchmark, output="items").selectExpr(
        "doc_id",
        "size(items) > 0 AS contaminated",
        "items.item_id AS item_ids",
        "coalesce(array_max(items.coverage), 0) AS coverage",
        "array_contains(items.reparameterised, true) AS reparameterised",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out a fifth from training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(0, 5)
    model = LanguageModel.fit(documents.filter(~is_held_out))
    return model.identify(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.mixture",
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct document segmentations for subword regularisation, with a round-trip check."""
    encoded_df = sample_encodings(
        read_table(spark, data_dir, "documents"), default_vocabulary()
    )
    return encoded_df.select("doc_id", "encoded.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's exact-duplicate group by loading the corpus into a new digest index."""
    index = DigestIndex(spark, scratch_path(spark, "digest-index"))
    dedup_results = index.add(read_table(spark, data_dir, "documents"), instalments=2)
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication statistics per document and a digest of the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("remainder")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remainder", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the fixed-format spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in FIXED_FORMAT_KINDS
        ),
        F.sha2(format_spans(filter_spans(*FIXED_FORMAT_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("personal_data").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third from training to measure accuracy."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = in_fold(1, 3)
    classifier = QualityClassifier.fit(documents, labels.filter(~is_held_out))
    return classifier.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
