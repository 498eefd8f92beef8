"""Convert raw documents to token IDs: filter by language, deduplicate, decontaminate and tokenize.

    spark-submit corpus_pipeline.py --data /lake/corpus --output /lake/tokens

Each stage consumes the previous stage's output, and all but the last only filter the rows of
``documents``. Each result is written as Parquet under ``spark.checkpoint.dir`` and read back,
so losing an executor never triggers recomputation of an earlier stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.exact_dedup import DigestIndex
from starmart.llm.language import LanguageModel
from starmart.llm.near_dedup import drop_near_duplicates
from starmart.llm.pieces import sample_encodings
from starmart.llm.queries import default_vocabulary, read_table
from starmart.llm.rows import materialize_to_scratch
from starmart.session import build_session
from starmart.sources.scratch import scratch_path


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with no letters or no dominant language among the labelled languages."""
    return LanguageModel.fit(docs).drop_unidentified(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest ID."""
    return DigestIndex(spark, scratch_path(spark, "digest-index")).drop_copies(docs)


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's ID and sampled segmentations, treating null text as empty."""
    return sample_encodings(docs, default_vocabulary()).select("doc_id", "encoded.*")


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_first_copies),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty result."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, data_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    args = parser.parse_args(argv)
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
