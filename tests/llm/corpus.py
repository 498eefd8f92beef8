"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    """key digest row kept label hub bucket content origin finding spans score weight
    component_id _salt _origin page.url""".split()
)


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    words = text.split()
    for position in positions:
        words[position] = f"edit{position}"
    return " ".join(words)


def make_corpus(
    spark: SparkSession, texts: Sequence[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return make_documents(spark, enumerate(texts), num_partitions)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, adding each of ``CONFLICTING_COLUMNS``."""
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    return (
        create_df(spark, rows, DOCUMENTS_SCHEMA)
        .repartition(num_partitions)
        .withColumns(extra_columns)
    )


def sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_data_dir(scale)}/{table}.parquet").to_pylist()
