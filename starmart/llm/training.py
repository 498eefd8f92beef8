"""Size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import coalesce_empty, materialize_to_scratch


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    id_col: str,
    text_col: str,
    max_rows: int,
) -> DataFrame:
    """Return ``text`` and a ``labels`` array for the ``max_rows`` ids with the lowest hash (``lot``).

    A label is 1 unless it is 0 or false. Rows with a null id or label are dropped, and conflicting
    labels for an id resolve to 1. The sampled labels are broadcast to avoid shuffling the texts.
    """
    binary_labels = [
        F.max((F.col(name).cast("double") != 0).cast("int")) for name in label_cols
    ]
    sampled_labels = (
        labels.dropna(subset=[id_col, *label_cols])
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.array(*binary_labels).alias("labels"))
        .withColumn("lot", F.xxhash64("id"))
        .orderBy("lot", "id")
        .limit(max_rows)
    )
    texts = documents.select(
        F.col(id_col).alias("id"), coalesce_empty(text_col).alias("text")
    )
    return texts.join(F.broadcast(materialize_to_scratch(sampled_labels)), "id").drop(
        "id"
    )


def collect_examples(
    sample: DataFrame, features: Column, max_rows: int
) -> tuple[pa.ListArray, np.ndarray]:
    """Collect a sample's features and flattened labels, ordered deterministically by id hash.

    Rows are deduplicated, and the ``max_rows`` limit applies even if many texts share an id.
    """
    examples = sample.select("lot", features.alias("features"), "labels").distinct()
    table = examples.orderBy("lot", "features").limit(max_rows).toArrow()
    return (
        table["features"].combine_chunks(),
        table["labels"].combine_chunks().flatten().to_numpy(),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def prior_logit(labels: np.ndarray) -> float:
    """Return the positive-class log-odds, smoothed to stay finite, or 0 if there are no examples."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
