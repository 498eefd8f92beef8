"""SentencePiece encoding into several sampled segmentations per text, and decoding."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.packed import offsets, offsets_to_group_ids
from starmart.llm.piece_lattice import Lattice
from starmart.llm.piece_search import gumbel_top_k
from starmart.llm.piece_vocabulary import Vocabulary
from starmart.llm.rows import coalesce_empty
from starmart.llm.workers import per_text, prepare_workers

# Larger than usual, because a bigger batch lets more words share a lattice.
_BLOCK_BYTES = 1 << 19

_ENCODING_SCHEMA = (
    "samples array<struct<ids: array<int>, log_prob: double, log_inclusion: double>>, "
    "round_trip boolean"
)


def encode_texts(
    vocabulary: Vocabulary,
    texts: Sequence[str],
    seeds: Sequence[int],
    k: int,
    alpha: float,
) -> dict:
    """Encode one batch of texts into the struct fields that ``sample_encodings`` returns."""
    # As in SentencePiece, a leading space lets the first word use the same pieces as the others.
    prefixed_texts = [f" {text}".encode() if text else b"" for text in texts]
    unsigned_seeds = [seed % (1 << 64) for seed in seeds]
    samples_by_text = gumbel_top_k(
        Lattice(vocabulary, prefixed_texts, alpha), unsigned_seeds, k
    )
    samples = [sample for group in samples_by_text for sample in group]
    bounds = offsets(list(map(len, samples_by_text)))
    ids = pa.ListArray.from_arrays(
        offsets([len(sample.ids) for sample in samples]),
        np.concatenate([sample.ids for sample in samples]),
    )
    fields = {
        "ids": ids,
        "log_prob": [sample.log_prob for sample in samples],
        "log_inclusion": [sample.log_inclusion for sample in samples],
    }
    round_trip_ok = pc.equal(
        vocabulary.spell(ids),
        pa.array(prefixed_texts).take(offsets_to_group_ids(bounds)),
    )
    return {
        "samples": pa.ListArray.from_arrays(
            bounds, pa.record_batch(fields).to_struct_array()
        ),
        "round_trip": np.logical_and.reduceat(
            round_trip_ok.to_numpy(False), bounds[:-1]
        ),
    }


def sample_encodings(
    documents: DataFrame,
    vocabulary: Vocabulary,
    key_col: str = "doc_id",
    text_col: str = "text",
    output: str = "encoded",
    k: int = 3,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add or replace the struct column ``output`` with sampled encodings, without a shuffle.

    ``samples`` holds ``k`` distinct segmentations of the whole text, sampled without replacement,
    or all if there are fewer. Each has ``ids``, ``log_prob`` and ``log_inclusion``. A smaller
    ``alpha`` flattens the distribution. ``round_trip`` is true if every sample decodes to the text.

    Sampling depends only on ``seed``, key and text, so task retries and duplicate rows produce the
    same result. Null keys are treated like any other key. A null or empty text has one sample with
    no ids. Texts are not normalised.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    encoded = per_text(
        documents.sparkSession,
        lambda texts, seeds: encode_texts(vocabulary, texts, seeds, k, alpha),
        _ENCODING_SCHEMA,
        coalesce_empty(text_col),
        F.xxhash64(F.lit(seed), key_col),
        block_bytes=_BLOCK_BYTES,
    )
    return documents.withColumn(output, encoded)


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Add or replace the column ``output`` with the text decoded from each array of ids.

    Null arrays stay null. Control ids are skipped, other out-of-vocabulary ids decode to " ⁇ ",
    and invalid UTF-8 bytes become the replacement character.
    """
    prepare_workers(df.sparkSession)

    @F.arrow_udf("binary")
    def decode_ids(sequences: pa.Array) -> pa.Array:
        return vocabulary.spell(sequences)

    text = F.make_valid_utf8(decode_ids(ids_col).cast("string"))
    return df.withColumn(output, F.regexp_replace(text, r"\A ", ""))
