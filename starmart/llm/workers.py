"""Helpers for running NumPy over text columns in Spark tasks, in blocks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextvars import Context
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import starmart
from starmart.session import apply_default_settings
from starmart.sources import files
from starmart.sources.scratch import scratch_path

# Small enough for the arrays built from a block to fit in the CPU cache.
BLOCK_BYTES = 1 << 18

_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}

_prepared_applications: set[str] = set()
_prepare_lock = Lock()


def _zip_package() -> bytes:
    package_dir = Path(starmart.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    return buffer.getvalue()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per application and limit the Arrow batch size."""
    apply_default_settings(spark, _ARROW_BATCH_CONF)
    with _prepare_lock:
        if spark.sparkContext.applicationId not in _prepared_applications:
            # Create the archive outside any scratch scope: executors that start later need it too.
            archive_path = Context().run(scratch_path, spark, "starmart") + ".zip"
            files.create_file(spark, archive_path, _zip_package())
            spark.sparkContext.addPyFile(archive_path)
            _prepared_applications.add(spark.sparkContext.applicationId)


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of ``texts``, each at most ``block_bytes`` in size excluding its first text."""
    if len(texts) == 0:
        return
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    boundaries = (np.flatnonzero(np.diff(np.cumsum(sizes) // block_bytes)) + 1).tolist()
    yield from map(slice, [0, *boundaries], [*boundaries, len(texts)])


def _to_record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for field in schema
        for values in [columns[field.name]]
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches with ``func``, which yields column dicts of any length."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(result, arrow_schema) for result in func(batches)
        ),
        schema,
    )


def per_text(
    spark: SparkSession,
    func: Callable[..., dict],
    schema: str,
    text_col: Column,
    *extra_cols: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Compute a struct for each text by applying ``func`` one block at a time.

    ``func`` takes one list per input column and returns a dict of output columns. Invalid UTF-8
    bytes are read as the Unicode replacement character.
    """
    prepare_workers(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @F.arrow_udf(return_type)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch.flatten()
            for block in iter_block_slices(inputs[0], block_bytes):
                result = func(*(column[block].to_pylist() for column in inputs))
                yield _to_record_batch(result, arrow_schema).to_struct_array()

    return process_blocks(F.struct(F.make_valid_utf8(text_col), *extra_cols))
