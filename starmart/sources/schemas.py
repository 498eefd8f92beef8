"""Schema validation and alignment for tables and loads."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NullType, StructType

# Type widening chains: each type can be safely cast to any later type in its chain.
_WIDENINGS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


class SchemaError(ValueError):
    """A required column is missing or its type cannot be cast without data loss."""


def require_columns(
    schema: StructType, required_columns: Iterable[str], source: str
) -> None:
    """Raise a ``SchemaError`` naming ``source`` if any required column is missing."""
    missing = [column for column in required_columns if column not in schema.names]
    if missing:
        raise SchemaError(
            f"{source} lacks the columns {missing}; it has {schema.names}"
        )


def normalize_column_names(
    df: DataFrame,
    canonical_names: Iterable[str],
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply ``renames`` and normalize the case of other columns to match ``canonical_names``."""
    canonical_by_lower = {name.lower(): name for name in canonical_names}
    case_renames = {
        column: canonical_by_lower.get(column.lower(), column) for column in df.columns
    }
    column_mapping = {
        old: new
        for old, new in {**case_renames, **(renames or {})}.items()
        if old != new
    }
    return df.withColumnsRenamed(column_mapping) if column_mapping else df


def _is_compatible_type(source: DataType, target: DataType) -> bool:
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        integer_digits_fit = (
            source.precision - source.scale <= target.precision - target.scale
        )
        return integer_digits_fit and source.scale <= target.scale
    source_name = source.simpleString()
    target_name = target.simpleString()
    is_widening = any(
        source_name in chain and target_name in chain[chain.index(source_name) :]
        for chain in _WIDENINGS
    )
    return source_name == target_name or is_widening or isinstance(source, NullType)


def require_compatible_types(
    schema: StructType, target_schema: StructType, source: str
) -> None:
    """Raise ``SchemaError`` if a column cannot be safely cast to its type in ``target_schema``."""
    common_columns = [
        (name, schema[name].dataType)
        for name in target_schema.names
        if name in schema.names
    ]
    mismatches = [
        f"{name} is {data_type.simpleString()}, not {target_schema[name].dataType.simpleString()}"
        for name, data_type in common_columns
        if not _is_compatible_type(data_type, target_schema[name].dataType)
    ]
    if mismatches:
        raise SchemaError(f"{source} has incompatible types: {'; '.join(mismatches)}")


def align_to_schema(df: DataFrame, target_schema: StructType, source: str) -> DataFrame:
    """Cast and reorder columns by name to match ``target_schema``, keeping extra columns last.

    Missing columns are filled with nulls. Incompatible types raise ``SchemaError``.
    """
    require_compatible_types(df.schema, target_schema, source)
    source_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: (
            df[field.name] if field.name in source_types else F.lit(None)
        ).cast(field.dataType)
        for field in target_schema
        if source_types.get(field.name) != field.dataType
    }
    extra_columns = [
        column for column in source_types if column not in target_schema.names
    ]
    return df.withColumns(casts).select(*target_schema.names, *extra_columns)
