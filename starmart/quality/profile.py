"""Profile a delivery's columns, data types and value distributions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.text import DECIMAL_PATTERN, parse, trim_to_null
from starmart.operators.stack import create_label_rows, union_with_label, union_all

TYPE_MATCH_PERCENT = 95
HOT_PERCENT = 1


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return row, null, distinct and top-value counts and string length statistics per column."""
    columns_by_type = defaultdict(list)
    for column, data_type in rows.dtypes:
        columns_by_type[data_type].append(column)
    # Unpivot columns of the same type together to avoid casting values to string.
    value_counts = [
        rows.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .selectExpr(
            "column_name",
            "count",
            "value IS NOT NULL AS filled",
            f"{'length(value)' if data_type == 'string' else 'int(NULL)'} AS length",
        )
        for data_type, columns in columns_by_type.items()
    ]
    empty_count = F.expr("coalesce(sum(count) FILTER (WHERE length = 0), 0)")
    return (
        union_all(
            [
                *value_counts,
                create_label_rows(rows.sparkSession, "column_name", rows.columns),
            ]
        )
        .groupBy("column_name")
        .agg(
            F.expr("coalesce(sum(count), 0) AS row_count"),
            F.expr("coalesce(sum(count) FILTER (WHERE NOT filled), 0) AS null_count"),
            F.expr("count_if(filled) AS distinct_count"),
            F.expr("coalesce(max(count) FILTER (WHERE filled), 0) AS top_count"),
            F.when(
                F.col("column_name").isin(columns_by_type["string"]), empty_count
            ).alias("empty_count"),
            F.expr("max(length) AS max_length"),
        )
    )


def schema_drift(delivery: DataFrame, expected_schema: StructType) -> DataFrame:
    """Classify each column as "added", "missing", "retyped" or "same", with its non-null count."""
    expected_types = {
        field.name: field.dataType.simpleString() for field in expected_schema
    }
    actual_types = dict(delivery.dtypes)
    columns = list({**expected_types, **actual_types})
    non_null_counts = [
        F.count(delivery[name]) if name in actual_types else F.lit(0)
        for name in columns
    ]
    column_metadata = {
        "column_name": columns,
        "expected_type": [expected_types.get(name) for name in columns],
        "found_type": [actual_types.get(name) for name in columns],
    }
    column_stats = F.arrays_zip(
        *(F.lit(values).alias(name) for name, values in column_metadata.items()),
        "filled_rows",
    )
    return (
        delivery.agg(F.array(*non_null_counts).alias("filled_rows"))
        .select(F.inline(column_stats))
        .selectExpr(
            *column_metadata,
            """CASE WHEN expected_type IS NULL THEN 'added'
                    WHEN found_type IS NULL THEN 'missing'
                    WHEN found_type = expected_type THEN 'same'
                    ELSE 'retyped' END AS status""",
            "filled_rows",
        )
    )


def _inferred_type_sql(min_percent: int) -> str:
    non_null_count = "(integer_count + decimal_count + date_count + other_count)"
    return f"""CASE WHEN {non_null_count} = 0 THEN 'string'
                    WHEN 100 * integer_count >= {min_percent} * {non_null_count} THEN 'bigint'
                    WHEN 100 * (integer_count + decimal_count) >= {min_percent} * {non_null_count} THEN 'decimal'
                    WHEN 100 * date_count >= {min_percent} * {non_null_count} THEN 'date'
                    ELSE 'string' END"""


def infer_types(rows: DataFrame) -> DataFrame:
    """Count each string column's values by parsed type and infer the type that fits all or most."""
    string_columns = [
        column for column, data_type in rows.dtypes if data_type == "string"
    ]
    value = F.col("value")
    value_type = (
        F.when(value.isNull(), "missing")
        .when(parse(value, "bigint").isNotNull(), "integer")
        .when(value.rlike(DECIMAL_PATTERN), "decimal")
        .when(parse(value, "date").isNotNull(), "date")
        .otherwise("other")
    )
    classified_df = (
        rows.unpivot([], string_columns, "column_name", "value")
        .withColumn("value", trim_to_null("value"))
        .select("column_name", value_type.alias("kind"))
    )
    count_exprs = (
        F.expr(f"count_if(kind = '{name}') AS {name}_count")
        for name in ("missing", "integer", "decimal", "date", "other")
    )
    return (
        union_all(
            [
                classified_df,
                create_label_rows(rows.sparkSession, "column_name", string_columns),
            ]
        )
        .groupBy("column_name")
        .agg(*count_exprs)
        .selectExpr(
            "*",
            f"{_inferred_type_sql(100)} AS strict_type",
            f"{_inferred_type_sql(TYPE_MATCH_PERCENT)} AS likely_type",
        )
    )


def find_heavy_hitters(
    rows: DataFrame, columns: Mapping[str, str], min_percent: float = HOT_PERCENT
) -> DataFrame:
    """Return the values, including null, that occur in at least ``min_percent`` percent of rows.

    ``columns`` maps labels to the columns to check. A fixed-size sketch finds a few candidate
    values, and a second pass counts only those, which keeps the shuffle minimal.
    """
    hashed_df = rows.select(
        *(F.xxhash64(column).alias(label) for label, column in columns.items())
    )
    # With 200 / min_percent counters, the sketch has no false negatives down to half the threshold.
    candidates = hashed_df.freqItems(
        hashed_df.columns, support=min_percent / 200
    ).first()
    total_rows = F.lit(rows.count()).cast("bigint")
    entries = (
        F.when(
            F.xxhash64(column).isin(hashes),
            F.struct(
                F.lit(label).alias("label"), F.col(column).cast("string").alias("value")
            ),
        )
        for (label, column), hashes in zip(columns.items(), candidates)
    )
    return (
        rows.select(F.inline(F.array(*entries)))
        .filter("label IS NOT NULL")
        .groupBy("label", "value")
        .agg(F.count("*").alias("row_count"), total_rows.alias("total_rows"))
        .filter(f"100 * row_count >= {min_percent} * total_rows")
    )


def distribution_drift(
    baseline_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's value counts in two DataFrames and the drift between them.

    Drift is measured by the population stability index (PSI), with add-one smoothing so that it
    stays finite when a value appears in only one DataFrame.
    """
    string_casts = [f"CAST({feature} AS string) AS {feature}" for feature in features]
    combined_df = union_with_label(
        "is_new", {False: baseline_df.select(*features), True: new_df.select(*features)}
    )
    # Pre-aggregate so that only distinct feature combinations are cast to string and unpivoted.
    counts = (
        combined_df.groupBy(*features)
        .agg(
            F.expr("count_if(NOT is_new) AS base_rows"),
            F.expr("count_if(is_new) AS new_rows"),
        )
        .selectExpr("base_rows", "new_rows", *string_casts)
        .unpivot(["base_rows", "new_rows"], list(features), "feature", "feature_value")
        .groupBy("feature", "feature_value")
        .agg(F.sum("base_rows").alias("base_rows"), F.sum("new_rows").alias("new_rows"))
    )
    # The differences in proportions sum to 0, so the log ratio can use counts instead of
    # proportions, and the PSI needs no precomputed totals.
    mean_log_ratio = (
        "sum(({0} + 1) * ln((new_rows + 1) / (base_rows + 1))) / sum({0} + 1)"
    )
    psi_sql = (
        f"{mean_log_ratio.format('new_rows')} - {mean_log_ratio.format('base_rows')}"
    )
    psi = F.expr(f"greatest({psi_sql}, 0) AS stability_index")
    psi_by_feature = counts.groupBy("feature").agg(psi)
    return counts.join(F.broadcast(psi_by_feature), "feature")
