"""Data quality queries over a data directory. Equivalent SQL is in the ``sql`` directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.stack import union_with_label
from starmart.plans.silver import to_silver
from starmart.quality import gate, members, monitor, profile, sales_checks, star_audit
from starmart.schema import BRANCH, DATE, DEALER, DIMENSIONS
from starmart.session import run_concurrently
from starmart.sources.dataset import INCREMENT, SALES, UNTYPED, Dataset

DRIFT_FEATURES = ("model_category", "channel", "units_sold")


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew and string lengths for each raw sales column."""
    return profile.profile_columns(Dataset(spark, data_dir).as_delivered(SALES))


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in the incremental and untyped batches relative to raw sales."""
    dataset = Dataset(spark, data_dir)
    names = (SALES, INCREMENT, UNTYPED)
    sales_df, *batch_dfs = run_concurrently(
        spark, (partial(dataset.as_delivered, name) for name in names)
    )
    drift_dfs = (
        profile.schema_drift(batch_df, sales_df.schema) for batch_df in batch_dfs
    )
    return union_with_label("delivery", dict(zip(names[1:], drift_dfs)))


def bronze_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the untyped batch from all of its values."""
    return profile.infer_types(Dataset(spark, data_dir).as_delivered(UNTYPED))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect skew by finding dealers, branches, models and dates in at least 1% of raw rows."""
    natural_keys = {dimension.name: dimension.natural_key for dimension in DIMENSIONS}
    hot_keys_df = profile.find_heavy_hitters(
        Dataset(spark, data_dir).sales(), natural_keys
    )
    return hot_keys_df.toDF("dimension", "member_id", "estimated_rows", "total_rows")


def increment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure category, channel and order size drift between historical and incremental data."""
    dataset = Dataset(spark, data_dir)
    return profile.distribution_drift(
        to_silver(dataset.sales()), to_silver(dataset.increment()), DRIFT_FEATURES
    )


def delivery_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch against the failure threshold of each validation rule."""
    dataset = Dataset(spark, data_dir)
    batches = {SALES: dataset.sales(), INCREMENT: dataset.increment()}
    return union_with_label(
        "delivery", {name: gate.check_thresholds(df) for name, df in batches.items()}
    )


def distinct_member_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (natural key, attribute) pairs in raw sales."""
    return members.member_candidates(
        to_silver(Dataset(spark, data_dir).sales()), DIMENSIONS
    )


def dimension_lookup_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify dimension members as existing, new or absent from the incremental batch."""
    dataset = Dataset(spark, data_dir)
    return members.load_preview(dataset.increment(), dataset.dimensions())


def member_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dealers and branches with more than one name in raw sales."""
    return members.name_conflicts(Dataset(spark, data_dir).sales(), [DEALER, BRANCH])


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan and null foreign keys, and unused, duplicate and null-ID dimension members."""
    dataset = Dataset(spark, data_dir)
    return star_audit.integrity(dataset.fact(), dataset.dimensions())


def fact_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate key combinations in the fact table."""
    return star_audit.grain_duplicates(Dataset(spark, data_dir).fact())


def bronze_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw sales with the fact table by date to find dates that need reloading."""
    dataset = Dataset(spark, data_dir)
    return star_audit.reconcile(
        dataset.sales(), dataset.fact(), dataset.dimension(DATE)
    )


def daily_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion volume across both batches and flag anomalies."""
    return monitor.daily_volume(Dataset(spark, data_dir).all_sales())


def dealer_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least 30 days with no data from a dealer."""
    return monitor.delivery_gaps(Dataset(spark, data_dir).all_sales())


def sales_landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency per sales month to help decide when a month is complete."""
    return monitor.landing_delays(Dataset(spark, data_dir).all_sales())


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows priced above four times or below a quarter of their model's median."""
    return sales_checks.price_outliers(Dataset(spark, data_dir).sales())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample of sales, stratified by dealer, with sampling weights."""
    return sales_checks.sample_per_dealer(Dataset(spark, data_dir).sales())
