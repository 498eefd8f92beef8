"""Matching jobs that run on a data directory. See ``sql`` for SQL versions of the groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.matching import branches, dealers
from starmart.operators.stack import union_all
from starmart.schema import BRANCH, DEALER
from starmart.sources.dataset import Dataset


def dealer_name_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of dealer dimension rows with equal or similar names, as merge candidates."""
    return dealers.find_near_duplicates(Dataset(spark, data_dir).dimension(DEALER))


def dealer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dealer ids into businesses by the names they have shared in any table."""
    dataset = Dataset(spark, data_dir)
    return dealers.identity_groups(
        union_all([dataset.all_sales(), dataset.dimension(DEALER)])
    )


def dealer_branch_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the networks of dealers connected by shared branches, with their revenue."""
    return dealers.branch_networks(Dataset(spark, data_dir).sales())


def branch_master_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch id with its site's master record."""
    dataset = Dataset(spark, data_dir)
    return branches.build_master_records(dataset.all_sales(), dataset.dimension(BRANCH))
