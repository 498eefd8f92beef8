"""Four small synthetic dimension tables that include duplicate and null natural keys."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starmart.operators.star import Dimensions
from starmart.schema import BRANCH, DATE, DEALER, MODEL
from starmart.sources.dataset import STORED_SCHEMAS
from tests.support import create_df

DIMENSION_ROWS = {
    DEALER: [(1, "Ash", 11), (1, "Ash again", 12), (None, "?", 13), (None, "?", 14)],
    BRANCH: [(10, "North", 21), (10, "North", 22)],
    MODEL: [("Alfa-100", "Alfa", 31)],
    DATE: [("2024-03-04", 41), ("2024-01-15", 42), ("2020-05-05", 43)],
}


def create_small_dimensions(spark: SparkSession) -> Dimensions:
    return {
        dimension: create_df(spark, rows, STORED_SCHEMAS[f"stored_{dimension.table}"])
        for dimension, rows in DIMENSION_ROWS.items()
    }
