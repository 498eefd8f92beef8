"""Dealer segmentation: k-means on each dealer's mix of model categories."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.sales import model_category
from starmart.functions.vectors import sparse_vector
from starmart.operators.lookup import lookup
from starmart.operators.slices import number_rows
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize

NUM_SEGMENTS = 5

# A single initialisation can split one true cluster and merge two others, so keep the best of several.
NUM_INITIALIZATIONS = 4

# k-means|| initialisation steps. The larger value is only tried if a segment ends up empty.
SEARCH_STEPS = (2, 10)


def _build_dealer_profiles(
    units: DataFrame, category_index: DataFrame, num_categories: int
) -> DataFrame:
    """Return each dealer's total units, the indices of its ``categories`` and their ``shares``.

    The arrays have one entry per category, regardless of how many sales the dealer has.
    """
    return (
        lookup(units, category_index, "model_category")
        .groupBy("dealer_id")
        .agg(
            F.expr("sum(units) AS units_sold"),
            F.expr(
                "sort_array(collect_list((int(number - 1) AS category, units))) AS mix"
            ),
        )
        .selectExpr(
            "dealer_id",
            "units_sold",
            "mix.category AS categories",
            "transform(mix.units, units -> units / units_sold) AS shares",
        )
        .withColumn(
            "features",
            sparse_vector(num_categories, F.col("categories"), F.col("shares")),
        )
    )


def _fit_kmeans(profiles: DataFrame, num_segments: int) -> KMeansModel:
    """Cluster the distinct profiles, weighted by dealer count, retrying if a segment is empty."""
    distinct_profiles = materialize(
        profiles.groupBy("categories", "shares").agg(
            F.first("features").alias("features"), F.count("*").alias("dealers")
        )
    )

    def fit_with_seed(seed: int, init_steps: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, seed=seed, initSteps=init_steps, maxIter=60, tol=1e-3
        )
        kmeans.setParams(predictionCol="segment", weightCol="dealers", solver="row")
        return kmeans.fit(distinct_profiles)

    for init_steps in SEARCH_STEPS:
        fit_tasks = (
            partial(fit_with_seed, seed, init_steps)
            for seed in range(NUM_INITIALIZATIONS)
        )
        models = run_concurrently(profiles.sparkSession, fit_tasks)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        cluster_sizes = best_model.summary.clusterSizes
        if sum(size > 0 for size in cluster_sizes) == min(
            num_segments, sum(cluster_sizes)
        ):
            break
    return best_model


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    """Add the Euclidean ``distance`` from each profile to its segment's unweighted mean profile."""
    # Each dealer's shares sum to 1, so a segment's shares sum to its dealer count.
    segment_totals = (
        assignments.selectExpr("segment", "inline(arrays_zip(categories, shares))")
        .groupBy("segment", "categories")
        .agg(F.sum("shares").alias("total"))
        .groupBy("segment")
        .agg(
            F.expr("map_from_entries(collect_list((categories, total))) AS totals"),
            F.expr("rint(sum(total)) AS dealers"),
        )
    )
    diffs = F.map_zip_with(
        F.map_from_arrays("categories", "shares"),
        "totals",
        lambda _, share, total: F.coalesce(share, F.lit(0.0))
        - total / F.col("dealers"),
    )
    squared_distance = F.aggregate(
        F.map_values(diffs), F.lit(0.0), lambda acc, diff: acc + diff * diff
    )
    joined_df = assignments.join(F.broadcast(segment_totals), "segment")
    return joined_df.withColumn("distance", F.sqrt(squared_distance))


def segment_dealers(sales: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each dealer's units sold, segment, and distance from the segment centroid."""
    units = materialize(
        sales.filter(
            "units_sold > 0 AND dealer_id IS NOT NULL AND model_id IS NOT NULL"
        )
        .groupBy("dealer_id", model_category().alias("model_category"))
        .agg(F.sum("units_sold").alias("units"))
    )
    categories = units.select("model_category").distinct()
    category_index, num_categories = number_rows(
        categories, ["model_category"], "number"
    )
    if not num_categories:
        return units.selectExpr(
            "dealer_id", "units AS units_sold", "0 AS segment", "0D AS distance"
        )

    profiles = _build_dealer_profiles(units, category_index, num_categories)
    assignments = materialize(
        _fit_kmeans(profiles, num_segments).transform(profiles).drop("features")
    )
    return _with_centroid_distance(assignments).select(
        "dealer_id", "units_sold", "segment", "distance"
    )
