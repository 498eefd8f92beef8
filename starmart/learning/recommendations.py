"""Recommend models that a dealer has not sold yet and that similar dealers sold recently.

Dealer similarity is based on category overlap. Each dealer votes for the models it has sold,
weighted by the category's share of its sales and by recency. A model's score for a dealer is the
category's share of that dealer's sales times the model's share of the category's votes.

This needs no dealer-dealer or dealer-model cross join. If a dealer has sold n models in a ranking,
its top k unsold models are among the first n + k, so scoring those k gives the exact top k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import utc_day
from starmart.functions.sales import model_category
from starmart.operators.lookup import lookup
from starmart.operators.slices import number_rows
from starmart.session import shuffle_partitions
from starmart.sources.scratch import materialize

NUM_RECOMMENDATIONS = 10
VOTE_HALF_LIFE_DAYS = 60


def _aggregate_sold_models(sales: DataFrame) -> DataFrame:
    """Compute ``last_day`` and the category's ``share`` of dealer sales, per dealer and model.

    The windows run over a dealer's distinct models rather than its individual sales.
    """
    category_total = F.sum("sales").over(
        Window.partitionBy("dealer_id", "model_category")
    )
    dealer_total = F.sum("sales").over(Window.partitionBy("dealer_id"))
    return (
        sales.filter("dealer_id IS NOT NULL AND model_id IS NOT NULL")
        .groupBy("dealer_id", "model_id")
        .agg(
            F.count("*").alias("sales"), utc_day(F.max("ingested_at")).alias("last_day")
        )
        .withColumns({"model_category": model_category(), "dealer_sales": dealer_total})
        .withColumn("share", category_total / F.col("dealer_sales"))
    )


def _rank_models(sold_df: DataFrame) -> tuple[DataFrame, int]:
    """Rank models by weighted votes and return them with the model count.

    ``appeal`` and ``position`` are the vote share and rank within the category. ``overall`` is the
    global rank.
    """
    # Measure age from the 99th percentile date, so one far-future row cannot decay all the votes.
    day = F.unix_date("last_day")
    reference_day = sold_df.agg(F.percentile_approx(day, 0.99)).scalar()
    recency_weight = F.pow(
        0.5, F.greatest(reference_day - day, F.lit(0)) / VOTE_HALF_LIFE_DAYS
    )
    window = Window.partitionBy("model_category")
    votes = (
        sold_df.withColumn("vote", F.col("share") * recency_weight)
        .groupBy("model_category", "model_id")
        .agg(F.sum("vote").alias("votes"))
        .select(
            "model_category",
            "model_id",
            F.try_divide("votes", F.sum("votes").over(window)).alias("appeal"),
            F.row_number()
            .over(window.orderBy(F.desc("votes"), "model_id"))
            .alias("position"),
            F.negative("votes").alias("most_votes_first"),
        )
    )
    return number_rows(votes, ["most_votes_first", "model_id"], "overall")


def _expand_rankings(ranked_df: DataFrame) -> DataFrame:
    """Emit two rows per model: its category rank and its overall rank (null ``ranking``)."""
    cols = ("model_id", "overall")
    return ranked_df.selectExpr(
        *cols, "model_category AS ranking", "position", "appeal"
    ).unionByName(
        ranked_df.selectExpr(
            *cols, "NULL AS ranking", "int(overall) AS position", "0D AS appeal"
        )
    )


def _generate_candidates(sold_df: DataFrame, top_k: int) -> DataFrame:
    """Score each dealer's ``top_k`` unsold models in each of its categories and overall."""
    ranked_df, num_models = _rank_models(sold_df)
    rankings = _expand_rankings(ranked_df)
    sold_ranks = lookup(
        sold_df, rankings.select("model_id", "ranking", "position"), "model_id", "inner"
    )

    top_ranks = F.sequence(
        F.lit(1), F.least(F.count("*") + top_k, F.lit(num_models)).cast("int")
    )
    top_unsold = F.slice(
        F.array_except(top_ranks, F.collect_list("position")), 1, top_k
    )
    # Set the partition count explicitly. Otherwise AQE coalesces partitions by input size,
    # leaving a few tasks to hold all the exploded candidates.
    unsold_ranks = (
        sold_ranks.repartition(shuffle_partitions(sold_df.sparkSession), "dealer_id")
        .groupBy("dealer_id", "ranking")
        .agg(F.max("share").alias("share"), top_unsold.alias("positions"))
        .select(
            "dealer_id", "ranking", "share", F.explode("positions").alias("position")
        )
    )
    return lookup(
        unsold_ranks, rankings, ["ranking", "position"], "inner", null_safe=True
    ).selectExpr("dealer_id", "model_id", "overall", "share * appeal AS score")


def recommend_models(sales: DataFrame, top_k: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Recommend up to ``top_k`` unsold models per dealer, ranked by ``place`` (1 is best).

    If a dealer's categories have too few unsold models, fall back to the most popular overall.
    """
    sold_df = materialize(_aggregate_sold_models(sales))
    rank_window = Window.partitionBy("dealer_id").orderBy(F.desc("score"), "overall")
    return (
        _generate_candidates(sold_df, top_k)
        .groupBy("dealer_id", "model_id")
        .agg(F.max("score").alias("score"), F.max("overall").alias("overall"))
        .select(
            "dealer_id", F.row_number().over(rank_window).alias("place"), "model_id"
        )
        .filter(F.col("place") <= top_k)
    )


def with_hits(recommendations: DataFrame, holdout_sales: DataFrame) -> DataFrame:
    """Add ``is_hit``, which is true if the dealer sold the model in ``holdout_sales``."""
    join_keys = ["dealer_id", "model_id"]
    sold_df = (
        holdout_sales.select(*join_keys).distinct().withColumn("is_hit", F.lit(True))
    )
    return recommendations.join(sold_df, join_keys, "left").select(
        *recommendations.columns, F.isnotnull("is_hit").alias("is_hit")
    )
