"""Match branch ids that refer to the same site and build a master record for each site.

Two ids match when they score at least ``MIN_MATCH_POINTS`` on these signals:

* an equal or similar name, weighted by how often both ids have used it;
* a dealer that has sold through both;
* a handover: one id starts selling around the time the other stops, and stays active afterwards.
  The more candidate handovers either id has, the likelier a coincidence and the lower the score.

An equal name therefore needs one more signal, and a similar name needs both. The same rule applies
however many ids share a name: each id is compared with one representative per dealer and with the
ids that closed or opened nearest in time, never with all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import true_condition_names, coalesce_zero
from starmart.functions.dates import nullify_placeholder_date
from starmart.functions.text import normalize_name
from starmart.operators.components import with_component_aggregates
from starmart.operators.lookup import Lookup, lookup, lookup_all
from starmart.operators.similarity import find_similar_texts
from starmart.operators.stack import union_all
from starmart.sources.scratch import materialize

EQUAL_NAME_POINTS = 3
CLOSE_NAME_POINTS = 1
SHARED_DEALER_POINTS = 2
MIN_MATCH_POINTS = 5

# Bonus, scaled by the fraction of their named sales that both ids made under the name.
USAGE_POINTS = 1

# Split among the candidate handovers that have the same closing id or the same opening id.
HANDOVER_POINTS = 3

# Allowed gap, in days, from the old id's last sale to the new id's first sale.
HANDOVER_DAYS = (-14, 90)

# The new id must keep selling this long after the old id's last sale. Otherwise the old id may
# simply have reached the end of the data.
SUCCESSOR_SURVIVAL_DAYS = 30

# Once an id has been active this long, a handover depends only on its opening or closing date.
_ESTABLISHED_DAYS = SUCCESSOR_SURVIVAL_DAYS - HANDOVER_DAYS[0]

_ACTIVITY_AGGREGATES = (
    "sum(sales) AS sales",
    "min(first_sale) AS first_sale",
    "max(last_sale) AS last_sale",
)


def _aggregate_activity(sales: DataFrame, branch_dim: DataFrame) -> DataFrame:
    """Aggregate the sales count and first and last sale dates by branch, name and dealer.

    Dimension rows contribute names but no sales.
    """
    sale_date = nullify_placeholder_date("date_id")
    sale_rows = sales.selectExpr(
        "branch_id", "branch_name", "dealer_id", "date_id", "1 AS sale"
    )
    return (
        union_all([sale_rows, branch_dim.select("branch_id", "branch_name")])
        .filter("branch_id IS NOT NULL")
        .groupBy("branch_id", "branch_name", "dealer_id")
        .agg(
            F.count("sale").alias("sales"),
            F.min(sale_date).alias("first_sale"),
            F.max(sale_date).alias("last_sale"),
        )
        .withColumn("name", normalize_name("branch_name"))
    )


def _build_branch_profiles(activity: DataFrame) -> DataFrame:
    """Return each branch's most frequent name, sales counts and first and last sale dates."""
    most_frequent = F.expr(
        "max(struct(sales, branch_name)) FILTER (WHERE name IS NOT NULL)"
    )
    return (
        activity.groupBy("branch_id", "branch_name", "name")
        .agg(*map(F.expr, _ACTIVITY_AGGREGATES))
        .groupBy("branch_id")
        .agg(
            most_frequent["branch_name"].alias("branch_name"),
            F.expr("sum(sales) FILTER (WHERE name IS NOT NULL) AS named_sales"),
            *map(F.expr, _ACTIVITY_AGGREGATES),
        )
    )


def _names(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the ``usage`` share and active period (``sold``) per branch and normalized name."""
    sales_by_name = (
        activity.filter("name IS NOT NULL").groupBy("branch_id", "name").sum("sales")
    )
    return lookup(
        sales_by_name.toDF("branch_id", "name", "uses"), profiles, "branch_id"
    ).select(
        "branch_id",
        "name",
        coalesce_zero(F.try_divide("uses", "named_sales")).alias("usage"),
        F.struct("first_sale", "last_sale").alias("sold"),
    )


def _same_dealer_pairs(dealer_branch_names: DataFrame) -> DataFrame:
    """Within each name and dealer, pair every branch with the one that uses the name most."""
    blocking_keys = ["name", "dealer_id"]
    representative = F.max(F.struct("usage", "branch_id")).alias("chief")
    blocks = (
        dealer_branch_names.groupBy(*blocking_keys)
        .agg(representative, F.count("*").alias("ids"))
        .filter("ids > 1")
    )
    return lookup(dealer_branch_names, blocks, blocking_keys, "inner").selectExpr(
        "branch_id AS a", "chief.branch_id AS b", "true AS equal_name", "usage"
    )


def _handover_blocks(names: DataFrame, dealer_branch_names: DataFrame) -> DataFrame:
    """Assign handover candidates their blocking keys, ``closes_in`` and ``opens_in``.

    A block is either a single name or an ordered pair of similar names within one dealer.
    """
    similar_names = find_similar_texts(names.select("name"))
    variants = similar_names.selectExpr(
        "stack(2, text_a, text_b, text_b, text_a) AS (name, other)"
    )
    used_names = dealer_branch_names.selectExpr("name AS other", "dealer_id").distinct()
    fuzzy_matches = lookup(dealer_branch_names, materialize(variants), "name", "inner")
    fuzzy_matches = lookup(fuzzy_matches, used_names, ["other", "dealer_id"], "semi")
    return union_all(
        [names.withColumn("other", F.col("name")), fuzzy_matches]
    ).selectExpr(
        "(sold, usage, branch_id) AS branch",
        "name = other AS equal_name",
        "array(name, other, string(dealer_id)) AS closes_in",
        "array(other, name, string(dealer_id)) AS opens_in",
    )


def _nearest_handovers(block_members: DataFrame, *, for_openers: bool) -> DataFrame:
    """Pair each opening branch with the closing branch nearest in time, or vice versa.

    ``choices`` counts all eligible candidates. The other side is pre-aggregated: established
    branches with the same date are counted and reduced to the longest-active one, as are the
    remaining branches with identical active periods. The sides are joined on date buckets, so the
    number of comparisons per branch is bounded by the date range.
    """
    side_specs = {
        "new": ("opens_in", "branch.sold.first_sale", 0),
        "old": ("closes_in", "branch.sold.last_sale", HANDOVER_DAYS[0]),
    }
    this_side, other_side = ("new", "old") if for_openers else ("old", "new")

    def bucket_by_date(side: str, df: DataFrame, *extra_cols: str) -> DataFrame:
        block_col, date_col, offset = side_specs[side]
        bucket = f"floor((unix_date({date_col}) + {offset}) / {HANDOVER_DAYS[1] - HANDOVER_DAYS[0] + 1})"
        buckets = (
            f"array({bucket}, {bucket} + 1)" if side == "old" else f"array({bucket})"
        )
        columns = (
            f"{block_col} AS block",
            f"explode({buckets}) AS bucket",
            f"branch AS {side}",
        )
        return df.filter(f"{date_col} IS NOT NULL").selectExpr(
            "equal_name", *columns, *extra_cols
        )

    def active_days(branch_col: str) -> Column:
        return F.datediff(
            f"{branch_col}.sold.last_sale", f"{branch_col}.sold.first_sale"
        )

    block_col, date_col, _ = side_specs[other_side]
    capped_active_days = F.least(active_days("branch"), F.lit(_ESTABLISHED_DAYS))
    daily = block_members.groupBy(
        "equal_name", block_col, date_col, capped_active_days
    ).agg(
        F.max(F.struct(active_days("branch"), "branch"))["branch"].alias("branch"),
        F.count("*").alias("ids"),
    )
    join_keys = ["equal_name", "block", "bucket"]
    joined = lookup(
        bucket_by_date(this_side, block_members),
        bucket_by_date(other_side, daily, "ids"),
        join_keys,
        "inner",
    )
    gap = F.datediff("new.sold.first_sale", "old.sold.last_sale")
    sort_key = F.struct(
        F.abs(gap),
        f"{other_side}.sold.first_sale",
        -gap,
        -active_days(other_side),
        other_side,
    )
    return (
        joined.filter(_is_handover(F.col("old.sold"), F.col("new.sold")))
        .groupBy("equal_name", "block", this_side)
        .agg(
            F.min(sort_key)[other_side].alias(other_side), F.sum("ids").alias("choices")
        )
        .selectExpr(
            "block",
            "old.branch_id AS a",
            "new.branch_id AS b",
            "equal_name",
            "least(old.usage, new.usage) AS usage",
            "choices",
        )
    )


def _find_handovers(names: DataFrame, dealer_branch_names: DataFrame) -> DataFrame:
    """Return pairs of a closing and an opening branch, with a ``rivals`` count.

    ``rivals`` counts either branch's candidate handovers in the block, including this pair.
    """
    block_members = materialize(_handover_blocks(names, dealer_branch_names))
    opener_pairs = materialize(_nearest_handovers(block_members, for_openers=True))
    closer_pairs = materialize(_nearest_handovers(block_members, for_openers=False))
    pairs = union_all([opener_pairs, closer_pairs]).drop("choices").distinct()
    count_lookups = [
        Lookup(
            closer_pairs.selectExpr("block", "a", "choices AS successors"),
            ["block", "a"],
        ),
        Lookup(
            opener_pairs.selectExpr("block", "b", "choices AS predecessors"),
            ["block", "b"],
        ),
    ]
    return lookup_all(pairs, count_lookups).selectExpr(
        "a", "b", "equal_name", "usage", "successors + predecessors - 1 AS rivals"
    )


def _generate_candidate_pairs(names: DataFrame, branch_dealers: DataFrame) -> DataFrame:
    """Return candidate pairs ``a < b`` with their ``name_points``, which every match requires."""
    dealer_branch_names = materialize(
        lookup(branch_dealers, names, "branch_id", "inner")
    )
    base_points = F.when(F.col("equal_name"), EQUAL_NAME_POINTS).otherwise(
        CLOSE_NAME_POINTS
    )
    return (
        union_all(
            [
                _same_dealer_pairs(dealer_branch_names),
                _find_handovers(names, dealer_branch_names),
            ]
        )
        .filter("a <> b")
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(
            F.max("equal_name").alias("equal_name"),
            F.max(base_points + USAGE_POINTS * F.col("usage")).alias("name_points"),
            F.min("rivals").alias("rivals"),
        )
    )


def _is_handover(old: Column, new: Column) -> Column:
    """Check whether two active periods, each a first and last sale date, form a handover."""
    gap = F.datediff(new["first_sale"], old["last_sale"])
    stays_active = (
        F.datediff(new["last_sale"], old["last_sale"]) >= SUCCESSOR_SURVIVAL_DAYS
    )
    return (old < new) & gap.between(*HANDOVER_DAYS) & stays_active


def _match_candidates(candidates: DataFrame, branch_dealers: DataFrame) -> DataFrame:
    """Return the pairs that reach the match threshold, with their ``points`` and ``evidence``."""
    shared_dealer_pairs = (
        lookup(branch_dealers.toDF("a", "dealer_id"), candidates, "a", "inner")
        .join(branch_dealers.toDF("b", "dealer_id"), ["b", "dealer_id"], "semi")
        .selectExpr("a", "b", "true AS shared_dealer")
        .distinct()
    )
    signals = {
        "equal_name": F.col("equal_name"),
        "close_name": ~F.col("equal_name"),
        "shared_dealer": F.col("shared_dealer"),
        "handover": F.isnotnull("rivals"),
    }
    dealer_points = F.when(F.col("shared_dealer"), SHARED_DEALER_POINTS)
    handover_points = HANDOVER_POINTS / F.col("rivals")
    points = (
        F.col("name_points")
        + coalesce_zero(dealer_points)
        + coalesce_zero(handover_points)
    )
    return (
        candidates.join(shared_dealer_pairs, ["a", "b"], "left")
        .select(
            "a",
            "b",
            points.alias("points"),
            true_condition_names(signals).alias("evidence"),
        )
        .filter(F.col("points") >= MIN_MATCH_POINTS)
    )


def build_master_records(sales: DataFrame, branch_dim: DataFrame) -> DataFrame:
    """Return every branch id in the sales or the dimension with its site's master record.

    The record holds the site's lowest id, the most frequent name of its most recently active id,
    its id and sales row counts, and its first and last sale dates. ``evidence`` lists the signals
    behind the id's highest-scoring match, and is null for an unmatched id.
    """
    activity = materialize(_aggregate_activity(sales, branch_dim))
    profiles = materialize(_build_branch_profiles(activity))
    branch_dealers = activity.select("branch_id", "dealer_id").dropna().distinct()
    candidates = materialize(
        _generate_candidate_pairs(
            materialize(_names(activity, profiles)), branch_dealers
        )
    )
    matches = materialize(_match_candidates(candidates, branch_dealers))

    latest_name = (
        "max(struct(last_sale, branch_name)) FILTER (WHERE branch_name IS NOT NULL)"
    )
    master_records = with_component_aggregates(
        profiles,
        "branch_id",
        matches.select("a", "b"),
        master_branch_id=F.min("branch_id"),
        master_name=F.expr(latest_name)["branch_name"],
        site_ids=F.count("*"),
        site_sales=F.sum("sales"),
        first_sale=F.min("first_sale"),
        last_sale=F.max("last_sale"),
    )
    best_evidence = (
        matches.selectExpr(
            "explode(array(a, b)) AS branch_id", "(points, evidence) AS tie"
        )
        .groupBy("branch_id")
        .agg(F.max("tie")["evidence"].alias("evidence"))
    )
    return master_records.join(best_evidence, "branch_id", "left")
