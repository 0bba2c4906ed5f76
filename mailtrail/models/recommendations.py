"""Recommend email categories using collaborative filtering.

The model is a matrix factorisation for implicit feedback (Hu, Koren and Volinsky, ICDM 2008),
fitted with Spark ALS. The latent factors stay in DataFrames regardless of their size.
"""

import math
from datetime import datetime

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.times import timestamp_literal
from mailtrail.operators.engagement import filter_sent_emails, select_timestamped_events
from mailtrail.scale.joins import join_skewed
from mailtrail.scale.sequences import with_row_numbers
from mailtrail.session import shuffle_partitions
from mailtrail.sources.folders import materialize

CATEGORIES_PER_BLOCK = 1024
_INTERACTIONS_PER_BLOCK = 1_000_000


def recommend_categories(
    queue: DataFrame,
    events: DataFrame,
    cutoff: datetime,
    top: int = 3,
    factors: int = 4,
    ridge: float = 0.1,
) -> DataFrame:
    """Return each user's top categories among those only others engaged with before the cutoff.

    The score is the predicted preference plus the category's popularity (the share of users who
    engaged with it). Popularity dominates when a user's own history carries little signal.
    """
    interactions = materialize(_get_interactions(queue, events, cutoff), "likes")
    users = interactions.groupBy("user_id").agg(
        F.collect_set("category_id").alias("liked")
    )
    users = with_row_numbers(materialize(users, "tastes"), ["user_id"], "user")
    popularity = (F.count("*") / max(users.count(), 1)).alias("share")
    categories = materialize(
        interactions.groupBy("category_id").agg(popularity), "categories"
    )
    categories = with_row_numbers(categories, ["category_id"], "item")
    users, categories = _fit_latent_factors(
        interactions, users, categories, factors, ridge
    )
    return _select_top_candidates(users, categories, top)


def _get_interactions(
    queue: DataFrame, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the distinct (user, category) pairs with an open or click before the cutoff."""
    engagements = select_timestamped_events(events, rules.ENGAGED_STATUSES).filter(
        F.col("webhook_received_at") < timestamp_literal(cutoff)
    )
    emails = filter_sent_emails(queue, "user_id", "category_id")
    join_key = "provider_email_id"
    engaged_emails = join_skewed(
        emails, engagements.select(join_key).distinct(), join_key, "left_semi"
    )
    return engaged_emails.select("user_id", "category_id").distinct()


def _fit_latent_factors(
    interactions: DataFrame,
    users: DataFrame,
    categories: DataFrame,
    factors: int,
    ridge: float,
) -> list[DataFrame]:
    """Fit ALS and return `users` and `categories` with their latent factors in `features`."""
    if interactions.isEmpty():
        return [
            df.withColumn("features", F.array(F.lit(0.0))) for df in (users, categories)
        ]
    user_items = (
        interactions.join(users, "user_id")
        .join(categories, "category_id")
        .select("user", "item")
    )
    required_blocks = 1 + math.ceil(interactions.count() / _INTERACTIONS_PER_BLOCK)
    num_blocks = min(required_blocks, shuffle_partitions(interactions.sparkSession))
    als = ALS(rank=factors, regParam=ridge, implicitPrefs=True, maxIter=8, seed=0)
    model = als.setNumBlocks(num_blocks).fit(
        user_items.withColumn("rating", F.lit(1.0))
    )
    return [
        users.join(model.userFactors.withColumnRenamed("id", "user"), "user"),
        categories.join(model.itemFactors.withColumnRenamed("id", "item"), "item"),
    ]


def _select_top_candidates(
    users: DataFrame, categories: DataFrame, top: int
) -> DataFrame:
    """Rank categories per user, scoring them in blocks and exploding only each block's top N."""
    block_id = F.floor((F.col("item") - 1) / CATEGORIES_PER_BLOCK).alias("block")
    candidates = F.collect_list(F.struct("category_id", "features", "share")).alias(
        "options"
    )
    blocks = materialize(
        categories.groupBy(block_id).agg(candidates), "category-blocks"
    )
    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(max(blocks.count() - 1, 0))))

    def score_candidate(candidate: Column) -> Column:
        products = F.zip_with("features", candidate["features"], lambda x, y: x * y)
        score = F.aggregate(products, candidate["share"], lambda acc, x: acc + x)
        return F.struct(
            (-score).alias("cost"), candidate["category_id"].alias("category_id")
        )

    eligible = F.filter(
        "options",
        lambda candidate: ~F.array_contains("liked", candidate["category_id"]),
    )
    top_per_block = F.inline(
        F.slice(F.sort_array(F.transform(eligible, score_candidate)), 1, top)
    )
    position = F.row_number().over(
        Window.partitionBy("user_id").orderBy("cost", "category_id")
    )
    return (
        users.withColumn("block", all_block_ids)
        .join(blocks, "block")
        .select("user_id", top_per_block)
        .withColumns({"position": position, "score": -F.col("cost")})
        .filter(F.col("position") <= top)
        .select("user_id", "position", "category_id", "score")
    )
