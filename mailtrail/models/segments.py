"""Cluster users by email engagement.

Implements Lloyd's k-means as Spark aggregations over the distinct points, because MLlib's version
does not accept initial centroids from Python. Initialising from equal-width bins of open rate makes
runs deterministic, keeps the labels in a meaningful order and can only improve on those bins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import sum_or_zero
from mailtrail.operators.engagement import filter_sent_emails, with_event_flags
from mailtrail.sources.folders import materialize

_STATUSES_BY_FEATURE = {
    "open_share": rules.ENGAGED_STATUSES,
    "click_share": [rules.CLICKED],
    "bounce_share": [rules.BOUNCED],
}
_CONVERGENCE_THRESHOLD = 0.005

# A squared distance this small is floating-point error in a centroid, not a distinct point.
_EPSILON = 1e-28

Centroids = dict[int, list[float]]


def cluster_users_by_engagement(
    queue: DataFrame, events: DataFrame, segments: int = 5, least_emails: int = 3
) -> DataFrame:
    """Return each user's open, click and bounce rates and their k-means segment."""
    users = (
        with_event_flags(
            filter_sent_emails(queue, "user_id"), events, **_STATUSES_BY_FEATURE
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("emails"),
            *(F.count_if(name).alias(name) for name in _STATUSES_BY_FEATURE)
        )
        .filter(F.col("emails") >= least_emails)
        .select(
            "user_id",
            *(
                (F.col(name) / F.col("emails")).alias(name)
                for name in _STATUSES_BY_FEATURE
            )
        )
    )
    users = materialize(users, "user-shares")
    points = materialize(
        users.groupBy(*_STATUSES_BY_FEATURE).agg(F.count("*").alias("users")),
        "share-points",
    )
    threshold_checks = (F.col("open_share") >= i / segments for i in range(1, segments))
    initial_segment = sum((check.cast("int") for check in threshold_checks), F.lit(0))
    return users.withColumn("segment", _run_kmeans(points, initial_segment, segments))


def _run_kmeans(points: DataFrame, segment: Column, num_segments: int) -> Column:
    """Reassign points to their nearest centroid until the user reassignment rate is negligible."""
    centroids, _ = _compute_centroids_and_reassignment_rate(points, segment, segment)
    while centroids:
        seeded_centroids = _seed_empty_clusters(points, centroids, num_segments)
        next_segment = _min_squared_distance(seeded_centroids)["segment"]
        next_centroids, reassignment_rate = _compute_centroids_and_reassignment_rate(
            points, next_segment, segment
        )
        if reassignment_rate <= _CONVERGENCE_THRESHOLD and len(seeded_centroids) == len(
            centroids
        ):
            break
        segment, centroids = next_segment, next_centroids
    return segment


def _compute_centroids_and_reassignment_rate(
    points: DataFrame, segment: Column, previous_segment: Column
) -> tuple[Centroids, float]:
    weight = F.col("users")
    rows = (
        points.withColumns({"segment": segment, "before": previous_segment})
        .groupBy("segment")
        .agg(
            F.sum(weight).alias("users"),
            sum_or_zero(F.when(F.col("segment") != F.col("before"), weight)).alias(
                "moved"
            ),
            F.array(
                *(
                    F.sum(F.col(name) * weight) / F.sum(weight)
                    for name in _STATUSES_BY_FEATURE
                )
            ).alias("mean"),
        )
        .collect()
    )
    reassignment_rate = sum(row["moved"] for row in rows) / max(
        1, sum(row["users"] for row in rows)
    )
    return {row["segment"]: row["mean"] for row in rows}, reassignment_rate


def _seed_empty_clusters(
    points: DataFrame, centroids: Centroids, num_segments: int
) -> Centroids:
    """Seed each empty cluster with the point farthest from all centroids, if one remains."""
    seeded_centroids = dict(centroids)
    for segment in sorted(set(range(num_segments)) - set(centroids)):
        distance = _min_squared_distance(seeded_centroids)["distance"]
        farthest = points.agg(
            F.max(F.struct(distance, F.array(*_STATUSES_BY_FEATURE)))
        ).first()[0]
        if farthest[0] > _EPSILON:
            seeded_centroids[segment] = farthest[1]
    return seeded_centroids


def _min_squared_distance(centroids: Centroids) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            F.pow(F.col(name) - value, 2)
            for name, value in zip(_STATUSES_BY_FEATURE, centroid)
        )

    distances = [
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in centroids.items()
    ]
    return F.array_min(F.array(*distances))
