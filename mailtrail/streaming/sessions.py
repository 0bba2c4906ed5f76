"""Incremental sessionization of user engagement events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailtrail import rules
from mailtrail.functions.times import shift_timestamp, get_time_bounds
from mailtrail.operators.engagement import select_timestamped_events, with_recipients
from mailtrail.operators.messages import EVENT_KEY
from mailtrail.operators.sessions import SESSION_GAP, aggregate_email_visits, sessionize
from mailtrail.plans.results import cached
from mailtrail.scale.joins import join_skewed
from mailtrail.sources.following import sync_index
from mailtrail.sources.readers import read_table
from mailtrail.sources.store import TableStore
from mailtrail.streaming.runner import Stream, deduplicate_stream, start_stream


def stream_engagement_sessions(
    events: Stream, queue_path: str, output: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Maintain `sessions` as opens and clicks arrive. A late event may merge two sessions.

    Spark's session window needs a watermark to emit changes, and would hold a user's events in one
    task. Instead, visits are persisted and each batch re-sessionizes only the affected time range.
    Each batch first adds new queue files to a recipient index; events for emails that are not in
    the queue at that point are dropped.
    """
    store = TableStore(events.sparkSession, output)
    join_key = "provider_email_id"
    recipient_index = store.versioned("recipient_index", lookup_by=join_key)
    sessions, visits = (
        store.versioned(name, "user_id") for name in ("sessions", "visits")
    )

    def update_sessions(batch: DataFrame, label: str) -> None:
        queue = read_table(store.spark, "email_queue", queue_path)
        sync_index(recipient_index, queue, "id", join_key, "user_id")
        batch_visits = with_recipients(
            aggregate_email_visits(batch), recipient_index.lookup(batch, join_key)
        )
        new_visits = visits.upsert(
            batch_visits.withColumn("batch", F.lit(label)), label
        )
        if not sessions.exists():
            sessions.publish(sessionize(new_visits), label)
            return
        with cached(
            _find_adjacent_sessions(sessions.lookup(new_visits, "user_id"), new_visits)
        ) as adjacent_sessions:
            rebuilt_sessions = sessionize(
                _find_visits_to_resessionize(
                    visits.lookup(new_visits, "user_id"), new_visits, adjacent_sessions
                )
            )
            # If no rebuilt session has a stored session's start time, it was merged into another.
            changes = rebuilt_sessions.join(
                adjacent_sessions.select(*sessions.keys), sessions.keys, "full"
            )
            flagged_changes = changes.withColumn(
                "absorbed", F.col("session_end").isNull()
            )
            sessions.upsert(flagged_changes, label, remove_where="absorbed")

    distinct_events = deduplicate_stream(
        select_timestamped_events(events, rules.ENGAGED_STATUSES), EVENT_KEY
    )
    return start_stream(
        distinct_events,
        store,
        "sessions",
        update_sessions,
        every_seconds,
        stateful=True,
    )


def _get_user_time_bounds(spans: DataFrame) -> DataFrame:
    return spans.groupBy("user_id").agg(
        F.min("first").alias("since"), F.max("last").alias("until")
    )


def _find_adjacent_sessions(sessions: DataFrame, new_visits: DataFrame) -> DataFrame:
    """Return the stored sessions that the new visits could extend or merge."""
    return join_skewed(sessions, _get_user_time_bounds(new_visits), "user_id").filter(
        (F.col("session_end") >= shift_timestamp("since", -SESSION_GAP))
        & (F.col("session_start") <= shift_timestamp("until", SESSION_GAP))
    )


def _find_visits_to_resessionize(
    visits: DataFrame, new_visits: DataFrame, adjacent_sessions: DataFrame
) -> DataFrame:
    """Return stored visits within the time range of a user's new visits and adjacent sessions."""
    visit_start = F.col("first")
    spans = new_visits.select("user_id", "first", "last").union(
        adjacent_sessions.select("user_id", "session_start", "session_end")
    )
    recent_visits = visits.filter(visit_start >= get_time_bounds(spans, "first")[0])
    visits_with_bounds = join_skewed(
        recent_visits, _get_user_time_bounds(spans), "user_id"
    )
    return visits_with_bounds.filter(
        visit_start.between(F.col("since"), F.col("until"))
    )
