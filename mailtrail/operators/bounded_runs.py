"""Simulate repeated bounded reconciliation runs over a backlog that is sorted once.

Each run selects the lowest open ids as candidates and updates the lowest of those that need it. A
row that reaches a final status frees its candidate slot, while a non-final row holds it forever.
Only the positions of the first `candidate_limit` non-final rows matter: runs between them have the
same batch size, and no run gets past them. A single aggregate expression over that bounded array
computes these series of runs, so the array stays on the cluster and no run needs its own Spark job.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.operators.reconcile import cap_batch
from mailtrail.scale.sequences import with_row_numbers
from mailtrail.sources.folders import materialize

# A series is consecutive runs with one batch size. Of the rows `updated` earlier, `kept` stay open.
_SERIES_FIELDS = "first_run", "runs", "batch_size", "updated", "kept"


def bounded_runs(
    backlog: DataFrame, candidate_limit: int, update_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return one row per run, through the first that updates nothing, and the updated rows.

    `backlog` holds each open email's `id`, its target `status_id` and a `changed` flag.
    """
    numbered_backlog = with_row_numbers(backlog, ["id"], "position")
    run_plan = _summarize_backlog(numbered_backlog, candidate_limit).select(
        "rows",
        "due",
        "settled",
        _build_run_series(candidate_limit, update_limit).alias("series"),
    )
    run_plan = materialize(run_plan, "series")

    run_offset = F.col("nth")
    batch_size = F.col("batch_size")
    updated_count = F.col("updated") + run_offset * batch_size
    open_count = F.col("rows") - updated_count + F.col("kept")
    series = run_plan.select("rows", "due", F.inline("series")).filter(
        F.col("runs") > 0
    )
    runs = series.withColumn(
        "nth", F.explode(F.sequence(F.lit(0), F.col("runs") - 1))
    ).select(
        (F.col("first_run") + run_offset).cast("int").alias("run"),
        F.least(open_count, F.lit(candidate_limit)).alias("candidates"),
        batch_size,
        (batch_size > 0).alias("more_to_process"),
        (F.col("due") - updated_count - batch_size).alias("pending"),
    )

    total_updated = F.element_at("series", -1)["updated"]
    skipped_positions = F.filter(
        "settled", lambda position, index: position - index <= total_updated
    )
    (last_position,) = run_plan.select(
        total_updated + F.size(skipped_positions)
    ).first()
    updates = numbered_backlog.filter(
        F.col("changed") & (F.col("position") <= last_position)
    )
    return runs, updates.drop("position")


def _summarize_backlog(numbered_backlog: DataFrame, candidate_limit: int) -> DataFrame:
    """Return one row with the total (`rows`) and changed (`due`) counts and non-final positions.

    `settled` holds the positions of unchanged non-final rows, and `moving` holds the ranks of the
    other non-final rows among all changed rows. Every row with a final target status is changed.
    """
    row_count, changed_count = numbered_backlog.agg(
        F.count("*"), F.count_if("changed")
    ).first()
    non_final = numbered_backlog.filter(~F.col("status_id").isin(rules.FINAL_STATUSES))
    capped_non_final = cap_batch(
        non_final.select("position", "changed"), candidate_limit, "position"
    )
    unchanged_positions, changed_positions = (
        F.sort_array(F.collect_list(F.when(condition, F.col("position"))))
        for condition in (~F.col("changed"), F.col("changed"))
    )

    def rank_among_changed(position: Column) -> Column:
        return _binary_search_count(
            "settled", position, candidate_limit, lambda count: position - count
        )

    return (
        capped_non_final.agg(
            unchanged_positions.alias("settled"), changed_positions.alias("moving")
        )
        .withColumn("moving", F.transform("moving", rank_among_changed))
        .withColumns(
            {
                "rows": F.lit(row_count).cast("long"),
                "due": F.lit(changed_count).cast("long"),
            }
        )
    )


def _build_run_series(candidate_limit: int, update_limit: int) -> Column:
    """Build the series array; each ends when a non-final row takes a slot or few changes remain."""

    def build_next_series(previous: Column) -> Column:
        updated_count = previous["updated"] + previous["runs"] * previous["batch_size"]

        def last_candidate_position(updated_open_count: Column) -> Column:
            return updated_count - updated_open_count + candidate_limit

        def build_series(updated_open_count: Column, unchanged_count: Column) -> Column:
            remaining = F.col("due") - updated_count
            batch_size = F.least(
                F.lit(update_limit),
                remaining,
                candidate_limit - updated_open_count - unchanged_count,
            )
            rows_to_boundary = F.least(
                F.get("moving", updated_open_count) - updated_count - 1,
                F.get("settled", unchanged_count)
                - last_candidate_position(updated_open_count)
                - 1,
                remaining - batch_size,
            )
            num_runs = F.when(
                batch_size > 0, F.call_function("div", rows_to_boundary, batch_size) + 1
            ).otherwise(1)
            return _series_struct(
                previous["first_run"] + previous["runs"],
                num_runs,
                batch_size,
                updated_count,
                updated_open_count,
            )

        def build_from_open_count(updated_open_count: Column) -> Column:
            return _binary_search_count(
                "settled",
                last_candidate_position(updated_open_count),
                candidate_limit,
                lambda n: build_series(updated_open_count, n),
            )

        return _binary_search_count(
            "moving", updated_count, candidate_limit, build_from_open_count
        )

    def append_next_series(acc: Column, _: Column) -> Column:
        previous = F.element_at(acc, -1)
        appended = F.concat(acc, F.array(build_next_series(previous)))
        return F.when(previous["batch_size"] > 0, appended).otherwise(acc)

    # One step per non-final row, plus three: the last full batches, a partial batch, the empty run.
    steps = F.sequence(F.lit(1), F.size("moving") + F.size("settled") + 3)
    return F.aggregate(
        steps, F.array(_series_struct(1, 0, 1, 0, 0)), append_next_series
    )


def _series_struct(*values: Column | int) -> Column:
    return F.struct(
        *(F.lit(v).cast("long").alias(name) for name, v in zip(_SERIES_FIELDS, values))
    )


def _binary_search_count(
    array_col: str,
    upper_bound: Column,
    max_size: int,
    finish: Callable[[Column], Column],
) -> Column:
    """Count values <= `upper_bound` in a sorted array of at most `max_size`, then apply `finish`."""
    strides = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(max(max_size, 1).bit_length())))
    )

    def advance(count: Column, stride: Column) -> Column:
        next_count = (count + stride).cast("int")
        in_bounds = (count + stride <= F.size(array_col)) & (
            F.get(array_col, next_count - 1) <= upper_bound
        )
        return F.when(in_bounds, next_count).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance, finish)
