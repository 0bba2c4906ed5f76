"""Skew-tolerant window calculations: running totals and lag/lead values per key.

A window function sorts all rows of a key in one task. Here the rows of a hot key are first range
partitioned into consecutive blocks, and the window runs per block. Each block is also aggregated
into one summary row, which is then used to carry values across block boundaries. Other keys form
a single block, so without hot keys the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mailtrail.functions.columns import holds, explode_rows
from mailtrail.functions.times import to_micros
from mailtrail.scale.joins import join_skewed
from mailtrail.session import shuffle_partitions
from mailtrail.sources.folders import materialize

# Keys with fewer rows than this sort quickly, so splitting them is not worth the overhead.
HOT_ROWS_SETTING = "spark.mailtrail.hotKeyRows"
DEFAULT_HOT_ROWS = 100_000
_SAMPLES_PER_HOT_KEY = 100
_BLOCK_KEY = ["_key", "_block"]


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over preceding or following rows, and how to merge it across blocks."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure for the sum over all preceding rows, or 0 if there are none."""
    return WindowMeasure(
        value,
        over=lambda value, window: F.coalesce(
            F.sum(value).over(_preceding_rows(window)), F.lit(0)
        ),
        summarize=lambda value, sort_key: F.sum(value),
        combine=lambda block_sum, carryover: block_sum
        + F.coalesce(carryover, F.lit(0)),
    )


def min_before(value: Column) -> WindowMeasure:
    """Return a measure for the minimum over all preceding rows."""
    return WindowMeasure(
        value,
        over=lambda value, window: F.min(value).over(_preceding_rows(window)),
        summarize=lambda value, sort_key: F.min(value),
        combine=F.least,
    )


def last_before(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value in the preceding rows."""
    return WindowMeasure(
        value,
        over=lambda value, window: F.last(value, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summarize=lambda value, sort_key: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def next_value(value: Column) -> WindowMeasure:
    """Return a measure for the value in the next row (`lead`). `value` must never be null."""
    return WindowMeasure(
        value,
        over=lambda value, window: F.lead(value).over(window),
        summarize=F.min_by,
        combine=F.coalesce,
    )


def detect_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the keys that would each fill over half a shuffle partition, estimated by sampling.

    There are therefore at most twice as many hot keys as partitions. The list only affects load
    balancing, never results, so it may come from any cheap table with a similar key distribution.
    """
    spark = rows.sparkSession
    min_rows = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    max_keys = 2 * shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    sampled = rows.select(key).sample(fraction, seed=0)
    counts = sampled.rollup(key).agg(
        F.count("*").alias("rows"), F.grouping(key).alias("is_total")
    )
    frequent_keys = counts.filter(F.col("rows") >= min_rows * fraction)
    top_counts = frequent_keys.orderBy(F.desc("is_total"), F.desc("rows")).take(
        max_keys + 1
    )
    return [
        row[key]
        for row in top_counts[1:]
        if row["rows"] * max_keys > top_counts[0]["rows"]
    ]


def with_window_measures(
    rows: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[str],
    hot_keys: list,
    store_first: bool = False,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by `keys` and sorted ascending by `order_by`.

    `order_by` must be unique within each key. `hot_keys` lists the values of the first key column
    to split, as returned by `detect_hot_keys`. Hot and regular rows are filtered separately, so set
    `store_first` to materialize the input if it comes from a join or is costly to compute twice.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not hot_keys:
        return _apply_window(rows, keys, order_by, measures)
    if store_first:
        rows = materialize(rows, "rows-to-order")
    is_hot = _isin_null_safe(F.col(keys[0]), hot_keys)
    regular_rows = _apply_window(rows.filter(~holds(is_hot)), keys, order_by, measures)
    return regular_rows.unionByName(
        _apply_blockwise_window(rows.filter(is_hot), keys, order_by, measures)
    )


def with_row_numbers(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number and materialize the result.

    `rows` should already be materialized, and `order_by` must be unique.
    """
    single_group = rows.withColumn("_all", F.lit("all"))
    hot_keys = detect_hot_keys(single_group, "_all")
    counted = with_window_measures(
        single_group, "_all", order_by, hot_keys, _ahead=sum_before(F.lit(1))
    )
    return materialize(
        counted.select(*rows.columns, (F.col("_ahead") + 1).alias(output_col)),
        "numbered",
    )


def count_in_time_range(
    rows: DataFrame,
    key: str,
    time_col: str,
    weight_col: str,
    bounds: tuple[timedelta, timedelta],
    hot_keys: list,
    store_first: bool = False,
) -> DataFrame:
    """Add `nearby`: the key's total weight in `[time_col + bounds[0], time_col + bounds[1])`.

    `rows` must have one row per key and timestamp. This is a sweep line: each row emits a delta
    where it enters and leaves the range, and the result is the running total of the deltas. That
    is linear however dense the rows are, whereas a self-join or a sliding window frame would be
    quadratic in a burst. See `with_window_measures` for `hot_keys` and `store_first`.
    """
    if hot_keys and store_first:
        rows = materialize(rows, "moments")
    start, end = (to_micros(bound) for bound in bounds)
    sign_by_offset = {0: 0} | {-end: 1, -start: -1}
    deltas = [
        (F.unix_micros(time_col) + offset, kind, F.col(weight_col) * sign)
        for kind, (offset, sign) in enumerate(sign_by_offset.items())
    ]
    delta_rows = rows.select("*", explode_rows(["_at", "_kind", "_change"], *deltas))
    totals = with_window_measures(
        delta_rows, key, ["_at", "_kind"], hot_keys, nearby=sum_before(F.col("_change"))
    )
    return totals.filter(F.col("_kind") == 0).drop("_at", "_kind", "_change")


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's row count as `rows` and its nearest-rank percentiles as `p<percent>`.

    Spark's exact percentile collects a group's values in one task. This ranks them with
    `with_window_measures` instead.
    """
    counts = materialize(rows.groupBy(*keys, value_col).count(), "value-counts")
    hot_keys = detect_hot_keys(counts, keys[0])
    ranked = with_window_measures(
        counts, keys, [value_col], hot_keys, below=sum_before(F.col("count"))
    )
    # Wrap the keys in a struct to make the join to the group sizes null-safe.
    group_key = F.struct(*keys).alias("_group")
    group_sizes = counts.groupBy(group_key).agg(F.sum("count").alias("rows"))
    joined = join_skewed(ranked.select("*", group_key), group_sizes, "_group")

    def nearest_rank_percentile(percent: int) -> Column:
        reaches_rank = (F.col("below") + F.col("count")) * 100 >= F.col(
            "rows"
        ) * percent
        return F.min(F.when(reaches_rank, F.col(value_col))).alias(f"p{percent}")

    return joined.groupBy(*keys, "rows").agg(*map(nearest_rank_percentile, percents))


def _isin_null_safe(key: Column, values: list) -> Column:
    is_in_values = key.isin([value for value in values if value is not None])
    return is_in_values | key.isNull() if None in values else is_in_values


def _apply_window(
    rows: DataFrame,
    keys: list[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns(
        {name: m.over(m.value, window) for name, m in measures.items()}
    )


def _apply_blockwise_window(
    rows: DataFrame,
    keys: list[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    # Range bounds come from sampling, so materialize the blocks to keep both reads consistent.
    num_partitions = shuffle_partitions(rows.sparkSession)
    partitioned = rows.repartitionByRange(num_partitions, *keys, *order_by)
    blocks = materialize(
        partitioned.withColumn("_block", F.spark_partition_id()), "hot-key-blocks"
    )
    blocks = blocks.withColumn("_key", F.struct(*keys))

    # One block per task: hash partitioning would put several blocks in some tasks and none in others.
    windowed = _apply_window(
        blocks.repartitionById(num_partitions, "_block"), _BLOCK_KEY, order_by, measures
    )
    joined = windowed.join(
        F.broadcast(_compute_block_carryover(blocks, order_by, measures)),
        _BLOCK_KEY,
        "left",
    )
    carryover = F.col("_carried")
    combined = {
        name: m.combine(F.col(name), carryover[name]) for name, m in measures.items()
    }
    return joined.withColumns(combined).drop(*_BLOCK_KEY, "_carried")


def _compute_block_carryover(
    blocks: DataFrame, order_by: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Compute the values carried into each block from the other blocks of the same key.

    Only a block's first and last key can span other blocks, so there are at most two rows per block.
    """
    summaries = blocks.groupBy(*_BLOCK_KEY).agg(
        *(
            m.summarize(m.value, F.struct(*order_by)).alias(name)
            for name, m in measures.items()
        )
    )
    key_window = Window.partitionBy("_key")
    ordered_window = key_window.orderBy("_block")
    carryover = F.struct(
        *(
            m.over(F.col(name), ordered_window).alias(name)
            for name, m in measures.items()
        )
    )
    with_carryover = summaries.withColumns(
        {"_carried": carryover, "_blocks": F.count("*").over(key_window)}
    )
    return with_carryover.filter(F.col("_blocks") > 1).select(*_BLOCK_KEY, "_carried")
