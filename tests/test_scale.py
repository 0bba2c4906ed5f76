"""Tests that skew-safe operations match brute force and distribute hot keys across partitions."""

import random
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mailtrail.functions.times import SECOND
from mailtrail.scale import joins, sequences
from mailtrail.scale.components import find_connected_components
from tests.builders import T1, override_conf
from tests.compare import get_explain_output, rows

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
parametrize_hot_keys = pytest.mark.parametrize("hot", [[], ["a"], ["a", "b", None]])


def make_df(spark, columns, records):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*records))))))


def make_skewed_df(spark, num_rows=90_000):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).cast("string")
    return spark.range(num_rows).select(
        "id", key.alias("key"), F.md5(F.hex("id")).alias("text")
    )


def largest_partition_share(df):
    sizes = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
    )
    counts = sizes.field("counts").to_pylist()
    return max(counts) / sum(counts)


@parametrize_hot_keys
def test_window_measures_match_brute_force(spark, hot):
    choice = random.Random(0).choice
    records = [
        (choice(["a", "a", "b", "c", None]), n, choice([None] * 9 + [n % 7]))
        for n in range(200)
    ]
    value = F.col("value")
    result = sequences.with_window_measures(
        make_df(spark, ["key", "place", "value"], records),
        "key",
        ["place"],
        hot,
        total=sequences.sum_before(value),
        least=sequences.min_before(value),
        last=sequences.last_before(value),
        following=sequences.next_value(F.col("place")),
    )
    actual = rows(result)
    assert len(actual) == len(records)
    for key, position, _, *measures in actual:
        preceding = [
            v for k, p, v in records if k == key and p < position and v is not None
        ]
        following = min(
            (p for k, p, _ in records if k == key and p > position), default=None
        )
        last = preceding[-1] if preceding else None
        assert measures == [
            sum(preceding),
            min(preceding, default=None),
            last,
            following,
        ]


@parametrize_hot_keys
@pytest.mark.parametrize("start, end", [(-7, 0), (0, 5), (-2, 3)])
def test_time_range_counts_match_brute_force(spark, hot, start, end):
    seconds = random.Random(1).sample(range(120), 60)
    records = [(key, T1 + n * SECOND, n % 3 + 1) for key in "ac" for n in seconds]
    bounds = (timedelta(seconds=start), timedelta(seconds=end))
    events_df = make_df(spark, ["key", "time", "weight"], records)
    expected = [
        (
            key,
            time,
            weight,
            sum(
                w
                for k, t, w in records
                if k == key and bounds[0] <= t - time < bounds[1]
            ),
        )
        for key, time, weight in records
    ]
    counts_df = sequences.count_in_time_range(
        events_df, "key", "time", "weight", bounds, hot
    )
    assert rows(counts_df) == sorted(expected)


def test_hot_key_must_exceed_both_row_count_and_share_thresholds(spark):
    skewed_df = make_skewed_df(spark)
    assert sequences.detect_hot_keys(skewed_df, "key") == []
    with override_conf(spark, {sequences.HOT_ROWS_SETTING: 1000}):
        assert sequences.detect_hot_keys(skewed_df, "key") == ["0"]
        assert (
            sequences.detect_hot_keys(
                skewed_df.withColumn("key", F.col("id") % 50), "key"
            )
            == []
        )
        assert sequences.detect_hot_keys(
            skewed_df.withColumn("key", F.nullif("key", F.lit("0"))), "key"
        ) == [None]


def test_window_measures_distribute_hot_key_across_partitions(spark):
    single_key_df = spark.range(50_000).withColumn("key", F.lit("a"))
    with override_conf(spark, SKEW_JOIN_CONF):
        numbered_df = sequences.with_window_measures(
            single_key_df, "key", ["id"], ["a"], n=sequences.sum_before(F.lit(1))
        )
        assert largest_partition_share(numbered_df) < 0.25
        assert numbered_df.filter("n <> id").isEmpty()


def test_skew_join_to_aggregate_splits_hot_key(spark):
    skewed_df = make_skewed_df(spark)
    counts_df = skewed_df.groupBy("key").count()
    with override_conf(spark, SKEW_JOIN_CONF):
        assert largest_partition_share(skewed_df.join(counts_df, "key", "left")) > 1 / 3
        assert (
            largest_partition_share(
                joins.join_skewed(skewed_df, counts_df, "key", "left")
            )
            < 0.15
        )


def test_keys_are_broadcast_only_below_size_limit(spark, monkeypatch):
    df = make_skewed_df(spark, 30)
    keys_df = df.filter("id = 1")
    in_list_df = joins.prefilter_by_broadcast(df, keys_df, "key")
    assert "Join" not in get_explain_output(in_list_df) and rows(in_list_df, "id") == [
        (1,)
    ]
    monkeypatch.setattr(joins, "LISTED_BYTES", 10)
    with override_conf(spark, SKEW_JOIN_CONF):
        joined_df = joins.prefilter_by_broadcast(df, keys_df, "key")
        assert "BroadcastHashJoin" in get_explain_output(joined_df) and rows(
            joined_df, "id"
        ) == [(1,)]
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    assert joins.prefilter_by_broadcast(df, keys_df, "key") is df


def test_bloom_prefilter_keeps_all_matches_and_few_false_positives_within_size_limits(
    spark, monkeypatch
):
    df = make_skewed_df(spark, 9000)
    keys_df = df.filter("id % 3 = 1")
    assert joins.prefilter_by_bloom(df, keys_df, "key") is df
    monkeypatch.setattr(joins, "SCREEN_FROM_BYTES", 0)
    filtered_df = joins.prefilter_by_bloom(df, keys_df, "key")
    assert (
        keys_df.exceptAll(filtered_df).isEmpty()
        and filtered_df.filter("id % 3 = 2").count() < 300
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    assert joins.prefilter_by_bloom(df, keys_df, "key") is df


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = (
        list(zip(chain, chain[1:]))
        + [(999, n) for n in range(500, 700)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )
    assert (
        rows(find_connected_components(make_df(spark, ["a", "b"], edges * 2), "a", "b"))
        == expected
    )
