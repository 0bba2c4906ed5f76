"""Allow and block rules for URLs, applied with a sort-merge range join.

With its labels reversed, a host sorts next to its subdomains (`com.example.`, `com.example.www.`),
so a rule's host defines a key interval, as does its path prefix. These intervals can nest but never
partially overlap. A sweep over URLs and interval endpoints in key order can therefore maintain a
stack of open intervals, which are exactly the ones containing the current URL.

A rule constrains both host and path, which no single sort order can express. The first sweep finds
the rule hosts that match each URL, and the second finds the longest matching path rule for each of
those hosts. Both run on distinct URLs split into evenly sized range partitions, so a hot host is
spread across tasks. The rules table can be any size.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailtrail.llm.columns import (
    lower_ascii,
    null_to_empty,
    unique_column_names,
    url_host,
    url_path,
)
from mailtrail.session import shuffle_partitions
from mailtrail.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"

_SAMPLES_PER_RANGE = 20
# This byte never occurs in UTF-8, so `prefix + _MAX_KEY_SENTINEL` sorts after every key with that
# prefix.
_MAX_KEY_SENTINEL = b"\xff"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few `(verdict, host, path)` rules.

    Read large blocklists from files instead.
    """
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(0, 1, 1, 1).select(F.inline(typed_rows))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, the winning `rule` and its `verdict` to each row, based on its `url`.

    A rule `(verdict, host, path)` matches URLs on its host or any subdomain whose path starts with
    the rule's path. The longest rule wins, with ties broken by the longer host and then in favour
    of `block`. If no rule matches, `rule` is null and the verdict is `default`. A null URL or one
    without `://` has an empty host and path. Duplicate rows are preserved, and existing columns
    with the added names are overwritten. Rules without a host or verdict are ignored; a rule
    without a path matches all paths. URLs are never truncated, and empty input produces an empty
    result.
    """
    host_col, path_col, hash_col, best_rule_col = unique_column_names(
        pages, "host", "path", "digest", "best"
    )
    parsed_df = pages.withColumns(
        {host_col: url_host("url"), path_col: url_path("url")}
    )
    distinct_urls = materialize(
        parsed_df.select(host_col, path_col).toDF("host", "path").distinct(), "urls"
    )
    winning_rules = _find_winning_rules(distinct_urls, _normalize_rules(rules)).toDF(
        host_col, path_col, best_rule_col
    )
    # As in `join_skewed`, the extra join key lets Spark measure both sides and split a skewed URL.
    left, right = (
        df.withColumn(hash_col, F.xxhash64(host_col, path_col))
        for df in (parsed_df, winning_rules)
    )
    joined_df = left.join(right, [hash_col, host_col, path_col], "left")
    return joined_df.withColumns(
        {
            "host": F.col(host_col),
            "path": F.col(path_col),
            "rule": F.col(best_rule_col)["rule"],
            "verdict": F.coalesce(F.col(best_rule_col)["verdict"], F.lit(default)),
        }
    ).drop(host_col, path_col, hash_col, best_rule_col)


def _reversed_host_key(host: Column | str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one valid rule per host key and path. The `decision` struct sorts by precedence."""
    host = lower_ascii(F.col("host"))
    path = null_to_empty("path")
    decision = F.struct(
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        F.col("verdict"),
        F.concat(host, path).alias("rule"),
    )
    complete_rules = rules.filter((host != "") & F.col("verdict").isNotNull())
    valid_rules = complete_rules.filter(~host.rlike("[/?#]") & ~path.rlike("[?#]"))
    grouped_rules = valid_rules.groupBy(
        _reversed_host_key(host).alias("host_key"), path.alias("path")
    )
    return materialize(
        grouped_rules.agg(F.max(decision).alias("decision")), "url-rules"
    )


def _find_winning_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence rule for each URL that has a match.

    Each sort key is suffixed with the rest of its URL, so keys are unique and range boundaries can
    fall anywhere.
    """
    urls_by_host = urls.withColumn("key", F.concat(_reversed_host_key("host"), "path"))
    rule_hosts = rules.select(
        F.col("host_key").alias("key"), F.col("host_key").alias("value")
    )
    host_matches = sweep(urls_by_host, rule_hosts.distinct())

    path_key = F.concat("host_key", F.lit("/"), "path")
    urls_by_path = host_matches.select(
        "host", "path", F.explode("stack").alias("host_key")
    ).select("host", "path", F.concat(path_key, F.lit("#"), "host").alias("key"))
    rule_paths = rules.select(path_key.alias("key"), F.col("decision").alias("value"))
    path_matches = sweep(materialize(urls_by_path, "urls"), rule_paths).filter(
        F.size("stack") > 0
    )
    return path_matches.groupBy("host", "path").agg(
        F.max(F.element_at("stack", -1)).alias("best")
    )


def sweep(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace each point's `key` with `stack`, the `value`s of matching prefixes, shortest first.

    `prefixes` must have distinct `key`s. Each interval is replicated to every range partition it
    overlaps, so partitions are swept independently. The stack depth is a running sum of pushes and
    pops, and the entry at each level is the last value pushed to that level.
    """
    key = F.col("key").cast("binary")
    end_key = F.concat(key, F.lit(_MAX_KEY_SENTINEL))
    boundaries = _compute_range_boundaries(
        points.select("key").union(prefixes.select("key"))
    )
    push = F.struct(key.alias("at"), F.lit(1).alias("step"))
    pop = F.struct(end_key.alias("at"), F.lit(-1).alias("step"))
    range_indices = F.sequence(
        _find_range_index(key, boundaries), _find_range_index(end_key, boundaries)
    )
    interval_events = prefixes.withColumn("range", F.explode(range_indices)).select(
        "range", "value", F.inline(F.array(push, pop))
    )
    point_events = points.withColumns(
        {"range": _find_range_index(key, boundaries), "at": key, "step": F.lit(0)}
    )

    sweep_window = Window.partitionBy("range").orderBy("at", F.desc("step"))
    running_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    depth = F.sum("step").over(running_window).cast("int")
    max_depth = (
        interval_events.select(depth.alias("height")).agg(F.max("height")).first()[0]
        or 1
    )
    push_level = F.when(F.col("step") == 1, F.col("height"))
    stack_entries = [
        F.last(F.when(push_level == level, F.col("value")), ignorenulls=True).over(
            running_window
        )
        for level in range(1, max_depth + 1)
    ]
    return (
        point_events.drop("key")
        .unionByName(interval_events, allowMissingColumns=True)
        .withColumn("height", depth)
        .withColumn("stack", F.slice(F.array(*stack_entries), 1, F.col("height")))
        .filter(F.col("step") == 0)
        .drop("range", "at", "step", "value", "height")
    )


def _compute_range_boundaries(keys: DataFrame) -> list[str]:
    """Sample hex-encoded boundaries that split the keys into evenly sized ranges.

    The boundaries affect only partition balance, never the results.
    """
    sample_size = _SAMPLES_PER_RANGE * shuffle_partitions(keys.sparkSession)
    sample = keys.sample(min(1.0, sample_size / max(keys.count(), 1)), seed=0)
    sorted_keys = sorted(
        row[0] for row in sample.select(F.hex(F.left("key", F.lit(256)))).collect()
    )
    return sorted_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _find_range_index(key: Column, boundaries: list[str]) -> Column:
    """Return the number of boundaries less than or equal to the key, using binary search."""
    boundary_array = F.split(F.lit(",".join(boundaries)), ",")
    steps = [2**power for power in reversed(range(len(boundaries).bit_length() + 1))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= F.hex(key), index + step
        ).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)
