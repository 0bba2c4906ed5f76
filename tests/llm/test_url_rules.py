"""Tests that sweep-based URL rule matching selects the same rule as a brute-force search."""

import random
import re

from mailtrail.llm import queries
from mailtrail.llm.url_rules import apply_url_rules, create_rule_table, sweep
from tests.builders import override_conf
from tests.compare import assert_tables_equal, rows
from tests.llm.corpus import (
    PAGES_SCHEMA,
    run_sql_spec,
    preserves_extra_columns,
    make_df,
    add_extra_columns,
)
from tests.test_scale import SKEW_JOIN_CONF, largest_partition_share

RULES_SCHEMA = "verdict string, host string, path string"


def brute_force_match_url(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(h + p), len(h), verdict, h + p)
        for verdict, h, p in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def test_query_matches_sql_spec(spark, medium_data):
    assert_tables_equal(
        queries.url_verdicts(spark, medium_data),
        run_sql_spec(medium_data, "pages", "deciding_url_rules"),
    )


def test_nested_and_tied_rules_match_brute_force_across_range_partitions(spark):
    rng = random.Random(0)

    def generate_host_and_path(depth):
        host = ".".join(rng.choices(["a", "ab", "a-", "é"], k=rng.randint(1, depth)))
        path = "/" + "".join(rng.choices("x/!\U0010ffff", k=rng.randint(0, depth)))
        return host, rng.choice([path, path, ""])

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(150)
    ]
    urls = ["http://{}{}?q".format(*generate_host_and_path(4)) for _ in range(1500)]
    verdicts_df = apply_url_rules(
        make_df(spark, PAGES_SCHEMA, list(enumerate(urls))),
        make_df(spark, RULES_SCHEMA, rules),
    )
    actual = rows(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    assert actual == [
        (n, *brute_force_match_url(url, rules)) for n, url in enumerate(urls)
    ]


def test_handles_edge_case_urls_and_rules_duplicates_and_column_collisions(spark):
    long_path = "/en/" + "x" * 100_000
    cases = [
        (None, ("", "", None, "ask")),
        ("example.com/en/", ("", "", None, "ask")),
        (
            "x://WWW.Example.COM/en/#a://b",
            ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ),
        (
            "x://É.example.com" + long_path,
            ("É.example.com", long_path, "example.com/en/", "block"),
        ),
        ("x://badexample.com/en/", ("badexample.com", "/en/", "com/", "allow")),
        ("x://example.com?/en/", ("example.com", "", None, "ask")),
        ("x://a.net:80/es/", ("a.net:80", "/es/", None, "ask")),
        ("x://a.org", ("a.org", "", "org", "block")),
    ]
    pages = make_df(
        spark, PAGES_SCHEMA, [(n, url) for n, (url, _) in enumerate(cases)] * 2
    )
    rules = [
        *queries.URL_RULES,
        ("block", "ORG", None),
        (None, "net", ""),
        ("block", None, ""),
    ]
    verdicts_df = apply_url_rules(
        add_extra_columns(pages, "host", "_path", "key"),
        create_rule_table(spark, rules),
        "ask",
    )
    actual = rows(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    assert actual == [
        (n, *expected) for n, (_, expected) in enumerate(cases) for _ in range(2)
    ]
    assert preserves_extra_columns(verdicts_df, "_path", "key")


def test_empty_pages_or_rules(spark):
    assert apply_url_rules(
        make_df(spark, PAGES_SCHEMA, []), create_rule_table(spark, queries.URL_RULES)
    ).isEmpty()
    unmatched_df = apply_url_rules(
        make_df(spark, PAGES_SCHEMA, [(1, "x://a/")]), create_rule_table(spark, [])
    )
    assert rows(unmatched_df, "rule", "verdict") == [(None, "allow")]


def test_sweep_spreads_hot_prefix_across_partitions(spark):
    keys_df = spark.range(20_000).selectExpr("concat('com.hot./', id) AS key")
    with override_conf(spark, SKEW_JOIN_CONF):
        matches_df = sweep(
            keys_df,
            make_df(spark, "key string, value int", [("com.", 1), ("com.hot.", 2)]),
        )
        assert largest_partition_share(matches_df) < 0.5 and rows(
            matches_df.distinct()
        ) == [([1, 2],)]
