"""Test column expressions against Python's json, datetime and hmac. All input is synthetic."""

import base64
import json
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailtrail.functions import times
from mailtrail.functions.signing import SigningKey
from mailtrail.functions.strict_json import Json, with_parsed_json
from tests import builders
from tests.builders import at, compute_signature

fast_hypothesis_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)

json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=4),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(max_size=2), inner),
    max_leaves=5,
)
json_fragments = st.text('{}[],:"\\ 01.-eE\n', max_size=4)
fuzzed_json = st.builds(
    lambda prefix, value, suffix: prefix + json.dumps(value) + suffix,
    json_fragments,
    json_values,
    json_fragments,
)


def texts(spark, values):
    return spark.createDataFrame(pa.table({"text": pa.array(values, pa.string())}))


def column(df, expr):
    return df.select(expr).toArrow().column(0).to_pylist()


def is_valid_json(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


@fast_hypothesis_settings
@given(st.lists(fuzzed_json | json_fragments, min_size=40, max_size=80))
def test_strict_json_validation_matches_python(spark, values):
    parsed = with_parsed_json(texts(spark, values), F.col("text"), "doc")
    assert column(parsed, F.col("doc").isNotNull()) == [
        is_valid_json(value) for value in values
    ]


def test_strict_json_rejects_nonstandard_syntax(spark):
    values = [
        None,
        "",
        "NaN",
        "{'a':1}",
        '{"a":1}x',
        "1,2",
        "1]",
        "[1,]",
        "01",
        '"a\tb"',
        "/**/1",
    ]
    parsed = with_parsed_json(texts(spark, values), F.col("text"), "doc")
    assert not any(column(parsed, F.col("doc").isNotNull()))


def test_only_null_false_zero_and_empty_string_count_as_missing(spark):
    cases = {
        '"0"': "0",
        '"false"': "false",
        '" "': " ",
        "[ ]": "[]",
        "{}": "{}",
        "1.5": "1.5",
    }
    cases |= dict.fromkeys(["null", "false", '""', "0", "-0", "0.00", "0e9", "-0e1"])
    parsed = with_parsed_json(texts(spark, list(cases)), F.col("text"), "doc")
    assert column(parsed, Json("doc").filled_text) == list(cases.values())


def test_parse_rfc3339(spark):
    valid_cases = {
        "2024-02-29T23:59:59Z": at("2024-02-29 23:59:59"),
        "2024-01-01t00:00:00.5z": at("2024-01-01 00:00:00.5"),
        "2024-01-01T00:00:00.123456789+05:30": at("2023-12-31 18:30:00.123456"),
        "2024-01-01T00:00:00-23:59": at("2024-01-01 23:59"),
        "1969-12-31T23:59:59.999-00:00": at("1969-12-31 23:59:59.999"),
        "9999-12-31T23:59:59Z": at("9999-12-31 23:59:59"),
    }
    invalid_inputs = [
        *(None, "", "2024", "2024-01-01", "1704067200", "2024-01-01T00:00:00"),
        *("2023-02-29T00:00:00Z", "2024-01-01T24:00:00Z", "2024-01-01T00:00:00+24:00"),
        *("2024-01-01T00:00:00Z\n", " 2024-01-01T00:00:00Z", "2024-01-01T00:00:00.Z"),
        *("0000-01-01T00:00:00Z", "9999-12-31T23:59:59-01:00"),
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    with builders.override_conf(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    ):
        parsed = column(texts(spark, list(cases)), times.parse_rfc3339(F.col("text")))
    assert parsed == list(cases.values())


def test_calendar_units_truncate_in_utc_regardless_of_session_timezone(spark):
    timestamp = times.timestamp_literal(at("1969-12-31 23:59:59.999999"))
    shifted_across_dst = times.shift_timestamp(
        times.timestamp_literal(datetime(2024, 3, 8, 12)), 7 * times.DAY
    )
    unit_fns = [times.utc_day, times.utc_week, times.utc_month, times.utc_hour]
    with builders.override_conf(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    ):
        row = column(
            spark.range(1),
            F.struct(*(fn(timestamp) for fn in unit_fns), shifted_across_dst),
        )[0]
    expected = [
        date(1969, 12, 31),
        date(1969, 12, 29),
        date(1969, 12, 1),
        23,
        at("2024-03-15 12:00"),
    ]
    assert list(row.values()) == expected


def test_subtract_months_preserves_time_and_clamps_day():
    assert times.subtract_months(at("2024-08-31 10:30"), 6) == at("2024-02-29 10:30")
    assert times.subtract_months(datetime(2024, 2, 1), 6) == datetime(
        2023, 8, 1, tzinfo=UTC
    )


@pytest.mark.parametrize("key_length", [1, 64, 65, 200])
@settings(fast_hypothesis_settings, max_examples=3)
@given(values=st.lists(st.text(), min_size=10))
def test_signatures_match_python_hmac(spark, key_length, values):
    key = bytes(range(key_length))
    signatures = column(
        texts(spark, values), SigningKey(key).sign(spark, F.col("text"))
    )
    assert signatures == [compute_signature(value, key) for value in values]


def test_signing_key_accepts_plain_or_prefixed_base64_and_repr_hides_secret():
    encoded = "whsec_" + base64.b64encode(b"made-up").decode()
    assert SigningKey.from_secret(encoded) == SigningKey.from_secret("made-up")
    assert "made-up" not in repr(SigningKey.from_secret("made-up"))
    for invalid_secret in (None, "", "whsec_", "whsec_!!"):
        with pytest.raises(ValueError):
            SigningKey.from_secret(invalid_secret)
