"""Parse and classify raw unsubscribe requests, and store one opt-out per message."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail import rules
from mailtrail.functions.columns import (
    evaluate_once,
    first_matching_label,
    holds,
    translate,
)
from mailtrail.functions.strict_json import Json, with_parsed_json
from mailtrail.functions.times import timestamp_literal
from mailtrail.scale.joins import flag_matches, join_skewed
from mailtrail.sources.tables import AppendTable

OUTCOME_COLUMNS = ["request_id", "message_id", "outcome", "status_code"]


def extract_message_ids(requests: DataFrame) -> DataFrame:
    """Add the selected id source (`carrier`), its `requested_id`, and a `bad_body` flag.

    The first non-empty source takes precedence even if it contains no id, so an unrelated path or
    an empty JSON object shadows an id in a later source. Only the last line of a raw path is
    searched. `in_array` is true when the id is a serialized JSON array.
    """
    id_sources = {
        "path_parameter": F.col("path_parameters")[rules.MESSAGE_ID_KEY],
        "raw_path": F.col("raw_path"),
        "query_parameter": F.col("query_parameters")[rules.MESSAGE_ID_KEY],
        "body": F.col("body"),
        "direct": F.col("message_id"),
    }
    body = Json("_body")
    last_line = F.element_at(F.split("raw_path", r"[\n\r\u2028\u2029]"), -1)
    ids_by_source = id_sources | {
        "raw_path": F.regexp_extract(
            last_line, f"(?is){rules.UNSUBSCRIBE_PATH}(.*)", 1
        ),
        "body": body[rules.MESSAGE_ID_KEY].filled_text,
    }
    source = F.col("carrier")
    with_source = requests.withColumn(
        "carrier",
        first_matching_label({name: text != "" for name, text in id_sources.items()}),
    )
    extracted = evaluate_once(
        with_parsed_json(with_source, F.when(source == "body", F.col("body")), "_body"),
        requested_id=F.coalesce(
            *(F.when(source == name, id_col) for name, id_col in ids_by_source.items())
        ),
        bad_body=holds(source == "body") & ~body.is_present,
        in_array=body[rules.MESSAGE_ID_KEY].elements.isNotNull(),
    )
    return extracted.withColumn(
        "requested_id", F.nullif("requested_id", F.lit(""))
    ).drop("_body")


def concat_id_sources() -> Column:
    """Concatenate every request field that could contain an id, regardless of precedence."""
    parameters = F.map_values("path_parameters"), F.map_values("query_parameters")
    return F.concat_ws(" ", "raw_path", "body", "message_id", *parameters)


def validate_message_ids(extracted: DataFrame) -> DataFrame:
    """Add `id_state` (missing, wrapped, invalid or valid) and `valid_id`, the lowercased valid id.

    A wrapped id is a UUID nested in single-element arrays. It is well formed but never matches an
    email.
    """
    requested_id = F.col("requested_id")
    is_valid = requested_id.rlike(rf"(?i)\A{rules.MESSAGE_ID_PATTERN}\z")
    validated = evaluate_once(
        extracted, valid_id=F.when(is_valid, F.lower(requested_id))
    )
    is_bracketed = requested_id.rlike(rf'(?i)\A\[+"{rules.MESSAGE_ID_PATTERN}"\]+\z')
    cases = {
        "missing": requested_id.isNull(),
        "wrapped": F.col("in_array") & is_bracketed,
        "invalid": F.col("valid_id").isNull(),
    }
    return validated.withColumn(
        "id_state", first_matching_label(cases, otherwise="valid")
    )


def parse_requested_ids(requests: DataFrame) -> DataFrame:
    """Extract and validate each request's id, keeping only the columns needed to classify it."""
    return validate_message_ids(extract_message_ids(requests)).select(
        "request_id", "received_at", "bad_body", "id_state", "valid_id"
    )


def get_distinct_message_ids(df: DataFrame, output_col: str = "valid_id") -> DataFrame:
    """Return the distinct lowercased message ids of the queue or the opt-out table."""
    with_ids = df.filter(F.col("message_id").isNotNull())
    return with_ids.select(F.lower("message_id").alias(output_col)).distinct()


def flag_known_messages(requests: DataFrame, queue: DataFrame) -> DataFrame:
    """Add `known`, which is true when the message id exists in the queue.

    The queue is much larger than the requests, so its ids are shuffled only once, for a semi join
    with the requested ids. Only the matches are joined back.
    """
    known_ids = get_distinct_message_ids(queue).join(
        requests.select("valid_id").distinct(), "valid_id", "left_semi"
    )
    return flag_matches(requests, known_ids, "valid_id", "known")


def flag_repeat_unsubscribes(requests: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Add `repeated`, which is true when the id is already stored or was requested earlier.

    Uses `min_by` instead of a ranking window so that partial aggregation collapses bursts of
    duplicate requests, such as those from link scanners, before the shuffle.
    """
    first_requests = (
        requests.filter(F.col("valid_id").isNotNull())
        .groupBy("valid_id")
        .agg(
            F.min_by("request_id", F.struct("received_at", "request_id")).alias(
                "_first"
            )
        )
        .join(get_distinct_message_ids(opt_outs), "valid_id", "left_anti")
    )
    is_repeat = F.col("valid_id").isNotNull() & ~F.col("request_id").eqNullSafe(
        F.col("_first")
    )
    joined = join_skewed(requests, first_requests, "valid_id", "left")
    return joined.withColumn("repeated", is_repeat).drop("_first")


def classify_unsubscribes(flagged: DataFrame) -> DataFrame:
    """Assign an `outcome` and `status_code` to each flagged request."""
    outcome = first_matching_label(
        {
            "bad_body": F.col("bad_body"),
            "missing_id": F.col("id_state") == "missing",
            "invalid_id": F.col("id_state") == "invalid",
            "not_found": ~F.col("known"),
            "already_unsubscribed": F.col("repeated"),
        },
        otherwise="unsubscribed",
    )
    return (
        flagged.withColumns({"outcome": outcome, "message_id": F.col("valid_id")})
        .withColumn("status_code", translate("outcome", rules.UNSUBSCRIBE_STATUS_CODES))
        .select(*OUTCOME_COLUMNS)
    )


def evaluate_unsubscribe_requests(
    parsed_requests: DataFrame, queue: DataFrame, opt_outs: DataFrame
) -> DataFrame:
    """Classify the output of `parse_requested_ids`, which is read three times and worth caching."""
    flagged = flag_known_messages(
        flag_repeat_unsubscribes(parsed_requests, opt_outs), queue
    )
    return classify_unsubscribes(flagged)


def append_unsubscribes(
    outcomes: DataFrame, table: AppendTable, as_of: datetime, label: str
) -> DataFrame:
    """Append the accepted message ids with audit timestamps and return the newly stored rows."""
    accepted = outcomes.filter(F.col("outcome") == "unsubscribed")
    stored_at = timestamp_literal(as_of)
    new_opt_outs = accepted.select(
        "message_id", stored_at.alias("created_at"), stored_at.alias("updated_at")
    )
    return table.append(new_opt_outs, label)
