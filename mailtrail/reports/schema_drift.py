"""Webhook payload profiling to detect schema drift: added fields, removed fields and type changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.columns import translate
from mailtrail.functions.signing import SigningKey
from mailtrail.operators.webhooks import PAYLOAD, verify_signatures
from mailtrail.scale.joins import join_skewed
from mailtrail.sources.folders import materialize

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Replacing each match with its groups keeps keys, empties strings and truncates numbers to one digit.
_JSON_TOKEN_PATTERN = rf'("{_STRING_CONTENT_PATTERN}"\s*+:)|("){_STRING_CONTENT_PATTERN}(")|-?(\d)[\d.eE+-]*+|\s++'
_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_LEVELS_PER_PASS = 5


def payload_fields(deliveries: DataFrame, key: SigningKey) -> DataFrame:
    """Return frequency and first/last seen times per webhook type, JSON path and JSON type.

    Only bodies with a valid signature are profiled. Each is first reduced to its shape by stripping
    the values. There are few distinct shapes, and only those are shuffled and flattened, to any depth.
    """
    verified = verify_signatures(deliveries, key).filter("signature_valid")
    shape = F.regexp_replace("body", _JSON_TOKEN_PATTERN, "$1$2$3$4").alias("shape")
    # Wrap the payload type in a struct to make the join key null-safe.
    type_key = F.struct(PAYLOAD["type"].string.alias("payload_type")).alias("kind")
    shapes = verified.groupBy(type_key, shape).agg(
        F.count("*").alias("deliveries"),
        F.min("received_at").alias("first_seen_at"),
        F.max("received_at").alias("last_seen_at"),
    )
    shapes = materialize(shapes, "payload-shapes")
    field_stats = (
        _flatten_shapes(shapes)
        .distinct()
        .groupBy("kind", "path", "json_type")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )
    type_totals = shapes.groupBy("kind").agg(F.sum("deliveries").alias("of_type"))
    return join_skewed(field_stats, type_totals, "kind").select(
        "kind.payload_type",
        "path",
        "json_type",
        "deliveries",
        (F.col("deliveries") / F.col("of_type")).alias("share"),
        "first_seen_at",
        "last_seen_at",
    )


def _flatten_shapes(shapes: DataFrame) -> DataFrame:
    """Flatten each shape into one row per JSON node, with its `path` and `json_type`."""
    root = _build_node(F.lit("$"), F.parse_json("shape"))
    nodes = shapes.withColumns({"node": root, "shape": F.sha2("shape", 256)})
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = nodes.withColumn("node", F.explode(_expand_node(F.col("node"))))
        nodes = materialize(nodes, "payload-values")
        if nodes.filter(F.col("node.unopened").isNotNull()).isEmpty():
            return nodes.select(*shapes.columns, "node.path", "node.json_type")


def _build_node(path: Column, value: Column) -> Column:
    """Build a struct of a value's path, JSON type and, for objects and arrays, its JSON text."""
    json_text = F.to_json(value)
    first_char = F.left(json_text, F.lit(1))
    json_type = F.coalesce(
        translate(first_char, _TYPE_BY_FIRST_CHARACTER), F.lit("number")
    )
    unexpanded_json = F.when(first_char.isin("{", "["), json_text)
    return F.struct(
        path.alias("path"),
        json_type.alias("json_type"),
        unexpanded_json.alias("unopened"),
    )


def _expand_node(node: Column) -> Column:
    """Return an array of the node, marked as expanded, and its distinct child nodes."""
    value = F.parse_json(node["unopened"])
    path = node["path"]
    object_children = F.transform(
        F.map_entries(F.try_variant_get(value, "$", "map<string, variant>")),
        lambda entry: _build_node(
            F.concat(path, F.lit("."), entry["key"]), entry["value"]
        ),
    )
    array_children = F.transform(
        F.try_variant_get(value, "$", "array<variant>"),
        lambda element: _build_node(F.concat(path, F.lit("[]")), element),
    )
    expanded_parent = F.array(node.withField("unopened", F.lit(None).cast("string")))
    return F.concat(
        expanded_parent,
        F.array_distinct(F.coalesce(object_children, array_children, F.array())),
    )
