"""Helpers for reading HTTP headers from a map column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailtrail.rules import SIGNATURE_HEADER_PREFIXES


def build_header_index(headers: Column) -> Column:
    """Build parallel arrays of lowercase header names and their values, in reverse order.

    A map would not work, since names that differ only in case would become duplicate keys.
    """
    return F.struct(
        F.reverse(F.transform(F.map_keys(headers), lambda name: F.lower(name))).alias(
            "names"
        ),
        F.reverse(F.map_values(headers)).alias("values"),
    )


def get_header(index: Column, name: str) -> Column:
    """Return the value of the last header with the given lowercase name, or null if absent."""
    return F.get(
        index["values"], (F.array_position(index["names"], name) - 1).cast("int")
    )


def get_signature_header(index: Column, suffix: str) -> Column:
    """Return the signing `id`, `timestamp` or `signature` header under any supported prefix."""
    return F.coalesce(
        *(get_header(index, prefix + suffix) for prefix in SIGNATURE_HEADER_PREFIXES)
    )
