"""Approximate aggregations using compact sketches that are built in parallel and then merged."""
