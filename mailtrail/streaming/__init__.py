"""Structured Streaming jobs. Each can be restarted without data loss or duplicates.

Events can arrive months late and must still be counted, so no stream uses a watermark.
State never expires and is kept in RocksDB or in persisted tables.
"""
