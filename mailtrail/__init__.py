"""Spark pipelines for email delivery data: webhooks, event log, statuses, campaigns, opt-outs."""

__version__ = "0.1.0"
