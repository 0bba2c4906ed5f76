"""Batch jobs that apply operators to their inputs, write tables safely and report the results."""
