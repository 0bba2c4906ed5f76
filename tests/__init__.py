"""Tests for the mailtrail library."""
