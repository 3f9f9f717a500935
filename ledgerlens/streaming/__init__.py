"""Structured Streaming implementations of the audit checks.

Rows can arrive months late or be dated years in the future, so these jobs do not use
watermarks and never drop late data.
"""
