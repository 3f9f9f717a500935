"""Dates of the 2023-2024 audit, used as defaults by the named queries."""

from datetime import datetime

FIRST_YEAR_START = datetime(2023, 1, 1)
SECOND_YEAR_START = datetime(2024, 1, 1)
INTERIM_AUDIT_TIME = datetime(2024, 7, 1)
AUDIT_TIME = datetime(2025, 1, 1)
