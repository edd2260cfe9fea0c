"""Defaults for the built-in queries. Operators and jobs take them as arguments and never read the system clock."""

from datetime import date

REPORTING_DATE = date(2026, 7, 1)
CALENDAR_START = date(2025, 7, 1)
QUARTER_START = date(2026, 4, 1)
FORECAST_CUTOFF = date(2026, 6, 1)
WELCOME_OFFER = "starter_bonus"
