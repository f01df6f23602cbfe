"""Default job arguments, based on one example period close.

The values are fixed so that jobs run with default arguments are deterministic. The CLI and the
layers below the jobs do not use them and take ``today`` from the system clock.
"""

from datetime import UTC, date, datetime

PERIOD = date(2024, 2, 29)
PERIOD_TEXT = PERIOD.isoformat()
YEAR_END = date(2023, 12, 31)
TODAY = date(2024, 6, 29)

PORTFOLIO = "PF0000001"
ACCOUNT = "0011000010"
FIELD = "Book Value"

# Two cutoff timestamps within the example period's load window.
FIRST_CUTOFF = datetime(2024, 3, 10, tzinfo=UTC)
SECOND_CUTOFF = datetime(2024, 3, 20, tzinfo=UTC)
