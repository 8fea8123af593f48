"""Default dates for queries. Jobs always take their dates as arguments."""

from datetime import date, datetime

# The last day covered by the inputs, and the start time of that day's nightly run.
BUSINESS_DAY = date(2026, 2, 26)
RUN_TIME = datetime(2026, 2, 27, 2, 0)

# The last day merged into the silver inputs, and the first unmerged day.
SILVER_DAY = date(2026, 2, 12)
FIRST_OPEN_DAY = date(2026, 2, 13)

# The bronze split date for queries that demonstrate a job resuming from persisted state.
SECOND_WEEK = date(2026, 2, 20)
