"""Default report parameters of the scheduled jobs.

Reports are pinned to fixed report times rather than the wall clock so that
a rerun of a past report gives the same answer.
"""

import datetime as dt

UTC = dt.timezone.utc

# Monthly report and maintenance run (reports on November).
MONTHLY_AS_OF = dt.datetime(2026, 12, 15, tzinfo=UTC)
# Monthly report run that covers September (for the hot-day check).
SEPTEMBER_AS_OF = dt.datetime(2026, 10, 1, tzinfo=UTC)
# Weekly report, map and trailing-window runs.
WEEKLY_AS_OF = dt.datetime(2026, 12, 1, tzinfo=UTC)
# Ingest clock used for records without their own time.
INGEST_AS_OF = dt.datetime(2026, 12, 15, tzinfo=UTC)
# Dashboard window: the last eight hours before the end of the data.
PANEL_START = dt.datetime(2026, 11, 30, 16, tzinfo=UTC)
PANEL_END = dt.datetime(2026, 12, 1, tzinfo=UTC)
# Month of readings_in_range.
RANGE_START = dt.datetime(2026, 10, 1, tzinfo=UTC)
RANGE_END = dt.datetime(2026, 11, 1, tzinfo=UTC)
# Ingest pauses for the station's first clean-up.
CLEAN_UP_AT = dt.datetime(2026, 11, 15, tzinfo=UTC)

# Where the receiver stands: latitude, longitude.
RECEIVER = (44.95, -93.35)
