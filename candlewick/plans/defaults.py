"""Default parameters for the predefined queries."""

import datetime as dt

# Exclusive end date of the lookback windows.
AS_OF = dt.date(2024, 12, 31)

# Dashboard filters: a ticker and an inclusive UTC date range.
TICKER = "ZQVX"
FIRST_DATE = dt.date(2024, 9, 3)
LAST_DATE = dt.date(2024, 11, 15)

# Train/test split: models are trained on earlier dates and tested from this date onward.
TEST_FROM = dt.date(2024, 11, 1)

# Number of batches in which a recorded table is replayed, with a restart between batches.
DELIVERIES = 2
