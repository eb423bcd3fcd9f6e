"""Example parameters used when a job is run without its own.

They name one billing period inside the usage months, the largest client
and the most common unit, so that every job does real work on the sample
tables.  Production callers pass their own values.
"""

YEAR = 2024
MONTH = 3
CLIENT = 7700042
UNIT = 1
SOURCE = "USAGES"
LINK = "LOCAL"
# A load time already billed, for the incremental and late-usage jobs.
WATERMARK = "2024-07-01 00:00:00"

MONTH_START = f"{YEAR:04d}-{MONTH:02d}-01 00:00:00"
NEXT_MONTH_START = f"{YEAR + (MONTH == 12):04d}-{MONTH % 12 + 1:02d}-01 00:00:00"
