"""Default date parameters for jobs.

Jobs never read the system clock, so runs are reproducible. Each job takes its dates as keyword
arguments and falls back to these defaults.
"""

from datetime import date, datetime

from cellmart.functions.dates import Period

RUN_AT = datetime(2024, 7, 1)
RUN_DATE = RUN_AT.date()

# Features use data up to and including this date; labels come from the following quarter.
CUTOFF = date(2024, 3, 31)

# Six-month period covered by the monthly and weekly reports.
REPORT_PERIOD = Period(date(2024, 1, 1), date(2024, 6, 30))

# Range of the date dimension. Events outside it are excluded from the fact tables.
CALENDAR = Period(date(2024, 1, 1), date(2024, 12, 30))
