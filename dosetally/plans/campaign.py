"""Campaign dates and the default periods used by jobs."""

from datetime import date

from dosetally.functions.dates import Period

CAMPAIGN_START_DATE = date(2020, 12, 27)
END_OF_JUNE = date(2021, 6, 30)
MIDYEAR = date(2021, 7, 1)

SINCE_CAMPAIGN_START = Period(CAMPAIGN_START_DATE)
SINCE_2021 = Period(date(2021, 1, 1))
FIRST_HALF_2021 = Period(date(2021, 1, 1), MIDYEAR)
UNTIL_MIDYEAR = Period(CAMPAIGN_START_DATE, MIDYEAR)
SECOND_QUARTER = Period(date(2021, 4, 1), MIDYEAR)
