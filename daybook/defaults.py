"""Default month-end close parameters for the predefined queries."""

from datetime import date, datetime

from daybook.period import Period

SEED_DATE = date(2017, 12, 31)
MONTH = Period(date(2018, 1, 1), date(2018, 1, 31))
MONTH_CLOSED_AT = datetime(2018, 2, 1)
FOLLOWING_WEEK = Period(date(2018, 2, 1), date(2018, 2, 7))
MONTH_AND_WEEK = Period(MONTH.first, FOLLOWING_WEEK.last)
LAST_DELIVERED_DAY = date(2018, 2, 9)
BUSINESS_DAY = date(2018, 1, 16)
WITHDRAWN_DAY = date(2018, 1, 17)
STATEMENT_ACCOUNT = 13631
