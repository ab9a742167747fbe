"""Calendar expressions for date and ``TIMESTAMP_NTZ`` columns. All are independent of the session time zone."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    element_at,
    floor,
    lit,
    minute,
    month,
    second,
    unix_date,
    weekday,
    when,
    year,
)

from patronage.functions.coding import indicator

SECONDS_PER_DAY = 86_400
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_PARTS = ("Morning", "Afternoon", "Evening", "Night")
MONTH_PHASES = ("Early", "Mid", "End")
# Weekdays are numbered from Monday = 0.
WEEKEND = (5, 6)
LONG_WEEKEND = (4, 5, 6)


def month_start(text: Column) -> Column:
    """Parse a strict ``yyyy-MM`` string to the first day of that month. Any other format gives null."""
    return when(text.rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"), text.try_cast("date"))


def days_until(moment: Column, as_of: dt.date) -> Column:
    """Return the signed number of calendar days from ``moment`` to ``as_of``."""
    return datediff(lit(as_of), moment.cast("date"))


def months_until(moment: Column, as_of: dt.date) -> Column:
    """Return the signed number of calendar months from ``moment`` to ``as_of``, ignoring the day of the month."""
    return (as_of.year - year(moment)) * 12 + as_of.month - month(moment)


def seconds_until(moment: Column, as_of: dt.date) -> Column:
    """Return the signed wall-clock seconds from ``moment``, truncated to the second, to the start of ``as_of``."""
    seconds_since_midnight = (
        F.hour(moment) * 3600 + minute(moment) * 60 + second(moment)
    )
    return (
        days_until(moment, as_of).cast("bigint") * SECONDS_PER_DAY
        - seconds_since_midnight
    )


def epoch_seconds(date: Column) -> Column:
    """Return the seconds from the Unix epoch to the start of a date."""
    return unix_date(date) * float(SECONDS_PER_DAY)


def month_diff(moment: Column, month_lag: Column, as_of: dt.date) -> Column:
    """Return a purchase's age in 30-day months, rounded down, plus its month lag."""
    return (floor(days_until(moment, as_of) / 30) + month_lag).cast("int")


def month_name(moment: Column) -> Column:
    """Return the full English month name."""
    return element_at(lit(list(MONTH_NAMES)), month(moment))


def weekend_flag(moment: Column, days: Sequence[int] = WEEKEND) -> Column:
    """Return 1 on the given days of the week, otherwise 0."""
    return indicator(weekday(moment).isin(*days))


def holiday_flag(moment: Column, holidays: Sequence[dt.date]) -> Column:
    """Return 1 on the given dates, otherwise 0."""
    return indicator(moment.cast("date").isin(*holidays))


def day_part(moment: Column) -> Column:
    """Bucket the time of day: Morning from 04:00, Afternoon from 12:00, Evening from 17:00 and Night from 22:00."""
    hour = F.hour(moment)
    morning, afternoon, evening, night = DAY_PARTS
    return (
        when(hour < 4, night)
        .when(hour < 12, morning)
        .when(hour < 17, afternoon)
        .when(hour < 22, evening)
        .when(hour >= 22, night)
    )


def month_phase(moment: Column) -> Column:
    """Bucket the day of the month: Early for days 1-10, Mid for days 11-20 and End for the rest."""
    day = dayofmonth(moment)
    early, mid, end = MONTH_PHASES
    return when(day <= 10, early).when(day <= 20, mid).when(day > 20, end)
