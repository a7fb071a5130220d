"""Duration text to whole seconds.

Three forms are read, after trimming and ignoring case:

* ISO 8601 durations ``P[nW][nD][T[nH][nM][nS]]`` with at least one number;
* unit text such as ``1 hr 15 mins`` or ``45 minutes``, in any order;
* clock text ``m:ss`` or ``h:mm:ss``.

Numbers may carry decimals; the total is summed exactly as a decimal and
rounded down to a whole second.  Anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM = r"(\d+(?:\.\d+)?)"

# Unit words and short forms per unit, longest alternatives first.
WEEK_WORDS = "weeks|week|wks|wk|w"
DAY_WORDS = "days|day|d"
HOUR_WORDS = "hours|hour|hrs|hr|h"
MINUTE_WORDS = "minutes|minute|mins|min|m"
SECOND_WORDS = "seconds|second|secs|sec|s"

# Seconds per week, day, hour, minute and second.
UNIT_WEIGHTS = (604800, 86400, 3600, 60, 1)

ISO_PATTERN = (
    rf"^p(?:{NUM}w)?(?:{NUM}d)?(?:t(?:{NUM}h)?(?:{NUM}m)?(?:{NUM}s)?)?$"
)


def _unit_component(words: str, last: bool = False) -> str:
    sep = "" if last else r"[\s,]*"
    return rf"(?:{NUM}\s*(?:{words}){sep})?"


# Any numbers with their units.  Units begin with different letters, so in a text
# of this form the letter after a number tells its unit.
UNIT_PATTERN = rf"^(?:{NUM}\s*(?:{WEEK_WORDS}|{DAY_WORDS}|{HOUR_WORDS}|{MINUTE_WORDS}|{SECOND_WORDS})[\s,]*)+$"
UNIT_LETTERS = "wdhms"

# Unit text without weeks and days, as the legacy loader read it.
UNIT_PATTERN_NO_DAYS = (
    "^"
    + _unit_component(HOUR_WORDS)
    + _unit_component(MINUTE_WORDS)
    + _unit_component(SECOND_WORDS, last=True)
    + "$"
)

# h:mm:ss or m:ss
CLOCK_PATTERN = r"^(?:(\d+):(\d{2})|(\d+)):(\d{2})$"
CLOCK_WEIGHTS = (3600, 60, 60, 1)

_DEC = "decimal(24,6)"


def _weighted_sum(s: Column, pattern: str, weights: tuple[int, ...]) -> Column:
    total = F.lit(0).cast(_DEC)
    for group, weight in enumerate(weights, start=1):
        text = F.regexp_extract(s, pattern, group)
        value = F.when(text == "", F.lit(0).cast(_DEC)).otherwise(text.try_cast(_DEC))
        total = total + value * F.lit(weight)
    return total


def _unit_sum(s: Column) -> Column:
    total = F.lit(0).cast(_DEC)
    for letter, weight in zip(UNIT_LETTERS, UNIT_WEIGHTS):
        numbers = F.regexp_extract_all(s, F.lit(rf"{NUM}\s*{letter}"), F.lit(1))
        total = total + F.aggregate(numbers, F.lit(0).cast(_DEC), lambda t, x: (t + x.try_cast(_DEC)).cast(_DEC)) * F.lit(weight)
    return total


def _to_int_seconds(total: Column) -> Column:
    return F.floor(total).try_cast("int")


def normalized_duration_text(c: Column) -> Column:
    """Trim white space and lower-case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def duration_seconds(c: Column) -> Column:
    """Seconds of a duration text (ISO 8601, unit text or clock), NULL if unreadable."""
    s = normalized_duration_text(c)
    has_digit = s.rlike(r"\d")
    iso = _weighted_sum(s, ISO_PATTERN, UNIT_WEIGHTS)
    units = _unit_sum(s)
    clock = _weighted_sum(s, CLOCK_PATTERN, CLOCK_WEIGHTS)
    total = (
        F.when(~has_digit, F.lit(None))
        .when(s.rlike(ISO_PATTERN), iso)
        .when(s.rlike(UNIT_PATTERN), units)
        .when(s.rlike(CLOCK_PATTERN), clock)
    )
    return _to_int_seconds(total)


def duration_seconds_as_coded(c: Column) -> Column:
    """Seconds as the legacy loader computed them.

    Absent, NULL or empty text gives -1.  Otherwise every 'PT' is deleted and
    the rest is read as unit text (hours, minutes, seconds) or clock text;
    anything else, including text that becomes empty, gives NULL.
    """
    s = normalized_duration_text(F.replace(c, F.lit("PT"), F.lit("")))
    has_digit = s.rlike(r"\d")
    units = _weighted_sum(s, UNIT_PATTERN_NO_DAYS, (3600, 60, 1))
    clock = _weighted_sum(s, CLOCK_PATTERN, CLOCK_WEIGHTS)
    parsed = _to_int_seconds(
        F.when(~has_digit, F.lit(None))
        .when(s.rlike(UNIT_PATTERN_NO_DAYS), units)
        .when(s.rlike(CLOCK_PATTERN), clock)
    )
    return F.when(c.isNull() | (c == ""), F.lit(-1)).otherwise(parsed)
