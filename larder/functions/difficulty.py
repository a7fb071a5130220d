"""Total time and difficulty grades."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grade boundaries in seconds: up to half an hour is easy, over an hour hard.
EASY_LIMIT = 1800
HARD_LIMIT = 3600


def total_time(prep: Column, cook: Column) -> Column:
    """Preparation plus cooking seconds as a long (no overflow); NULL if either is NULL."""
    return prep.cast("bigint") + cook.cast("bigint")


def difficulty(prep: Column, cook: Column) -> Column:
    """EASY below 1800 s, MEDIUM 1800-3600 s, HARD above 3600 s, else UNKNOWN."""
    t = total_time(prep, cook)
    return (
        F.when(t > HARD_LIMIT, "HARD")
        .when(t >= EASY_LIMIT, "MEDIUM")
        .when(t >= 0, "EASY")
        .otherwise("UNKNOWN")
    )


def difficulty_as_coded(prep: Column, cook: Column) -> Column:
    """The legacy loader's grading.

    Only a recipe with a missing time (-1) is graded; NULL counts as 0 and the
    -1 stays in the sum.  Boundaries are exclusive below: EASY 0 < t <= 1800,
    MEDIUM 1800 < t <= 3600, HARD t > 3600.
    """
    missing = (prep == -1) | (cook == -1)
    t = F.coalesce(prep, F.lit(0)).cast("bigint") + F.coalesce(cook, F.lit(0)).cast("bigint")
    graded = (
        F.when(t > HARD_LIMIT, "HARD")
        .when(t > EASY_LIMIT, "MEDIUM")
        .when(t > 0, "EASY")
        .otherwise("UNKNOWN")
    )
    return F.when(F.coalesce(missing, F.lit(False)), graded).otherwise("UNKNOWN")


def stored_time_as_coded(own: Column, other: Column) -> Column:
    """The legacy loader stored an unreadable time as 0 when the other was -1."""
    return F.when(other == -1, F.coalesce(own, F.lit(0))).otherwise(own)
