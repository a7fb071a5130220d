"""Reading the feed's mixed publication-date forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^(\d{4}-\d{2}-\d{2})$"
ISO_DATE_TIME = r"^(\d{4}-\d{2}-\d{2})T\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?$"
US_DATE = r"^(\d{2}/\d{2}/\d{4})$"


def publication_date(c: Column) -> Column:
    """Date of 'yyyy-MM-dd', 'MM/dd/yyyy' or 'yyyy-MM-ddT<time>[offset]'.

    The written date is taken as is, with no time-zone shift.  Impossible
    dates and other forms give NULL.
    """
    s = F.regexp_replace(c, r"^\s+|\s+$", "")
    iso = F.regexp_extract(s, ISO_DATE, 1)
    iso_t = F.regexp_extract(s, ISO_DATE_TIME, 1)
    us = F.regexp_extract(s, US_DATE, 1)
    return (
        F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd"))
        .when(iso_t != "", F.try_to_date(iso_t, "yyyy-MM-dd"))
        .when(us != "", F.try_to_date(us, "MM/dd/yyyy"))
    )
