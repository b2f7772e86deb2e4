"""Sale dates and the run clock.

Every clock-dependent result (the construction-year bound, the report month,
the update time) reads one ``as_of`` instant fixed for the whole run, so a run
that takes hours still stamps and judges every row alike.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sale date text is a four-digit year, optionally a 1-2 digit month and day,
# optionally followed by 'T' or a space and anything (a time), with white space
# allowed around it. The calendar check itself is Spark's own cast.
_DATE_SHAPE = r"^\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([T ].*)?)?)?\s*$"




def parse_sale_date(text: Column) -> Column:
    """Sale date text to a calendar date by plain cast rules; null if not a date.

    Never raises: bad days (``2021-02-30``), other layouts (``28/03/2020``),
    ``n/a`` and empty text give null.
    """
    return F.when(text.rlike("(?s)" + _DATE_SHAPE), F.try_to_date(text))


def clock(as_of: str | _dt.datetime | Column | None = None) -> Column:
    """The run's clock as a ``timestamp_ntz`` column.

    ``None`` means the session clock, evaluated once per query.
    """
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.isoformat(sep=" ")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def year_bound(as_of: str | _dt.datetime | Column | None = None) -> Column:
    """Upper bound of plausible construction years: the calendar year of the clock."""
    return F.year(clock(as_of))


def month_start(ts: Column) -> Column:
    """First instant of the calendar month of ``ts``, as ``timestamp_ntz``."""
    return F.date_trunc("month", ts.cast("timestamp_ntz")).cast("timestamp_ntz")
