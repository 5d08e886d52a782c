"""Date expressions: lenient release-date parsing, fetch stamps and refetch cutoffs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days subtracted from the run date to get the default refetch cutoff. It is so large that every
# real fetch date lies after it, so nothing is refetched unless a cutoff is given.
DEFAULT_REFETCH_DAYS = 365_999

_LEADING_DATE = r"^(\d{1,4})-(\d{1,2})-(\d{1,2})"


def parse_release_date(text: Column | str) -> Column:
    """A leading ``Y-M-D`` (1-4, 1-2 and 1-2 digits) of ``text`` as a date, ignoring trailing text.

    Empty, missing or impossible dates (such as February 30) give null, never an error.
    """
    text = F.col(text) if isinstance(text, str) else text
    parts = [F.regexp_extract(text, _LEADING_DATE, i) for i in (1, 2, 3)]
    canonical = F.concat_ws("-", F.lpad(parts[0], 4, "0"), F.lpad(parts[1], 2, "0"), F.lpad(parts[2], 2, "0"))
    return F.when(text.rlike(_LEADING_DATE), F.try_to_date(canonical, "yyyy-MM-dd"))


def as_date(value: dt.date | str | None) -> Column:
    """The run date as a column: a given date, or today when ``None``."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def refetch_cutoff(as_of: dt.date | str | None = None, days: int = DEFAULT_REFETCH_DAYS) -> Column:
    """The default cutoff: ``days`` before the run date."""
    return F.date_sub(as_date(as_of), days)


def cutoff_column(cutoff: dt.date | str | None, as_of: dt.date | str | None) -> Column:
    """An explicit cutoff date, or the default derived from the run date."""
    return refetch_cutoff(as_of) if cutoff is None else as_date(cutoff)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
