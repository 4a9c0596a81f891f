"""Date text parsing that never depends on the session time zone.

Each accepted layout is matched by a regular expression and rewritten to ISO
text; impossible dates (``31/02/2024``) give null instead of an error. ISO
layouts are tried first, then day-first ones, so month-first text is read
day-first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripscope.functions.text import is_null_token, strip_ws
from tripscope.rules import MONTHS

_ISO = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2}))?)?$"
_DAY_FIRST_NUMERIC = r"^(\d{1,2})([/.-])(\d{1,2})\2(\d{4})$"
_DAY_FIRST_MONTH_NAME = r"^(\d{1,2})([ -])([A-Za-z]{3})\2(\d{4})$"

def _month_number() -> Column:
    return F.create_map(*[x for i, m in enumerate(MONTHS, 1) for x in (F.lit(m), F.lit(str(i)))])


def parse_stripped_date(t: Column) -> Column:
    """TIMESTAMP_NTZ from already-trimmed date text, or null when no layout fits.

    Each layout is rewritten to ``yyyy-M-d[ H:mm[:ss]]`` and cast with
    ``try_cast(... AS TIMESTAMP_NTZ)``, which is time-zone free and gives null
    for impossible dates; the regular expressions keep partial forms such as
    a bare year from reaching the cast.
    """
    numeric = F.regexp_replace(t, _DAY_FIRST_NUMERIC, "$4-$3-$1")
    month = F.try_element_at(_month_number(), F.lower(F.regexp_extract(t, _DAY_FIRST_MONTH_NAME, 3)))
    named = F.concat(F.regexp_extract(t, _DAY_FIRST_MONTH_NAME, 4), F.lit("-"), month, F.lit("-"),
                     F.regexp_extract(t, _DAY_FIRST_MONTH_NAME, 1))
    text = (F.when(t.rlike(_ISO), t)
            .when(t.rlike(_DAY_FIRST_NUMERIC), numeric)
            .when(t.rlike(_DAY_FIRST_MONTH_NAME), named))
    return F.when(~is_null_token(t), text).try_cast("timestamp_ntz")


def numeric_date_orders(t: Column) -> tuple[Column, Column]:
    """An already-trimmed numeric date read day-first and month-first; null where that is no date."""
    numeric = F.when(t.rlike(_DAY_FIRST_NUMERIC), t)
    return tuple(F.regexp_replace(numeric, _DAY_FIRST_NUMERIC, order).try_cast("timestamp_ntz") for order in ("$4-$3-$1", "$4-$1-$3"))


def parse_date_text(c: Column) -> Column:
    """TIMESTAMP_NTZ from a raw date cell, or null when no layout fits.

    For wide tables prefer trimming once in a projection and calling
    :func:`parse_stripped_date`, which tests the trimmed text several times."""
    return parse_stripped_date(strip_ws(c))


def whole_days_between(start: Column, end: Column) -> Column:
    """Elapsed time from ``start`` to ``end`` in whole days, rounded down
    (times of day count: 23:00 to 01:00 next day is 0)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros.cast("double") / F.lit(86_400_000_000.0)).cast("long")


def iso_day(c: Column) -> Column:
    """``yyyy-MM-dd`` of a timestamp, time of day dropped."""
    return F.date_format(c, "yyyy-MM-dd")
