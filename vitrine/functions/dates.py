"""Mixed-layout date parsing into ``timestamp_ntz``.

Layouts are tried in order and the first that fits the whole trimmed text
wins: yyyy-M-d, yyyy/M/d, d/M/yyyy, d-M-yyyy, d/M/yy, yyyy-M-d H:m:s.
Each layout is guarded by an anchored shape pattern (four-digit years, one or
two digits elsewhere) and parsed with ``try_to_date``, which rejects dates
that do not exist (31/02). Two-digit years 69-99 mean 19yy, 00-68 mean 20yy.
Dates never pass through a time zone: they are built as dates and widened to
``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import _col, strip_whitespace

_D = r"\d{1,2}"

# (shape pattern, Spark date pattern), in trial order; the last layout carries a time.
DATE_LAYOUTS = [
    (rf"^\d{{4}}-{_D}-{_D}$", "yyyy-M-d"),
    (rf"^\d{{4}}/{_D}/{_D}$", "yyyy/M/d"),
    (rf"^{_D}/{_D}/\d{{4}}$", "d/M/yyyy"),
    (rf"^{_D}-{_D}-\d{{4}}$", "d-M-yyyy"),
    (rf"^{_D}/{_D}/\d{{2}}$", "d/M/yy"),
]
DATETIME_LAYOUT = (rf"^\d{{4}}-{_D}-{_D} {_D}:{_D}:{_D}$", "yyyy-M-d")


def _two_digit_year_century(d: Column) -> Column:
    """``yy`` parses into 2000-2099; years from 2069 belong to the previous century."""
    return F.when(F.year(d) >= 2069, F.add_months(d, -1200)).otherwise(d)


def _datetime(text: Column) -> Column:
    shape, fmt = DATETIME_LAYOUT
    day = F.try_to_date(F.substring_index(text, " ", 1), fmt)
    hms = F.split(F.substring_index(text, " ", -1), ":")
    h, m, s = (F.element_at(hms, i).cast("int") for i in (1, 2, 3))
    ok = text.rlike(shape) & (h < 24) & (m < 60) & (s < 60)
    return F.when(ok, day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), h, m, s.cast("decimal(18,6)")))


def parse_mixed_dates(c) -> Column:
    """Timestamp (no time zone) of the first layout matching the trimmed text, else null."""
    return parse_trimmed_dates(strip_whitespace(_col(c)))


def parse_trimmed_dates(c) -> Column:
    """``parse_mixed_dates`` for text already stripped of surrounding white space.

    On large tables, strip into a column first so the trimmed text is
    computed once rather than once per layout.
    """
    text = _col(c)
    options = []
    for shape, fmt in DATE_LAYOUTS:
        d = F.try_to_date(text, fmt)
        if fmt.endswith("/yy"):
            d = _two_digit_year_century(d)
        options.append(F.when(text.rlike(shape), d.cast("timestamp_ntz")))
    options.append(_datetime(text))
    return F.coalesce(*options)


def date_key(ts) -> Column:
    """Integer yyyyMMdd of a date or timestamp."""
    t = _col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def iso_timestamp(c) -> Column:
    """Timestamp of ISO ``yyyy-MM-ddTHH:mm:ss`` text, else null."""
    text = strip_whitespace(_col(c))
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    h, m, s = (F.substring(text, i, 2).cast("int") for i in (12, 15, 18))
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")
    return F.when(ok & (h < 24) & (m < 60) & (s < 60),
                  day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), h, m, s.cast("decimal(18,6)")))
