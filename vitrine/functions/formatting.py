"""Brazilian display text for report export (``R$ 1.234,56``, ``1.234``, ``R$ 1,2 mi``).

``format_number`` rounds the exact binary value of a double, ties to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import _col

MISSING_DISPLAY = "—"


def _ptbr(formatted: Column) -> Column:
    """Swap US separators of ``format_number`` output for Brazilian ones."""
    return F.translate(formatted, ",.", ".,")


def format_brl(c) -> Column:
    """'R$ 1.234,56'; null gives '—'."""
    v = _col(c)
    return F.when(v.isNull(), F.lit(MISSING_DISPLAY)).otherwise(
        F.concat(F.lit("R$ "), _ptbr(F.format_number(v, 2)))
    )


def format_int(c) -> Column:
    """'1.234' with '.' between thousands; null gives '—'."""
    v = _col(c)
    return F.when(v.isNull(), F.lit(MISSING_DISPLAY)).otherwise(
        _ptbr(F.format_number(F.floor(v.cast("double")), 0))
    )


def format_brl_short(c) -> Column:
    """'R$ 1,2 mi' from a million, 'R$ 345 mil' from a thousand, else 'R$ 89'."""
    v = _col(c).cast("double")
    text = (
        F.when(v >= 1e6, F.concat(_ptbr(F.format_number(v / 1e6, 1)), F.lit(" mi")))
        .when(v >= 1e3, F.concat(_ptbr(F.format_number(v / 1e3, 0)), F.lit(" mil")))
        .otherwise(_ptbr(F.format_number(v, 0)))
    )
    return F.when(v.isNull(), F.lit(MISSING_DISPLAY)).otherwise(F.concat(F.lit("R$ "), text))
