"""Number parsing for delivered text: plain decimals and Brazilian money.

Text is cast only after it matches a strict decimal pattern, so ``inf``,
``NaN``, ``12d``, hex floats and underscores never become numbers, and an
ANSI cast can never fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import WHITESPACE, WHITESPACE_CHARS, _col

# Optional sign, digits with an optional '.' fraction (or a leading '.'), optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# The same, with white space allowed around it; group 1 is the number.
PADDED_DECIMAL_PATTERN = rf"^{WHITESPACE}*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?){WHITESPACE}*$"

# Lower-cased words that mean "no amount" in delivered money text.
MONEY_NULL_WORDS = ["nan", "none", "null", "na"]


def decimal_text_to_double(text: Column) -> Column:
    """Double of text that is exactly a decimal number, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def coerce_numeric(c) -> Column:
    """Double of trimmed decimal text; blanks, words, commas, inf and nan give null.

    One pattern both checks and extracts the number; no match gives ''.
    """
    return F.nullif(F.regexp_extract(_col(c), PADDED_DECIMAL_PATTERN, 1), F.lit("")).cast("double")


def coerce_numeric_comma(c) -> Column:
    """Like ``coerce_numeric`` after replacing ',' by '.' (profiling reads)."""
    return coerce_numeric(F.replace(_col(c), F.lit(","), F.lit(".")))


def strip_money_noise(c) -> Column:
    """Remove every 'R', '$' and white-space character."""
    return F.translate(_col(c), "R$" + WHITESPACE_CHARS, "")


def parse_money(c) -> Column:
    """Amount of plain decimal or ``R$ 1.234,56`` text, else null.

    'R', '$' and white space are removed. With both ',' and '.', '.' groups
    thousands and ',' is the decimal mark; a lone ',' is the decimal mark.
    """
    return parse_compact_money(strip_money_noise(c))


def parse_compact_money(c) -> Column:
    """``parse_money`` for text already passed through ``strip_money_noise``."""
    s = _col(c)
    has_comma = s.contains(",")
    has_dot = s.contains(".")
    normalized = (
        F.when(has_comma & has_dot, F.replace(F.replace(s, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))
        .when(has_comma, F.replace(s, F.lit(","), F.lit(".")))
        .otherwise(s)
    )
    blank = (s == "") | F.lower(s).isin(MONEY_NULL_WORDS)
    return F.when(~blank, decimal_text_to_double(normalized))


def null_out_of_range(c, lo: float = 1.0, hi: float = 5.0) -> Column:
    """The number when within the inclusive range, else null."""
    v = _col(c)
    return F.when(v.between(lo, hi), v)


def unit_ticket(amount, quantity) -> Column:
    """Amount per unit; the amount itself when quantity is null, zero or negative."""
    a, q = _col(amount), _col(quantity)
    return F.when(q > 0, a / q).otherwise(a)
