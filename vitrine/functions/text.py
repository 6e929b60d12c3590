"""Text standardisation as Spark column expressions.

All work is done by native expressions (regular expressions, ``upper``,
``transform``), so it stays inside the JVM and scales with the table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that delimited-text readers of the pandas family treat as missing
# (pandas 2.x default NA list, the empty string included). Matching is exact:
# case-sensitive and without trimming.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# White-space characters: ASCII tab, line feed, vertical tab, form feed,
# carriage return, the file/group/record/unit separators and space, then
# next-line, no-break space, ogham space, the U+2000-U+200A spaces, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space. An explicit class is much faster than Unicode classes.
WHITESPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
WHITESPACE_RUN = WHITESPACE + "+"
# The same characters as a plain string, for trimming without a regular expression.
WHITESPACE_CHARS = "".join(chr(c) for c in [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_missing_tokens(c) -> Column:
    """Null for a cell exactly equal to a missing-value token, else the cell."""
    c = _col(c)
    return F.when(~c.isin(MISSING_TOKENS), c)


def collapse_whitespace(c) -> Column:
    """Runs of white space become one space and the ends are trimmed (null stays null)."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def normalize_text(c) -> Column:
    """Null becomes ''; white-space runs become one space; ends are trimmed."""
    return collapse_whitespace(F.coalesce(_col(c), F.lit("")))


def strip_whitespace(c) -> Column:
    """Leading and trailing Unicode white space removed; inner text unchanged."""
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def title_case(c) -> Column:
    """Upper-case the first letter of every maximal run of letters, lower-case the rest.

    Unlike ``initcap`` this capitalises after any non-letter, so
    ``lava-rápido ME`` gives ``Lava-Rápido Me`` and ``d'água 3m`` gives ``D'Água 3M``.
    """
    parts = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        parts,
        lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.array_join(cased, "")


def normalize_name(c) -> Column:
    """Business-name standard form: ``normalize_text`` then ``title_case``."""
    return title_case(normalize_text(c))


def normalize_label(c) -> Column:
    """Upper-case label form used for codes, states, payment methods and channels."""
    return F.upper(normalize_text(c))


def naive_timestamp(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive Python datetime, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
