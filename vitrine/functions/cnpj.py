"""Brazilian company tax id (CNPJ) normalisation, validation and completion.

The two check digits are computed by unrolled native arithmetic (no lambda,
no UDF), so the expressions compile into whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import _col

# Weights of the first and second CNPJ check digits (mod-11 rule).
FIRST_DIGIT_WEIGHTS = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
SECOND_DIGIT_WEIGHTS = [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]


def cnpj_digits(c) -> Column:
    """ASCII digits of the value in order, cut to the first 14; null gives ''."""
    return F.substring(F.regexp_replace(F.coalesce(_col(c), F.lit("")), "[^0-9]", ""), 1, 14)


def _digit_at(digits: Column, i: int) -> Column:
    return F.ascii(F.substring(digits, i, 1)) - F.lit(48)


def _weighted_sum(digits: Column, weights: list[int]) -> Column:
    total = None
    for i, w in enumerate(weights, start=1):
        term = _digit_at(digits, i) * F.lit(w)
        total = term if total is None else total + term
    return total


def _digit_from_sum(total: Column) -> Column:
    r = total % F.lit(11)
    return F.when(r < 2, F.lit(0)).otherwise(F.lit(11) - r)


def check_digit(digits: Column, weights: list[int]) -> Column:
    """Check digit over the leading ``len(weights)`` digits: 0 when r < 2 else 11 - r."""
    return _digit_from_sum(_weighted_sum(digits, weights))


def cnpj_is_valid(c) -> Column:
    """True when the normalised digits are 14, not all equal, with both check digits right.

    Null, blank and short values are false. For speed on large tables, compute
    ``cnpj_digits`` into a column first and call ``digits_are_valid`` on it.
    """
    return digits_are_valid(cnpj_digits(c))


def digits_are_valid(digits) -> Column:
    """Validity of an already normalised digit string (see ``cnpj_is_valid``).

    The second check digit is computed over the id's own 13th digit, which
    must equal the first check digit anyway, so each digit is read once.
    """
    d = _col(digits)
    shaped = (F.length(d) == 14) & ~d.rlike(r"^(\d)\1{13}$")
    ok = (_digit_at(d, 13) == check_digit(d, FIRST_DIGIT_WEIGHTS)) & (
        _digit_at(d, 14) == check_digit(d, SECOND_DIGIT_WEIGHTS)
    )
    return F.when(shaped, ok).otherwise(F.lit(False))


def complete_cnpj(base) -> Column:
    """Append both check digits to a 12-digit base."""
    b = _col(base)
    d1 = check_digit(b, FIRST_DIGIT_WEIGHTS)
    d2 = _digit_from_sum(_weighted_sum(b, SECOND_DIGIT_WEIGHTS[:12]) + d1 * F.lit(SECOND_DIGIT_WEIGHTS[12]))
    return F.concat(b, d1.cast("string"), d2.cast("string"))


def mask_cnpj(c) -> Column:
    """Masked layout NN.NNN.NNN/NNNN-NN of a 14-digit id."""
    return F.regexp_replace(_col(c), r"^(\d{2})(\d{3})(\d{3})(\d{4})(\d{2})$", "$1.$2.$3/$4-$5")


def clean_digits(digits) -> Column:
    """The normalised digits when valid, else null (cleaning keeps the row)."""
    return F.when(digits_are_valid(digits), _col(digits))
