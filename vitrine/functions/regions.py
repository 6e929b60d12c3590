"""Brazilian state code to geographic region."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import _col, strip_whitespace

# Brazilian states by geographic region (IBGE macro-regions).
REGION_STATES = {
    "N": ["AC", "AP", "AM", "PA", "RO", "RR", "TO"],
    "NE": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "CO": ["DF", "GO", "MT", "MS"],
    "SE": ["ES", "MG", "RJ", "SP"],
    "S": ["PR", "RS", "SC"],
}
UNKNOWN_REGION = "OUTROS"


def state_to_region(c) -> Column:
    """Region of a trimmed, upper-cased state code; anything else gives OUTROS."""
    pairs = [(state, region) for region, states in REGION_STATES.items() for state in states]
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(pairs)])
    code = F.upper(strip_whitespace(F.coalesce(_col(c), F.lit(""))))
    return F.coalesce(F.try_element_at(lookup, code), F.lit(UNKNOWN_REGION))
