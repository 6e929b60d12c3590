"""Calendar attributes with Portuguese names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import _col

# Month names, January first.
MONTH_NAMES = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]
# Weekday names, Monday first.
WEEKDAY_NAMES = ["Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo"]


def month_name(month) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), _col(month).cast("int"))


def weekday_name(weekday) -> Column:
    """Name of a weekday numbered Monday 0 to Sunday 6."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), _col(weekday).cast("int") + 1)
