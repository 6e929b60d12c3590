"""Defect injection: corrupt a clean table at set rates to exercise quality rules.

Rows are picked by ``key % modulus == remainder`` on an integer key, so the
choice is reproducible and spread evenly across partitions. For each column
the first matching rule wins. Duplicates are appended with a later load
order and one changed field, so first-row deduplication keeps the original.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Rule:
    column: str
    modulus: int
    remainder: int
    value: object  # a Column expression of the clean row, or a literal


def _money_br(c: Column) -> Column:
    """'R$ 1.234,56' text of an amount."""
    return F.concat(F.lit("R$ "), F.translate(F.format_number(c.cast("double"), 2), ",.", ".,"))


def _day_first(c: Column) -> Column:
    return F.date_format(F.to_timestamp(c), "dd/MM/yyyy")


def sales_rules() -> list[Rule]:
    """Default sales defects with their moduli (rates close to 2%, 1.5%, 0.5%, ...)."""
    v, d = F.col("valor"), F.col("data_venda")
    return [
        Rule("valor", 47, 1, _money_br(v)),
        Rule("valor", 67, 2, F.concat(F.lit("-"), v.cast("string"))),
        Rule("valor", 199, 3, F.lit(None)),
        Rule("data_venda", 71, 4, _day_first(d)),
        Rule("data_venda", 101, 5, F.lit(None)),
        Rule("avaliacao", 53, 6, F.element_at(F.array(*[F.lit(x) for x in ("0", "7", "9", "10")]),
                                              (F.col("_k") % 4 + 1).cast("int"))),
        Rule("avaliacao", 61, 7, F.lit(None)),
        Rule("quantidade", 31, 8, F.lit(None)),
        Rule("business_id", 197, 9, F.concat(F.lit("BUS9"), F.lpad(F.col("_k").cast("string"), 8, "0"))),
    ]


def inject_defects(df: DataFrame, key: Column, rules: list[Rule], duplicate_modulus: int = 499,
                   duplicate_remainder: int = 10, order_column: str = "ingest_order",
                   changed_column: str = "canal") -> DataFrame:
    """Apply the rules to text copies of the columns and append duplicated rows."""
    keyed = df.withColumn("_k", key.cast("long"))
    out_cols = []
    for c in df.columns:
        expr = F.col(c).cast("string") if c != order_column else F.col(c)
        for r in reversed([r for r in rules if r.column == c]):
            value = r.value if isinstance(r.value, Column) else F.lit(r.value)
            expr = F.when(F.col("_k") % r.modulus == r.remainder, value.cast("string")).otherwise(expr)
        out_cols.append(expr.alias(c))
    corrupted = keyed.select(*out_cols, "_k")
    top = df.agg(F.max(order_column)).first()[0] or 0
    dups = corrupted.where(F.col("_k") % duplicate_modulus == duplicate_remainder).withColumn(
        order_column, F.col(order_column) + F.lit(top)).withColumn(
        changed_column, F.lower(F.col(changed_column)))
    return corrupted.unionByName(dups).drop("_k")
