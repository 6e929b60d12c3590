"""Row filters, first-row deduplication and the two cleaning jobs.

Deduplication keeps the first row of each key in load order. It is written
as ``row_number() == 1`` over a window partitioned by the key; Spark plans a
partial per-key limit before the shuffle, so a key repeated millions of times
sends at most one row per map task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from vitrine.functions.cnpj import clean_digits, cnpj_digits
from vitrine.functions.dates import parse_mixed_dates, parse_trimmed_dates
from vitrine.functions.numeric import (
    coerce_numeric, null_out_of_range, parse_compact_money, parse_money, strip_money_noise,
)
from vitrine.functions.text import normalize_label, normalize_name, normalize_text, strip_whitespace
from vitrine.operators.joins import lookup_join
from vitrine.schemas import ORDER


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not null; keys are neither trimmed nor case-folded."""
    return df.where(F.col(key).isNotNull())


def keep_first(df: DataFrame, key: str, order: str = ORDER) -> DataFrame:
    """The row with the smallest ``order`` value per key (copies share it and are equal)."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def filter_valid_sales(df: DataFrame) -> DataFrame:
    """Sales with a parseable date and a parsed amount above zero; dates and amounts parsed."""
    parsed = df.withColumn("data_venda", parse_mixed_dates("data_venda")).withColumn("valor", parse_money("valor"))
    return parsed.where(F.col("data_venda").isNotNull() & (F.col("valor") > 0))


def drop_orphans(sales: DataFrame, businesses: DataFrame) -> DataFrame:
    """Sales whose business_id equals a business_id of ``businesses`` (null ids are orphans)."""
    ids = businesses.select("business_id").where(F.col("business_id").isNotNull()).distinct()
    return lookup_join(sales, ids, "business_id", "left_semi")


class RowCounts:
    """Rows that enter a cleaning and rows that leave it, counted while its result is written.

    Both figures come from the writing job itself; reading them before a job has
    run waits for one.
    """

    def __init__(self) -> None:
        self._entered, self._left = Observation(), Observation()

    def entering(self, bronze: DataFrame) -> DataFrame:
        return bronze.observe(self._entered, F.count(F.lit(1)).alias("rows"))

    def leaving(self, cleaned: DataFrame) -> DataFrame:
        return cleaned.observe(self._left, F.count(F.lit(1)).alias("rows"))

    @property
    def removed(self) -> int:
        return self._entered.get["rows"] - self._left.get["rows"]


def standard_businesses(bronze: DataFrame) -> DataFrame:
    """Every register row that has a business_id, in the standard form, repeats included.

    Text columns become '' when null with white space collapsed; names are
    title-cased and states upper-cased; an invalid tax id becomes null; the
    opening date and head count are parsed. A bad value never drops a row.
    """
    rows = drop_null_keys(normalize_headers(bronze), "business_id")
    staged = rows.withColumn("_cnpj_digits", cnpj_digits("cnpj")).withColumn(
        "_abertura_txt", strip_whitespace("data_abertura"))
    return staged.select(
        "business_id",
        normalize_name("nome").alias("nome"),
        clean_digits("_cnpj_digits").alias("cnpj"),
        normalize_text("categoria").alias("categoria"),
        normalize_text("setor").alias("setor"),
        normalize_text("cidade").alias("cidade"),
        normalize_label("estado").alias("estado"),
        normalize_text("endereco").alias("endereco"),
        parse_trimmed_dates("_abertura_txt").alias("data_abertura"),
        coerce_numeric("num_funcionarios").alias("num_funcionarios"),
        "email",
        "telefone",
        "data_ingestao",
        ORDER,
    )


def clean_businesses(bronze: DataFrame) -> DataFrame:
    """Standard business register: one row per business_id, first delivery wins."""
    return keep_first(standard_businesses(bronze), "business_id")


def standard_transactions(bronze: DataFrame) -> DataFrame:
    """Every sales row that has a transaction_id, in the standard form, repeats and invalid rows included.

    A date that doesn't parse and an amount that isn't one become null, ratings
    outside 1 to 5 as well.
    """
    rows = drop_null_keys(normalize_headers(bronze), "transaction_id")
    staged = rows.select(
        "transaction_id",
        "business_id",
        strip_whitespace("data_venda").alias("_data_txt"),
        strip_money_noise("valor").alias("_valor_txt"),
        "quantidade",
        "forma_pagamento",
        "canal",
        coerce_numeric("avaliacao").alias("_avaliacao_num"),
        "data_ingestao",
        ORDER,
    )
    return staged.select(
        "transaction_id",
        "business_id",
        parse_trimmed_dates("_data_txt").alias("data_venda"),
        parse_compact_money("_valor_txt").alias("valor"),
        coerce_numeric("quantidade").alias("quantidade"),
        normalize_label("forma_pagamento").alias("forma_pagamento"),
        normalize_label("canal").alias("canal"),
        null_out_of_range("_avaliacao_num", 1.0, 5.0).alias("avaliacao"),
        "data_ingestao",
        ORDER,
    )


def is_valid_sale() -> Column:
    """Whether a standard sale has a date and an amount above zero."""
    return F.col("data_venda").isNotNull() & F.coalesce(F.col("valor") > 0, F.lit(False))


def clean_transactions(bronze: DataFrame) -> DataFrame:
    """Standard sales: one row per kept transaction_id.

    The first row of an id in load order decides it before validation, so an
    invalid first copy removes the id. Rows without a date or with an amount
    that is null, zero or negative are dropped.

    Values are parsed before the deduplication shuffle (at scan parallelism,
    once per row) and the validity filter runs after it, so the per-key limit
    still runs on the map side and no parse is evaluated twice.
    """
    return keep_first(standard_transactions(bronze), "transaction_id").where(is_valid_sale())
