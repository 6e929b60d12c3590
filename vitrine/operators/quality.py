"""Data-quality checks as fused aggregates.

Each table is read by one aggregate: all of its checks become aggregate expressions
of one ``agg``, and the single result row is turned into one row per check
with ``inline``. Repeated keys are counted apart, since a distinct count in the
same ``agg`` would keep the state of all checks for every key. The referential
check aggregates the child table by key before its anti join, so a hot key costs
one row. Results carry the check name, column, PASS/FAIL status, display value,
limit and detail text, plus numeric ``violacoes`` and ``total``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.cnpj import cnpj_digits, digits_are_valid
from vitrine.functions.numeric import coerce_numeric, parse_money
from vitrine.functions.text import strip_whitespace
from vitrine.operators.joins import lookup_join

CHECK_COLUMNS = ["check", "coluna", "status", "valor", "limite", "detalhe", "violacoes", "total"]

BUSINESS_COMPLETENESS = ["business_id", "nome", "cnpj", "categoria", "cidade", "estado"]
SALES_COMPLETENESS = ["transaction_id", "business_id", "data_venda", "valor"]

CHECK_SCHEMA = T.StructType(
    [T.StructField("ordem", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in CHECK_COLUMNS[:6]]
    + [T.StructField("violacoes", T.LongType()), T.StructField("total", T.LongType())]
)


@dataclass
class Check:
    """One check: its aggregate of violations and how its result row is worded.

    Repeats of the column ``key``, if named, are violations too.
    """

    check: str
    coluna: str
    violations: Column
    limite: str
    detalhe: Column | None = None
    share_limit: float | None = None
    key: str | None = None


def _as_number(df: DataFrame, name: str) -> Column:
    """Numeric reading of a column: numbers as they are, text read as a decimal."""
    if isinstance(df.schema[name].dataType, T.StringType):
        return coerce_numeric(name)
    return F.col(name).cast("double")


def completeness_checks(df: DataFrame, columns: list[str], limit: float = 0.05) -> list[Check]:
    """Null share per present column; passes when at most ``limit`` (an empty table fails)."""
    return [
        Check("Completude (sem nulos)", c, F.count_if(F.col(c).isNull()), f"≤ {limit:.0%}",
              share_limit=limit)
        for c in columns if c in df.columns
    ]


def repeated_keys(df: DataFrame, key: str, to: str) -> DataFrame:
    """One row with the number of repeats beyond the first among the non-null values of ``key``.

    Keys are dealt out before they are grouped, so a task holds a share of them
    sized by the session, not those of a whole input split.
    """
    dealt = df.select(key).where(F.col(key).isNotNull()).repartition(key)
    return dealt.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias(to))


def uniqueness_check(df: DataFrame, column: str) -> Check:
    """Repeats beyond the first occurrence; nulls are one value."""
    nulls = F.greatest(F.count_if(F.col(column).isNull()) - 1, F.lit(0))
    return Check("Unicidade (sem duplicados)", column, nulls, "0", F.lit(f"coluna {column}"), key=column)


def non_negative_check(column: str, value: Column) -> Check:
    """Numbers below zero; null and unreadable values pass."""
    return Check("Consistência (sem negativos)", column, F.count_if(value < 0), "0",
                 F.lit(f"valores negativos em {column}"))


def range_check(df: DataFrame, column: str, lo: float = 1, hi: float = 5) -> Check:
    """Readable numbers outside the inclusive range."""
    v = _as_number(df, column)
    return Check(f"Faixa válida ({lo:.0f}-{hi:.0f})", column, F.count_if(v.isNotNull() & ~v.between(lo, hi)),
                 "0", F.lit(f"valores fora de [{lo:.0f}, {hi:.0f}]"))


def cnpj_check(df: DataFrame, column: str = "cnpj") -> list[Check]:
    """Filled tax ids failing check-digit validation; no check without the column."""
    if column not in df.columns:
        return []
    filled = F.coalesce(strip_whitespace(F.col(column)) != "", F.lit(False))
    bad = filled & ~digits_are_valid(cnpj_digits(column))
    return [Check("Formato (CNPJ válido)", column, F.count_if(bad), "0",
                  F.lit("CNPJs com dígito verificador incorreto"))]


def _result(check: Check, violations: Column, total: Column) -> Column:
    if check.share_limit is not None:
        share = F.try_divide(violations.cast("double"), total.cast("double"))
        status = F.when(share <= F.lit(check.share_limit), "PASS").otherwise("FAIL")
        valor = F.coalesce(F.concat(F.format_number(share * 100, 2), F.lit("%")), F.lit("nan%"))
        detalhe = F.concat(violations.cast("string"), F.lit(" de "), total.cast("string"), F.lit(" registros"))
    else:
        status = F.when(violations == 0, "PASS").otherwise("FAIL")
        valor = violations.cast("string")
        detalhe = check.detalhe
    return [
        F.lit(check.check).alias("check"), F.lit(check.coluna).alias("coluna"), status.alias("status"),
        valor.alias("valor"), F.lit(check.limite).alias("limite"), detalhe.alias("detalhe"),
        violations.cast("long").alias("violacoes"), total.cast("long").alias("total"),
    ]


def run_checks(df: DataFrame, checks: list[Check], first_order: int = 1) -> DataFrame:
    """All checks of one table in one aggregate, and one more for each unique key; one result row per check."""
    if not checks:
        return df.sparkSession.createDataFrame([], CHECK_SCHEMA)
    aggs = [F.count(F.lit(1)).alias("_total")] + [c.violations.alias(f"_v{i}") for i, c in enumerate(checks)]
    row = df.agg(*aggs)
    for i, c in enumerate(checks):
        if c.key:
            row = row.crossJoin(repeated_keys(df, c.key, "_repeats")).withColumn(
                f"_v{i}", F.col(f"_v{i}") + F.col("_repeats")).drop("_repeats")
    results = [
        F.struct(F.lit(first_order + i).alias("ordem"), *_result(c, F.col(f"_v{i}"), F.col("_total")))
        for i, c in enumerate(checks)
    ]
    return row.select(F.inline(F.array(*results)))


def referential_check(child: DataFrame, parent: DataFrame, column: str = "business_id", order: int = 1) -> DataFrame:
    """Child rows whose key is null or matches no non-null parent key."""
    per_key = child.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(column).where(F.col(column).isNotNull()).distinct().withColumn("_found", F.lit(True))
    row = lookup_join(per_key, parents, column, "left").agg(
        F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_n"))), F.lit(0)).alias("_v"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_total"),
    )
    check = Check("Integridade referencial", column, F.col("_v"), "0",
                  F.lit("transações sem negócio correspondente"))
    result = F.struct(F.lit(order).alias("ordem"), *_result(check, F.col("_v"), F.col("_total")))
    return row.select(F.inline(F.array(result)))


def business_checks(biz: DataFrame, first_order: int = 1) -> DataFrame:
    """Checks 1-8: completeness of six columns, unique id, valid tax id."""
    checks = completeness_checks(biz, BUSINESS_COMPLETENESS)
    if "business_id" in biz.columns:
        checks.append(uniqueness_check(biz, "business_id"))
    checks += cnpj_check(biz)
    return run_checks(biz, checks, first_order)


def sales_checks(txn: DataFrame, first_order: int = 9) -> DataFrame:
    """Checks 9-15: completeness of four columns, unique id, non-negative amount, rating range."""
    checks = completeness_checks(txn, SALES_COMPLETENESS)
    if "transaction_id" in txn.columns:
        checks.append(uniqueness_check(txn, "transaction_id"))
    if "valor" in txn.columns:
        checks.append(non_negative_check("valor_num", parse_money(F.col("valor").cast("string"))))
    if "avaliacao" in txn.columns:
        checks.append(range_check(txn, "avaliacao", 1, 5))
    return run_checks(txn, checks, first_order)


def quality_suite(biz: DataFrame | None, txn: DataFrame | None) -> DataFrame:
    """The sixteen standard checks; a missing table skips its own and the referential check."""
    parts = []
    n = 1
    if biz is not None:
        parts.append(business_checks(biz, n))
        n += len(completeness_checks(biz, BUSINESS_COMPLETENESS)) + ("business_id" in biz.columns) + (
            "cnpj" in biz.columns)
    if txn is not None:
        parts.append(sales_checks(txn, n))
        n += len(completeness_checks(txn, SALES_COMPLETENESS)) + ("transaction_id" in txn.columns) + (
            "valor" in txn.columns) + ("avaliacao" in txn.columns)
    if biz is not None and txn is not None:
        parts.append(referential_check(txn, biz, "business_id", n))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_before_after(raw_biz, raw_txn, clean_biz, clean_txn) -> DataFrame:
    """The suite on raw tables (etapa 'antes') and on cleaned tables (etapa 'depois')."""
    antes = quality_suite(raw_biz, raw_txn).withColumn("etapa", F.lit("antes"))
    depois = quality_suite(clean_biz, clean_txn).withColumn("etapa", F.lit("depois"))
    return antes.unionByName(depois).select("etapa", "ordem", *CHECK_COLUMNS)


def quality_summary(before_after: DataFrame) -> DataFrame:
    """Total, pass and fail per etapa."""
    return before_after.groupBy("etapa").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "PASS").alias("pass"),
        F.count_if(F.col("status") != "PASS").alias("fail"),
    )


def _anti_count(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose key is null or has no parent (aggregated by key before the anti join)."""
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return lookup_join(per_key, parents, key, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("q"))


def quality_gold_audit(fact: DataFrame, businesses: DataFrame, calendar: DataFrame) -> DataFrame:
    """Six audit counts over the loaded star; zero means pass."""
    per_business = fact.groupBy("business_key").agg(F.count(F.lit(1)).alias("_n"))
    known = businesses.select("business_key", F.lit(True).alias("_known"))
    links = per_business.join(known, "business_key", "full").agg(
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).alias("fato_sem_negocio"),
        F.count_if(F.col("_n").isNull()).alias("dimensao_sem_fato"))
    dates = _anti_count(fact, "date_key", calendar, "date_key").withColumnRenamed("q", "fato_sem_data")
    values = fact.agg(
        F.count_if(F.col("valor").isNull() | (F.col("valor") <= 0)).alias("fato_valor_invalido"),
        F.count_if(F.col("avaliacao").isNotNull() & ((F.col("avaliacao") < 1) | (F.col("avaliacao") > 5))).alias(
            "fato_avaliacao_fora_faixa"),
        F.count_if(F.col("transaction_id").isNull()).alias("duplicados_transaction_id"),
    ).crossJoin(repeated_keys(fact, "transaction_id", "_repeats")).withColumn(
        "duplicados_transaction_id", F.col("duplicados_transaction_id") + F.col("_repeats")).drop("_repeats")

    def counts(row: DataFrame) -> DataFrame:
        return row.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("check_sql"), F.col(c).cast("long").alias("quantidade")) for c in row.columns])))

    return counts(links).unionByName(counts(dates)).unionByName(counts(values))


def _key_audit(df: DataFrame, table: str, pk: str, unique: str | None, not_null: list[str] | None) -> DataFrame:
    keys = {"pk": pk} | ({"unique": unique} if unique else {})
    aggs = [F.count_if(F.col(key).isNull()).alias(name) for name, key in keys.items()]
    if not_null:
        aggs.append(F.count_if(F.greatest(*[F.col(c).isNull() for c in not_null])).alias("not_null"))
    row = df.agg(*aggs)
    names = row.columns
    for name, key in keys.items():
        row = row.crossJoin(repeated_keys(df, key, "_repeats")).withColumn(name, F.col(name) + F.col("_repeats")).drop("_repeats")
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("tabela"), F.lit(n).alias("restricao"), F.col(n).cast("long").alias("violacoes"))
        for n in names
    ])))


def _fk_audit(child: DataFrame, table: str, key: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
    per_key = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_key).alias(key)).distinct()
    missing = lookup_join(per_key, parents, key, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("v"))
    return missing.select(F.lit(table).alias("tabela"), F.lit(name).alias("restricao"),
                          F.col("v").cast("long").alias("violacoes"))


def constraint_audit(tables: dict) -> DataFrame:
    """Primary-key, unique, not-null and foreign-key violations of the star tables."""
    cat, cal, biz, fact = tables["dim_category"], tables["dim_time"], tables["dim_business"], tables["fact_sales"]
    parts = [
        _key_audit(cat, "dim_category", "category_key", "categoria", None),
        _key_audit(cal, "dim_time", "date_key", None, None),
        _key_audit(biz, "dim_business", "business_key", "business_id", None),
        _fk_audit(biz, "dim_business", "categoria_key", cat, "category_key", "fk_categoria_key"),
        _key_audit(fact, "fact_sales", "sale_key", "transaction_id", ["transaction_id", "date_key", "valor"]),
        _fk_audit(fact, "fact_sales", "business_key", biz, "business_key", "fk_business_key"),
        _fk_audit(fact, "fact_sales", "date_key", cal, "date_key", "fk_date_key"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ConstraintViolation(RuntimeError):
    """Raised to block a load whose star breaks a declared constraint."""


def assert_constraints(audit: DataFrame) -> None:
    """Block the write when any constraint has a violation (collects the small audit)."""
    bad = [r for r in audit.collect() if r["violacoes"]]
    if bad:
        raise ConstraintViolation(", ".join(f"{r['tabela']}.{r['restricao']}={r['violacoes']}" for r in bad))
