"""What data stewards need to repair the source: removed rows with their reason,
the history of the register, corrected sales, late deliveries and bad tax ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.cnpj import cnpj_digits, cnpj_is_valid
from vitrine.functions.dates import parse_mixed_dates
from vitrine.functions.numeric import parse_money
from vitrine.functions.regions import state_to_region
from vitrine.functions.text import strip_whitespace
from vitrine.operators.clean import clean_transactions, is_valid_sale, standard_businesses, standard_transactions
from vitrine.operators.joins import lookup_join
from vitrine.schemas import ORDER

#: Attributes whose change starts a new version of a business.
TRACKED = ["nome", "cnpj", "categoria", "setor", "cidade", "estado", "endereco", "data_abertura", "num_funcionarios",
           "email", "telefone"]


def _with_reason(stored: DataFrame, key: str, invalid: Column) -> DataFrame:
    """Add ``motivo``: why cleaning removes the row, or null when it stays.

    ``stored`` must be a written table with a ``_row`` number that tells exact
    copies apart, as one of them is the first row of its id. A key that holds a
    large share of the rows costs one row per task, not a sort of all its rows.
    """
    firsts = stored.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(ORDER, "_row")).alias("_first"))
    known = lookup_join(stored, firsts, key, "left")
    return known.withColumn("motivo", F.when(F.col(key).isNull(), "id_nulo").when(
        F.struct(ORDER, "_row") != F.col("_first"), "repetida").otherwise(invalid)).drop("_first")


def business_removals(stored: DataFrame) -> DataFrame:
    """Register rows with ``motivo``: id_nulo, repetida, or null for rows that cleaning keeps."""
    return _with_reason(stored, "business_id", F.lit(None).cast("string"))


def sale_removals(stored: DataFrame, businesses: DataFrame) -> DataFrame:
    """Sales rows with ``motivo``, the first of id_nulo, repetida, data_invalida, valor_invalido and orfa that applies.

    ``businesses`` holds the known business ids. Rows that cleaning keeps have a null motivo.
    """
    amount = parse_money("valor")
    invalid = F.when(parse_mixed_dates("data_venda").isNull(), "data_invalida").when(
        amount.isNull() | (amount <= 0), "valor_invalido").when(F.col("_known").isNull(), "orfa")
    ids = businesses.select("business_id").where(F.col("business_id").isNotNull()).distinct().withColumn("_known", F.lit(1))
    return _with_reason(lookup_join(stored, ids, "business_id", "left"), "transaction_id", invalid).drop("_known")


def business_history(bronze: DataFrame) -> DataFrame:
    """Versions of every business, from its deliveries in load order.

    A delivery whose cleaned attributes differ from the one before it starts a
    version, a return to old values included; differences that cleaning removes
    start none. The last version of a business has no ``valido_ate``.
    """
    deliveries = Window.partitionBy("business_id").orderBy(ORDER)
    now = F.struct(*TRACKED)
    rows = standard_businesses(bronze).withColumn("_before", F.lag(now).over(deliveries))
    # The first delivery has no predecessor, which no struct of attributes equals.
    starts = rows.where(~F.col("_before").eqNullSafe(now))
    return starts.select(
        "business_id", F.row_number().over(deliveries).alias("versao"), *TRACKED, F.col("data_ingestao").alias("valido_de"),
        F.lead("data_ingestao").over(deliveries).alias("valido_ate"))


def sales_as_registered(kept_sales: DataFrame, history: DataFrame) -> DataFrame:
    """Each sale with the name and place that its business had on the day of the sale.

    That is the latest version valid from that day or earlier, or the first one
    for sales made before the business was registered. The versions of a business
    travel as one row, so every sale meets exactly one row and stays one row.
    """
    version = F.struct("versao", F.to_date("valido_de").alias("desde"), "nome", "cidade", "estado")
    versions = history.groupBy("business_id").agg(F.sort_array(F.collect_list(version)).alias("_versions"))
    sales = kept_sales.select("transaction_id", "business_id", F.to_date("data_venda").alias("data"), "valor")
    known = F.filter("_versions", lambda v: v["desde"] <= F.col("data"))
    found = lookup_join(sales, versions, "business_id", "left").withColumn(
        "_v", F.coalesce(F.try_element_at(known, F.lit(-1)), F.get("_versions", F.lit(0))))
    return found.select("transaction_id", "business_id", "data", "_v.versao", "_v.nome", "_v.cidade", "_v.estado",
                        state_to_region("_v.estado").alias("regiao"), "valor")


def sales_corrections(bronze: DataFrame) -> DataFrame:
    """Sales whose latest valid copy differs from the first copy, which the warehouse keeps.

    Both copies of an id come out of one aggregate. An invalid first copy counts
    as none, with an amount of 0.
    """
    copy = F.struct("valor", "canal", "avaliacao")
    valid = is_valid_sale()
    both = standard_transactions(bronze).groupBy("transaction_id").agg(
        F.min_by(F.when(valid, copy), ORDER).alias("kept"),
        F.max_by(copy, F.when(valid, F.col(ORDER))).alias("new"),
        F.max(valid).alias("any_valid"))
    changed = both.where("any_valid").where(~F.col("kept").eqNullSafe(F.col("new")))
    return changed.select(
        "transaction_id", "kept.*", F.col("new.valor").alias("valor_novo"), F.col("new.canal").alias("canal_novo"),
        F.col("new.avaliacao").alias("avaliacao_nova"),
        (F.col("new.valor") - F.coalesce("kept.valor", F.lit(0.0))).alias("diferenca"))


def late_arrivals(bronze: DataFrame, days: int = 2) -> DataFrame:
    """Per load month, sales loaded more than ``days`` calendar days after their sale date, and their share."""
    sales = clean_transactions(bronze).select(
        F.year("data_ingestao").alias("ano"), F.month("data_ingestao").alias("mes"),
        F.datediff(F.to_date("data_ingestao"), F.to_date("data_venda")).alias("delay"))
    late = F.count_if(F.col("delay") > days)
    return sales.groupBy("ano", "mes").agg(F.count(F.lit(1)).alias("qtd_vendas"), late.alias("qtd_atrasadas"),
                                           (late / F.count(F.lit(1))).alias("share"))


def invalid_tax_ids(bronze: DataFrame) -> DataFrame:
    """Businesses whose latest delivery has a filled but invalid tax id, with the digits found."""
    latest = bronze.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.max_by(F.struct("nome", "cnpj"), ORDER).alias("last")).select("business_id", "last.*")
    filled = F.coalesce(strip_whitespace("cnpj"), F.lit("")) != ""
    return latest.where(filled & ~cnpj_is_valid("cnpj")).select("business_id", "nome", "cnpj", cnpj_digits("cnpj").alias("cnpj_digitos"))
