"""Declared schemas of the raw landing tables and the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


# Raw text fields of the business register and the sales, in delivery order.
BUSINESS_RAW_FIELDS = [
    "business_id", "nome", "cnpj", "categoria", "setor", "cidade", "estado",
    "endereco", "data_abertura", "num_funcionarios", "email", "telefone",
]
SALES_RAW_FIELDS = [
    "transaction_id", "business_id", "data_venda", "valor", "quantidade",
    "forma_pagamento", "canal", "avaliacao",
]

INGEST_STAMP = "data_ingestao"
ORDER = "ingest_order"
BRONZE_ORDER = "_ingest_order"

STG_BUSINESSES = _schema(*[(f, S, True) for f in BUSINESS_RAW_FIELDS], (INGEST_STAMP, TS, True))
STG_TRANSACTIONS = _schema(*[(f, S, True) for f in SALES_RAW_FIELDS], (INGEST_STAMP, TS, True))

DIM_CATEGORY = _schema(("category_key", L, False), ("categoria", S, False), ("setor", S, True))

DIM_TIME = _schema(
    ("date_key", I, False), ("data", S, False), ("ano", I, False), ("mes", I, False), ("dia", I, False),
    ("trimestre", I, False), ("dia_semana", I, False), ("nome_mes", S, False),
    ("nome_dia_semana", S, False), ("fim_semana", B, False),
)

DIM_BUSINESS = _schema(
    ("business_key", L, False), ("business_id", S, False), ("nome", S, True), ("cnpj", S, True),
    ("categoria", S, True), ("categoria_key", L, True), ("cidade", S, True), ("estado", S, True),
    ("regiao", S, True), ("endereco", S, True), ("data_abertura", TS, True),
    ("num_funcionarios", D, True), ("email", S, True), ("telefone", S, True),
)

FACT_SALES = _schema(
    ("sale_key", L, False), ("transaction_id", S, False), ("business_key", L, True),
    ("date_key", I, False), ("valor", D, False), ("quantidade", D, True), ("ticket_medio", D, True),
    ("forma_pagamento", S, True), ("canal", S, True), ("avaliacao", D, True), ("batch_id", S, True),
)

BUSINESS_METRICS = _schema(
    ("business_key", L, True), ("receita_total", D, True), ("qtd_vendas", L, True),
    ("ticket_medio", D, True), ("avaliacao_media", D, True), ("ultima_venda", I, True),
    ("nome", S, True), ("categoria", S, True), ("cidade", S, True), ("estado", S, True), ("regiao", S, True),
)

PIPELINE_EXECUTIONS = _schema(
    ("execution_id", L, False), ("data_execucao", S, True), ("etapa", S, True), ("status", S, True),
    ("registros", L, True), ("duracao_seg", D, True), ("detalhes", S, True),
)

# The seven stored warehouse tables and their declared schemas.
WAREHOUSE_TABLES = {
    "stg_businesses": STG_BUSINESSES,
    "stg_transactions": STG_TRANSACTIONS,
    "dim_category": DIM_CATEGORY,
    "dim_time": DIM_TIME,
    "dim_business": DIM_BUSINESS,
    "fact_sales": FACT_SALES,
    "pipeline_executions": PIPELINE_EXECUTIONS,
}

# Column kinds the warehouse declares for loading (integer, real, anything else text).
DECLARED_KINDS = {
    "dim_category": {"category_key": "integer"},
    "dim_time": {
        "date_key": "integer", "ano": "integer", "mes": "integer", "dia": "integer",
        "trimestre": "integer", "dia_semana": "integer", "fim_semana": "integer",
    },
    "dim_business": {"business_key": "integer", "categoria_key": "integer", "num_funcionarios": "integer"},
    "fact_sales": {
        "sale_key": "integer", "business_key": "integer", "date_key": "integer", "valor": "real",
        "quantidade": "real", "ticket_medio": "real", "avaliacao": "real",
    },
    "pipeline_executions": {"execution_id": "integer", "registros": "integer", "duracao_seg": "real"},
}

# Bronze tables as stored by extraction: raw text, load stamp and load order.
BRONZE_BUSINESSES = _schema(*[(f, S, True) for f in BUSINESS_RAW_FIELDS], (INGEST_STAMP, TS, True), (ORDER, L, True))
BRONZE_TRANSACTIONS = _schema(*[(f, S, True) for f in SALES_RAW_FIELDS], (INGEST_STAMP, TS, True), (ORDER, L, True))

CLEAN_BUSINESSES = _schema(
    ("business_id", S, True), ("nome", S, True), ("cnpj", S, True), ("categoria", S, True), ("setor", S, True),
    ("cidade", S, True), ("estado", S, True), ("endereco", S, True), ("data_abertura", TS, True),
    ("num_funcionarios", D, True), ("email", S, True), ("telefone", S, True), (INGEST_STAMP, TS, True),
    (ORDER, L, True),
)
CLEAN_TRANSACTIONS = _schema(
    ("transaction_id", S, True), ("business_id", S, True), ("data_venda", TS, True), ("valor", D, True),
    ("quantidade", D, True), ("forma_pagamento", S, True), ("canal", S, True), ("avaliacao", D, True),
    (INGEST_STAMP, TS, True), (ORDER, L, True),
)

# Declared schemas of every table a run saves as files.
SAVED_TABLES = {
    "stg_businesses": BRONZE_BUSINESSES,
    "stg_transactions": BRONZE_TRANSACTIONS,
    "clean_businesses": CLEAN_BUSINESSES,
    "clean_transactions": CLEAN_TRANSACTIONS,
    "dim_category": DIM_CATEGORY,
    "dim_time": DIM_TIME,
    "dim_business": DIM_BUSINESS,
    "fact_sales": FACT_SALES,
    "business_metrics": BUSINESS_METRICS,
}
