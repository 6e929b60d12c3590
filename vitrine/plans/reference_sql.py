"""DuckDB SQL that states what the cleaning and star jobs compute, for tests.

Each function returns a DuckDB expression over a column; the ``*_CTE``
constants are WITH-clause bodies over the landing tables ``biz_raw`` and
``txn_raw`` registered as views. Query modules build their reference SQL
from these pieces.
"""

from __future__ import annotations

# White-space characters (the same set as the Spark expressions use), as an RE2 class body.
WS = r"\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
MISSING = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
           "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")
REGIONS = {"N": "AC AP AM PA RO RR TO", "NE": "AL BA CE MA PB PE PI RN SE", "CO": "DF GO MT MS",
           "SE": "ES MG RJ SP", "S": "PR RS SC"}


def tokens(c: str) -> str:
    return f"CASE WHEN {c} IN ({MISSING}) THEN NULL ELSE {c} END"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def norm(c: str) -> str:
    return f"trim(regexp_replace(coalesce({c}, ''), '[{WS}]+', ' ', 'g'))"


def title(c: str) -> str:
    parts = f"regexp_extract_all({norm(c)}, '(\\p{{L}}+|\\P{{L}}+)')"
    return (f"array_to_string(list_transform({parts}, lambda p: CASE WHEN regexp_matches(p, '^\\p{{L}}') "
            f"THEN upper(p[1]) || lower(p[2:]) ELSE p END), '')")


def num(c: str) -> str:
    t = strip(c)
    return f"CASE WHEN regexp_full_match({t}, '{DECIMAL}') THEN TRY_CAST({t} AS DOUBLE) END"


def money(c: str) -> str:
    m = f"regexp_replace({c}, '[R$' || '{WS}' || ']', '', 'g')"
    n = (f"CASE WHEN contains({m}, ',') AND contains({m}, '.') THEN replace(replace({m}, '.', ''), ',', '.') "
         f"WHEN contains({m}, ',') THEN replace({m}, ',', '.') ELSE {m} END")
    return (f"CASE WHEN {m} = '' OR lower({m}) IN ('nan', 'none', 'null', 'na') THEN NULL "
            f"WHEN regexp_full_match({n}, '{DECIMAL}') THEN TRY_CAST({n} AS DOUBLE) END")


def date(c: str) -> str:
    t = strip(c)

    def part(sep: str, i: int) -> str:
        return f"TRY_CAST(split_part({t}, '{sep}', {i}) AS INTEGER)"

    def ymd(sep: str) -> str:
        return f"try(make_date({part(sep, 1)}, {part(sep, 2)}, {part(sep, 3)}))"

    def dmy(sep: str) -> str:
        return f"try(make_date({part(sep, 3)}, {part(sep, 2)}, {part(sep, 1)}))"

    yy = f"TRY_CAST(split_part({t}, '/', 3) AS INTEGER)"
    short = (f"try(make_date(CASE WHEN {yy} >= 69 THEN 1900 + {yy} ELSE 2000 + {yy} END, "
             f"{part('/', 2)}, {part('/', 1)}))")
    d = f"split_part({t}, ' ', 1)"
    hms = f"split_part({t}, ' ', 2)"
    h, mi, s = (f"TRY_CAST(split_part({hms}, ':', {i}) AS INTEGER)" for i in (1, 2, 3))
    dt = (f"CASE WHEN {h} < 24 AND {mi} < 60 AND {s} < 60 THEN try(make_timestamp("
          f"TRY_CAST(split_part({d}, '-', 1) AS INTEGER), TRY_CAST(split_part({d}, '-', 2) AS INTEGER), "
          f"TRY_CAST(split_part({d}, '-', 3) AS INTEGER), {h}, {mi}, CAST({s} AS DOUBLE))) END")
    return (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') THEN CAST({ymd('-')} AS TIMESTAMP) "
        f"WHEN regexp_full_match({t}, '\\d{{4}}/\\d{{1,2}}/\\d{{1,2}}') THEN CAST({ymd('/')} AS TIMESTAMP) "
        f"WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN CAST({dmy('/')} AS TIMESTAMP) "
        f"WHEN regexp_full_match({t}, '\\d{{1,2}}-\\d{{1,2}}-\\d{{4}}') THEN CAST({dmy('-')} AS TIMESTAMP) "
        f"WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}') THEN CAST({short} AS TIMESTAMP) "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} \\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}') THEN {dt} "
        f"END"
    )


def region(c: str) -> str:
    code = f"upper({strip(f'coalesce({c}, {chr(39)}{chr(39)})')})"
    whens = " ".join(f"WHEN {code} IN ({', '.join(repr(s) for s in states.split())}) THEN '{r}'"
                     for r, states in REGIONS.items())
    return f"CASE {whens} ELSE 'OUTROS' END"


def cnpj_digits(c: str) -> str:
    return f"left(regexp_replace(coalesce({c}, ''), '[^0-9]', '', 'g'), 14)"


def cnpj_valid(c: str) -> str:
    d = cnpj_digits(c)

    def dv(weights, n):
        total = " + ".join(f"TRY_CAST(substr({d}, {i + 1}, 1) AS INTEGER) * {w}" for i, w in enumerate(weights[:n]))
        return f"(CASE WHEN ({total}) % 11 < 2 THEN 0 ELSE 11 - ({total}) % 11 END)"

    d1 = dv([5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2], 12)
    d2 = dv([6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2], 13)
    return (f"(length({d}) = 14 AND {d} <> repeat(left({d}, 1), 14) AND "
            f"TRY_CAST(substr({d}, 13, 1) AS INTEGER) = {d1} AND TRY_CAST(substr({d}, 14, 1) AS INTEGER) = {d2})")


BUSINESS_FIELDS = ["business_id", "nome", "cnpj", "categoria", "setor", "cidade", "estado", "endereco",
                   "data_abertura", "num_funcionarios", "email", "telefone"]
SALES_FIELDS = ["transaction_id", "business_id", "data_venda", "valor", "quantidade", "forma_pagamento",
                "canal", "avaliacao"]

BRONZE_CTE = (
    "bronze_biz AS (SELECT " + ", ".join(f"{tokens(f)} AS {f}" for f in BUSINESS_FIELDS)
    + ", data_ingestao, ingest_order FROM biz_raw), "
    "bronze_txn AS (SELECT " + ", ".join(f"{tokens(f)} AS {f}" for f in SALES_FIELDS)
    + ", data_ingestao, ingest_order FROM txn_raw)"
)

CLEAN_CTE = BRONZE_CTE + (
    ", first_biz AS (SELECT * FROM bronze_biz WHERE business_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY ingest_order) = 1), "
    "clean_biz AS (SELECT business_id, " + title("nome") + " AS nome, "
    "CASE WHEN " + cnpj_valid("cnpj") + " THEN " + cnpj_digits("cnpj") + " END AS cnpj, "
    + norm("categoria") + " AS categoria, " + norm("setor") + " AS setor, " + norm("cidade") + " AS cidade, "
    "upper(" + norm("estado") + ") AS estado, " + norm("endereco") + " AS endereco, "
    + date("data_abertura") + " AS data_abertura, " + num("num_funcionarios") + " AS num_funcionarios, "
    "email, telefone, data_ingestao, ingest_order FROM first_biz), "
    "first_txn AS (SELECT * FROM bronze_txn WHERE transaction_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_order) = 1), "
    "parsed_txn AS (SELECT transaction_id, business_id, " + date("data_venda") + " AS data_venda, "
    + money("valor") + " AS valor, " + num("quantidade") + " AS quantidade, "
    "upper(" + norm("forma_pagamento") + ") AS forma_pagamento, upper(" + norm("canal") + ") AS canal, "
    + num("avaliacao") + " AS avaliacao, data_ingestao, ingest_order FROM first_txn), "
    "clean_txn AS (SELECT * REPLACE (CASE WHEN avaliacao BETWEEN 1 AND 5 THEN avaliacao END AS avaliacao) "
    "FROM parsed_txn WHERE data_venda IS NOT NULL AND valor > 0)"
)

STAR_CTE = CLEAN_CTE + (
    ", kept AS (SELECT * FROM clean_txn WHERE business_id IN (SELECT business_id FROM clean_biz)), "
    "dim_business AS (SELECT row_number() OVER (ORDER BY ingest_order) AS business_key, *, "
    + region("estado") + " AS regiao FROM clean_biz), "
    "fact AS (SELECT k.transaction_id, b.business_key, "
    "CAST(strftime(k.data_venda, '%Y%m%d') AS INTEGER) AS date_key, k.valor, k.quantidade, "
    "k.forma_pagamento, k.canal, k.avaliacao, k.ingest_order FROM kept k JOIN dim_business b USING (business_id))"
)
