import math
from collections import defaultdict

import pytest

from vitrine.operators import analyses, marts, star
from vitrine.plans.gold import build_star
from vitrine.plans.cleaning_jobs import CLEAN_BUSINESSES_SQL, CLEAN_TRANSACTIONS_SQL
from vitrine.sources.landing import read_bronze_businesses, read_bronze_sales

from reference_compare import duck


def _reference(con, sql, key):
    found = con.sql(sql)
    return {r[key]: r for r in (dict(zip(found.columns, values, strict=True)) for values in found.fetchall())}


@pytest.fixture(scope="module")
def built(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("star"))
    s = build_star(spark, read_bronze_businesses(spark, small_dir), read_bronze_sales(spark, small_dir), root,
                   "20250101_000000")
    con = duck(small_dir)
    biz = _reference(con, CLEAN_BUSINESSES_SQL, "business_id")
    sales = _reference(con, CLEAN_TRANSACTIONS_SQL, "transaction_id")
    kept = {t: s_ for t, s_ in sales.items() if s_["business_id"] in biz}
    return s, biz, sales, kept


def test_cleaning_matches_reference_sql(built):
    s, biz, sales, kept = built
    got_biz = {r["business_id"]: r for r in s["clean_businesses"].collect()}
    assert set(got_biz) == set(biz)
    for bid, exp in biz.items():
        g = got_biz[bid]
        assert (g["nome"], g["cnpj"], g["estado"], g["data_abertura"]) == (
            exp["nome"], exp["cnpj"], exp["estado"], exp["data_abertura"])
    got = {r["transaction_id"]: r for r in s["clean_transactions"].collect()}
    assert set(got) == set(kept)
    for tid, exp in kept.items():
        assert got[tid]["valor"] == exp["valor"] and got[tid]["data_venda"] == exp["data_venda"]
        assert got[tid]["avaliacao"] == exp["avaliacao"] and got[tid]["canal"] == exp["canal"]


def test_keys_follow_load_order_and_laws_hold(built):
    s, biz, _, kept = built
    dim = {r["business_id"]: r for r in s["dim_business"].collect()}
    order = sorted(biz.values(), key=lambda r: r["ingest_order"])
    assert [dim[r["business_id"]]["business_key"] for r in order] == list(range(1, len(order) + 1))
    fact = s["fact_sales"].collect()
    assert sorted(r["sale_key"] for r in fact) == list(range(1, len(kept) + 1))
    by_order = sorted(kept.values(), key=lambda r: r["ingest_order"])
    key_of = {r["transaction_id"]: r["sale_key"] for r in fact}
    assert [key_of[r["transaction_id"]] for r in by_order] == list(range(1, len(by_order) + 1))
    dates = {r["date_key"] for r in s["dim_time"].collect()}
    assert {r["date_key"] for r in fact} == dates
    assert all(r["business_key"] == dim[kept[r["transaction_id"]]["business_id"]]["business_key"] for r in fact)
    cats = s["dim_category"].collect()
    assert [r["categoria"] for r in sorted(cats, key=lambda r: r["category_key"])] == sorted({b["categoria"] for b in biz.values()})


def test_calendar_names(built):
    s = built[0]
    for r in s["dim_time"].collect():
        d = r["data"]
        assert r["date_key"] == int(d.replace("-", ""))
        assert (r["dia_semana"] >= 5) == r["fim_semana"]
    names = {r["dia_semana"]: r["nome_dia_semana"] for r in s["dim_time"].collect()}
    assert names.get(0, "Segunda") == "Segunda" and names.get(5, "Sábado") == "Sábado"


def test_marts_reconcile_with_the_kept_sales(built):
    s, biz, _, kept = built
    fact, cal, dim, cat = s["fact_sales"], s["dim_time"], s["dim_business"], s["dim_category"]
    k = marts.mart_kpis(fact).first()
    total = sum(r["valor"] for r in kept.values())
    assert k["total_vendas"] == len(kept)
    assert math.isclose(k["receita_total"], round(total, 2), abs_tol=0.011)
    assert k["negocios_ativos"] == len({r["business_id"] for r in kept.values()})
    monthly = marts.mart_monthly_revenue(fact, cal).collect()
    exp = defaultdict(float)
    for r in kept.values():
        exp[(r["data_venda"].year, r["data_venda"].month)] += r["valor"]
    assert {(r["ano"], r["mes"]) for r in monthly} == set(exp)
    for r in monthly:
        assert math.isclose(r["receita"], exp[(r["ano"], r["mes"])], abs_tol=0.011)
    assert [(r["ano"], r["mes"]) for r in monthly] == sorted(exp)
    assert sum(r["qtd_vendas"] for r in marts.mart_category_sales(fact, dim, cat).collect()) == len(kept)
    assert sum(r["qtd_vendas"] for r in marts.mart_city_sales(fact, dim).collect()) == len(kept)
    ch = {r["canal"]: r["qtd_vendas"] for r in marts.mart_channel_mix(fact).collect()}
    exp_ch = defaultdict(int)
    for r in kept.values():
        exp_ch[r["canal"]] += 1
    assert ch == dict(exp_ch)
    ratings = {r["avaliacao"]: r["qtd_vendas"] for r in marts.mart_rating_distribution(fact).collect()}
    exp_r = defaultdict(int)
    for r in kept.values():
        if r["avaliacao"] is not None:
            exp_r[float(math.floor(r["avaliacao"] + 0.5))] += 1
    assert ratings == dict(exp_r)


def test_analyses_over_metrics(built):
    s = built[0]
    metrics = s["business_metrics"]
    p = analyses.pareto_80_20(metrics).orderBy("posicao").collect()
    assert [r["posicao"] for r in p] == list(range(1, len(p) + 1))
    flagged = [r for r in p if r["pareto"]]
    assert flagged and flagged[-1]["share_acumulada"] >= 0.8
    if len(flagged) > 1:
        assert flagged[-2]["share_acumulada"] < 0.8
    assert all(not r["pareto"] for r in p[len(flagged):])
    wide = star.sales_wide(s["fact_sales"], s["dim_business"], s["dim_category"], s["dim_time"])
    heat = analyses.category_month_heatmap(wide).collect()
    cats = {r["categoria"] for r in wide.select("categoria").distinct().collect()}
    assert len(heat) == 12 * len(cats)
    mom = analyses.mom_trend(wide).collect()
    by = {(r["ano"], r["mes"]): r for r in mom}
    for r in mom:
        prev = (r["ano"] - 1, 12) if r["mes"] == 1 else (r["ano"], r["mes"] - 1)
        assert r["receita_anterior"] == (by[prev]["receita"] if prev in by else None)


def test_churn_and_ticket_distribution(built):
    from datetime import datetime as dt
    s, _, _, kept = built
    metrics = s["business_metrics"]
    rows = metrics.collect()
    latest = max(r["ultima_venda"] for r in rows)
    def to_day(k):
        return dt.strptime(str(k), "%Y%m%d")

    expected = {r["business_key"] for r in rows if (to_day(latest) - to_day(r["ultima_venda"])).days > 90}
    assert {r["business_key"] for r in analyses.business_churn(metrics).collect()} == expected
    wide = star.sales_wide(s["fact_sales"], s["dim_business"], s["dim_category"], s["dim_time"])
    hist = analyses.ticket_distribution(wide).collect()
    assert sum(r["contagem"] for r in hist) == len(kept)
    cats = {r["categoria"] for r in hist}
    assert len(hist) == 20 * len(cats)
