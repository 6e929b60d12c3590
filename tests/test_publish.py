from pyspark.sql import functions as F

from vitrine.plans.gold import star_for
from vitrine.plans.publish import AuditedStar
from vitrine.plans.stewardship_jobs import sales_as_registered


def test_readers_see_only_audited_versions(spark, small_dir, tmp_dir):
    star = star_for(spark, small_dir)
    store = AuditedStar(spark, tmp_dir)
    store.register("seen_")
    seen = lambda: spark.sql("SELECT (SELECT count(*) FROM seen_fact_sales), (SELECT count(*) FROM seen_dim_time)").first()
    assert tuple(seen()) == (0, 0)

    first = {**star.tables, "fact_sales": star["fact_sales"].where("sale_key <= 100")}
    assert store.offer(1, first).publicada
    days = star["dim_time"].count()
    assert tuple(seen()) == (100, days)

    # A sale twice, and one of an unknown business, both made up for the test.
    fact = star["fact_sales"]
    broken = fact.unionByName(fact.where("sale_key = 1")).unionByName(
        fact.where("sale_key = 2").withColumns({"sale_key": F.lit(-1), "transaction_id": F.lit("x"), "business_key": F.lit(-5)}))
    refused = store.offer(2, {**star.tables, "fact_sales": broken})
    assert not refused.publicada and refused.violacoes == 3
    assert {r.restricao for r in refused.restricoes if r.violacoes} == {"pk", "unique", "fk_business_key"}
    assert not store.offer(3, {**star.tables, "fact_sales": fact.limit(0)}).publicada
    assert tuple(seen()) == (100, days)

    assert store.offer(4, star.tables).publicada and store.offer(4, first).registros == fact.count()
    assert tuple(seen()) == (fact.count(), days)
    AuditedStar(spark, tmp_dir).register("again_")
    assert spark.table("again_fact_sales").count() == fact.count()


def test_registered_place_keeps_sales_and_revenue(spark, small_dir):
    got = sales_as_registered(spark, small_dir)
    fact = star_for(spark, small_dir)["fact_sales"]
    total = lambda df: df.agg(F.count(F.lit(1)), F.round(F.sum("valor"), 2)).first()
    assert total(got) == total(fact) and got.where("versao is null or nome is null").count() == 0
