import numpy as np
from pyspark.sql import functions as F

from vitrine.llm import quality


def _limits(spark, sizes):
    """Thresholds of groups of the given sizes; group g has values around g + 1."""
    pick = np.random.default_rng(4)
    rows = [("en", f"g{g}", *(float(x) for x in pick.gamma(4, (g + 1) / 4, 4))) for g, n in enumerate(sizes) for _ in range(n)]
    df = spark.createDataFrame(rows, "outer string, inner string, " + ", ".join(f"{m} double" for m in quality.MEASURES))
    return rows, {r.of_inner: r for r in quality.group_thresholds(df).collect()}


def test_thresholds_follow_plain_quartiles(spark):
    rows, got = _limits(spark, [3000, 40])
    quartiles = lambda some: np.quantile([r[2:] for r in some], [0.25, 0.75], axis=0, method="inverted_cdf")
    everything = quartiles(rows)
    for group in ("g0", "g1"):
        own = [r for r in rows if r[1] == group]
        low, high = (len(own) * quartiles(own) + quality.WIDER_WEIGHT * everything) / (len(own) + quality.WIDER_WEIGHT)
        for k, (name, (both, floor)) in enumerate(quality.MEASURES.items()):
            spread = quality.REACH * max(high[k] - low[k], floor)
            assert abs(got[group][f"{name}_max"] - high[k] - spread) < 0.05 * (high[k] + spread)
            assert got[group][f"{name}_min"] == float("-inf") if not both else abs(
                got[group][f"{name}_min"] - low[k] + spread) < 0.05 * (low[k] + spread)


def test_one_more_document_hardly_moves_thresholds(spark):
    _, before = _limits(spark, [199, 300])
    _, after = _limits(spark, [200, 300])
    _, again = _limits(spark, [200, 300])
    assert after == again
    for name in quality.MEASURES:
        assert abs(before["g0"][f"{name}_max"] - after["g0"][f"{name}_max"]) < 0.1 * after["g0"][f"{name}_max"]


def test_rows_without_language_or_source_are_groups(make_docs, words):
    docs = make_docs([(k, words(80)) for k in range(30)]).withColumns(
        {"source": F.lit(None).cast("string"), "lang": F.when(F.col("doc_id") % 2 == 0, "en")})
    assert quality.judge(docs).where("kept").count() == 30
