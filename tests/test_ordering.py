from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators.ordering import ordered_numbering, rank_within, store_sorted, surrogate_keys
from vitrine.operators.ranks import exact_median


def test_surrogate_keys_gap_free_across_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 100_003).alias("o")).repartition(5)
    keyed = surrogate_keys(df, "o", "k", start=11, partitions=17)
    got = sorted((r["o"], r["k"]) for r in keyed.collect())
    assert [k for _, k in got] == list(range(11, 11 + 5000))


def test_descending_order_with_tie_breaker_and_running_sum(spark):
    rows = [(i % 13 * 1.5, i) for i in range(400)]
    df = spark.createDataFrame(rows, "v double, id long")
    out = ordered_numbering(df, [("v", False), ("id", True)], position="p", value="v", running="c",
                            partitions=8).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    got = sorted(out, key=lambda r: r["p"])
    assert [(r["v"], r["id"]) for r in got] == expected
    run = 0.0
    for r, (v, _) in zip(got, expected):
        run += v
        assert abs(r["c"] - run) < 1e-9


def test_string_order_lead_column(spark):
    words = [f"w{i:04d}" for i in range(300)][::-1]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    out = surrogate_keys(df, "w", "k", partitions=7).orderBy("k").collect()
    assert [r["w"] for r in out] == sorted(words)


def test_exact_median_matches_brute_force(spark):
    vals = [5.0, 1.0, 9.0, 3.0, 3.0, 8.0, None, 2.5]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    assert exact_median(df, "v") == 3.0
    df2 = spark.createDataFrame([(v,) for v in [10.0, 20.0, 30.0, 40.0]], "v double")
    assert exact_median(df2, "v") == 25.0
    assert exact_median(spark.createDataFrame([(None,)], "v double"), "v") is None


def test_window_free_numbering_equals_row_number(spark):
    df = spark.range(0, 1000).select((F.col("id") * 37 % 1000).alias("o"))
    a = {r["o"]: r["k"] for r in surrogate_keys(df, "o", "k", partitions=16).collect()}
    b = {r["o"]: r["k"] for r in df.select("o", F.row_number().over(Window.orderBy("o")).alias("k")).collect()}
    assert a == b


def test_more_partitions_than_rows_and_an_empty_table(spark):
    few = spark.createDataFrame([(3,), (1,), (None,)], "o long")
    assert {r["o"]: r["k"] for r in surrogate_keys(few, "o", "k", partitions=40).collect()} == {None: 1, 1: 2, 3: 3}
    assert surrogate_keys(few.limit(0), "o", "k").collect() == []


def test_rank_within_groups_that_span_partitions(spark):
    # One group holds most rows; nulls are a group of their own.
    rows = [("hot" if i % 5 else None if i % 10 else "b", i) for i in range(600)]
    stored = store_sorted(spark.createDataFrame(rows, "g string, o long"), [("g", True), ("o", True)], partitions=9)
    got = {(r["g"], r["o"]): r["at"] for r in rank_within(stored, "g", "at").collect()}
    for group in ("hot", "b", None):
        assert [got[group, o] for g, o in rows if g == group] == list(range(sum(g == group for g, _ in rows)))
