from datetime import datetime

from vitrine.operators import profiling as p


def test_kinds(spark):
    rows = [(str(i), f"{i},5", "txt" if i % 2 else "other", "2024-01-0%d" % (i % 9 + 1), None, "k", float(i))
            for i in range(10)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g double")
    assert p.kinds_of(df) == {"a": "numerica", "b": "numerica", "c": "categorica", "d": "data", "e": "vazia",
                              "f": "constante", "g": "numerica"}


def test_eighty_percent_is_not_enough(spark):
    rows = [(str(i),) for i in range(8)] + [("x",), ("y",)]
    assert p.kinds_of(spark.createDataFrame(rows, "a string")) == {"a": "categorica"}


def test_summary_and_stats(spark):
    df = spark.createDataFrame([(10.0, "a"), (20.0, "a"), (30.0, None), (40.0, "b"), (10.0, "a")], "v double, s string")
    s = p.summary(df).first()
    assert (s["linhas"], s["colunas"], s["nulos_total"], s["duplicados"]) == (5, 2, 1, 1)
    df2 = spark.createDataFrame([(10.0,), (20.0,), (30.0,), (40.0,)], "v double")
    st = p.numeric_stats(df2, {"v": "numerica"}).first()
    assert (st["media"], st["mediana"], st["minimo"], st["maximo"], st["soma"]) == (25.0, 25.0, 10.0, 40.0, 100.0)
    one = p.numeric_stats(spark.createDataFrame([(5.0,)], "v double"), {"v": "numerica"}).first()
    assert one["desvio"] == 0.0


def test_top_values_mode_and_correlation_insights(spark):
    rows = [("a" if i < 9 else "b", float(i), float(2 * i)) for i in range(10)]
    df = spark.createDataFrame(rows, "s string, x double, y double")
    kinds = p.kinds_of(df)
    top = p.top_values(df, kinds).orderBy("posicao").collect()
    assert (top[0]["valor"], top[0]["contagem"], top[0]["pct"]) == ("a", 9, 90.0)
    corr = p.correlations(df, kinds).collect()
    assert len(corr) == 1 and abs(corr[0]["r"] - 1.0) < 1e-12 and corr[0]["forte"]
    found = {(r["tipo"], r["colunas"]) for r in p.insights(p.summary(df), p.top_values(df, kinds),
                                                           p.correlations(df, kinds)).collect()}
    assert found == {("moda", "s"), ("correlacao", "x,y")}


def test_findings_read_the_summary_once(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2)], "s string, n int")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    none = p.top_values(df, {}), p.correlations(df, {})
    found = p.insights(p.summary(df).mapInArrow(counted, p.summary(df).schema), *none).where("tipo <> 'limpa'").collect()
    assert {(r["tipo"], r["metrica"], r["mensagem"]) for r in found} == {
        ("duplicadas", 1 / 3, "1 linhas repetidas"), ("vazias", 100 / 6, "1 células vazias")}
    assert read.value == 1


def test_constant_side_correlation_is_skipped(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    assert p.correlations(df, {"x": "numerica", "y": "numerica"}).count() == 0


def test_histogram_maximum_joins_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10]], "v double")
    h = {r["bin"]: r["contagem"] for r in p.histogram(df, {"v": "numerica"}, bins=5).collect()}
    assert h == {1: 2, 2: 2, 3: 0, 4: 0, 5: 1}
    flat = p.histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), {"v": "numerica"}, bins=3).collect()
    assert {r["bin"]: r["contagem"] for r in flat} == {1: 2, 2: 0, 3: 0}


def test_time_series_rolls_up_past_ninety_points(spark):
    days = [(datetime(2024, 1, 1 + i % 28, 0, 0),) for i in range(28)]
    few = p.time_series(spark.createDataFrame(days, "t timestamp_ntz"), {"t": "data"}).collect()
    assert len(few) == 28 and few[0]["ponto"].endswith("00:00:00")
    many = [(datetime(2024, 1 + i // 28, 1 + i % 28),) for i in range(28 * 4)]
    rolled = p.time_series(spark.createDataFrame(many, "t timestamp_ntz"), {"t": "data"}).collect()
    assert sorted(r["ponto"] for r in rolled) == ["2024-01", "2024-02", "2024-03", "2024-04"]


def test_profile_sections_match_plain_python(spark, small_dir):
    import statistics

    from vitrine.sources.landing import read_bronze_sales

    def pnum(text):
        """A number in plain notation; words that Python reads as numbers don't count."""
        try:
            return float(text) if not set(text.strip()) - set("0123456789+-.eE") else None
        except ValueError:
            return None

    df = read_bronze_sales(spark, small_dir)
    kinds = p.kinds_of(df)
    rows = [r.asDict() for r in df.collect()]
    stats = {r["coluna"]: r for r in p.numeric_stats(df, kinds).collect()}
    for c in p.numeric_columns(df, kinds):
        vals = [float(r[c]) if not isinstance(r[c], str) else pnum(r[c].replace(",", "."))
                for r in rows if r[c] is not None]
        present = [v for v in vals if v is not None]
        s = stats[c]
        assert s["mediana"] == statistics.median(present)
        assert abs(s["soma"] - sum(present)) < 1e-6 * max(1.0, abs(sum(present)))
        assert s["nulos"] == len(rows) - len(present)
    top = p.top_values(df, kinds).collect()
    for c in {r["coluna"] for r in top}:
        counts = {}
        for r in rows:
            v = r[c] if r[c] is not None else "(vazio)"
            counts[v] = counts.get(v, 0) + 1
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:8]
        got = sorted((r["posicao"], r["valor"], r["contagem"]) for r in top if r["coluna"] == c)
        assert [(v, n) for _, v, n in got] == best
    hist = p.histogram(df, kinds).collect()
    for c in p.numeric_columns(df, kinds):
        readable = [r for r in rows if r[c] is not None
                    and (not isinstance(r[c], str) or pnum(r[c].replace(",", ".")) is not None)]
        assert sum(r["contagem"] for r in hist if r["coluna"] == c) == len(readable)


def test_summary_groups_dealt_rows(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None), (None, None)], "x string, y string").repartition(3)
    assert tuple(p.summary(df).first()) == (4, 2, 5, 1)
    assert tuple(p.summary(df.limit(0)).first()) == (0, 2, 0, 0)
    # Whole rows are not grouped within input splits first.
    plan = p.summary(df)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan and "partial_count(1)" not in plan[plan.index("REPARTITION_BY_COL"):]
