"""Automatic table profiling: column kinds, summary, statistics, frequent
values, time series, correlations, histograms and findings.

Each family of statistics is one plan over all the columns of its kind, so
the number of jobs does not grow with the table's width (exact medians, one
small job chain per numeric column, are the exception). Only per-column
results, never rows, reach the driver.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.dates import iso_timestamp, parse_mixed_dates
from vitrine.functions.numeric import coerce_numeric, coerce_numeric_comma
from vitrine.operators.joins import lookup_join
from vitrine.operators.ranks import exact_medians

EMPTY, CONSTANT, DATE, NUMERIC, CATEGORICAL = "vazia", "constante", "data", "numerica", "categorica"
NULL_LABEL = "(vazio)"
SHARE = 0.8
MIN_DATE_VALUES = 3
MAX_POINTS = 90
STRONG = 0.7

_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_DATE_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def _is_numeric(dt) -> bool:
    return isinstance(dt, _NUMERIC_TYPES)


def _is_date(dt) -> bool:
    return isinstance(dt, _DATE_TYPES)


def column_kinds(df: DataFrame) -> DataFrame:
    """One row per column: coluna and tipo (vazia, constante, data, numerica, categorica).

    Measured on the whole column. Text columns are unpivoted into
    (column, value) rows and counted per distinct value first (map-side
    combined), so each distinct value is parsed once and weighted by its count.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    texts = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    others = [f for f in fields if not isinstance(f.dataType, T.StringType)]
    parts = []
    if texts:
        long = df.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("_i"), F.col(c).alias("v")) for i, c in enumerate(texts)
        ])))
        values = long.where(F.col("v").isNotNull()).groupBy("_i", "v").agg(F.count(F.lit(1)).alias("_c"))
        dated = parse_mixed_dates("v").isNotNull() | iso_timestamp("v").isNotNull()
        numeric = coerce_numeric("v").isNotNull() | coerce_numeric_comma("v").isNotNull()
        stats = values.groupBy("_i").agg(
            F.sum("_c").alias("n"),
            (F.count(F.lit(1)) == 1).alias("k"),
            F.coalesce(F.sum(F.when(dated, F.col("_c"))), F.lit(0)).alias("d"),
            F.coalesce(F.sum(F.when(numeric, F.col("_c"))), F.lit(0)).alias("m"),
        )
        names = F.element_at(F.array(*[F.lit(c) for c in texts]), F.col("_i") + 1)
        n, d, m = F.col("n"), F.col("d"), F.col("m")
        tipo = (
            F.when(n == 0, F.lit(EMPTY)).when(F.col("k"), F.lit(CONSTANT))
            .when((n >= MIN_DATE_VALUES) & (d > n * SHARE), F.lit(DATE))
            .when(m > n * SHARE, F.lit(NUMERIC)).otherwise(F.lit(CATEGORICAL))
        )
        present = stats.select(names.alias("coluna"), tipo.alias("tipo"))
        # A column whose values are all null leaves no row in the unpivot's groups only when
        # the table is empty; fill such columns in as empty.
        listed = spark.createDataFrame([(c,) for c in texts], "coluna string")
        parts.append(listed.join(present, "coluna", "left").select(
            "coluna", F.coalesce("tipo", F.lit(EMPTY)).alias("tipo")))
    if others:
        aggs = []
        for i, f in enumerate(others):
            aggs += [F.count(f.name).alias(f"n{i}"), (F.min(f.name) == F.max(f.name)).alias(f"k{i}")]
        kinds = []
        for i, f in enumerate(others):
            if _is_date(f.dataType):
                by_type = DATE
            elif _is_numeric(f.dataType) or isinstance(f.dataType, T.BooleanType):
                by_type = NUMERIC
            else:
                by_type = CATEGORICAL
            tipo = F.when(F.col(f"n{i}") == 0, F.lit(EMPTY)).when(F.col(f"k{i}"), F.lit(CONSTANT)).otherwise(
                F.lit(by_type))
            kinds.append(F.struct(F.lit(f.name).alias("coluna"), tipo.alias("tipo")))
        parts.append(df.agg(*aggs).select(F.inline(F.array(*kinds))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


_KINDS: dict = {}


def kinds_of(df: DataFrame) -> dict[str, str]:
    """Column kinds as a dict (one small row per column reaches the driver).

    Kinds are remembered per session for plans with the same meaning over the
    same files, so the profile sections of one table measure its columns once.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), tuple(sorted(df.inputFiles())))
    if key not in _KINDS:
        found = {r["coluna"]: r["tipo"] for r in column_kinds(df).collect()}
        _KINDS[key] = {c: found[c] for c in df.columns}
    return dict(_KINDS[key])


def numeric_reading(df: DataFrame, name: str) -> Column:
    """Numbers as they are; text read as a decimal with ',' taken as '.'."""
    dt = df.schema[name].dataType
    if _is_numeric(dt) or isinstance(dt, T.BooleanType):
        return F.col(name).cast("double")
    return coerce_numeric_comma(F.col(name).cast("string"))


def numeric_columns(df: DataFrame, kinds: dict[str, str]) -> list[str]:
    return [c for c in df.columns if kinds.get(c) == NUMERIC]


def summary(df: DataFrame) -> DataFrame:
    """Rows, columns, null cells and rows repeating an earlier row (nulls equal)."""
    nulls = sum((F.col(c).isNull().cast("long") for c in df.columns), F.lit(0))
    # Equal rows are dealt together before they are grouped, so a task holds a share sized by the session, not an input split.
    rows = df.select(F.struct(*[F.col(c) for c in df.columns]).alias("_row"), nulls.alias("_nulls"))
    groups = rows.repartition("_row").groupBy("_row").agg(F.count(F.lit(1)).alias("_n"), F.sum("_nulls").alias("_nulls"))
    row = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("linhas"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).alias("nulos_total"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return row.select(
        "linhas", F.lit(len(df.columns)).cast("long").alias("colunas"), F.col("nulos_total").cast("long"),
        (F.col("linhas") - F.col("_distinct")).alias("duplicados"),
    )


def numeric_stats(df: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Mean, exact median, sum, min, max, sample deviation and nulls per numeric column."""
    cols = numeric_columns(df, kinds)
    schema = ("coluna string, media double, mediana double, soma double, minimo double, maximo double, "
              "desvio double, nulos bigint")
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    read = df.select(*[numeric_reading(df, c).alias(f"v{i}") for i, c in enumerate(cols)])
    aggs = []
    for i in range(len(cols)):
        v = F.col(f"v{i}")
        aggs += [F.avg(v).alias(f"a{i}"), F.sum(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"),
                 F.max(v).alias(f"hi{i}"), F.stddev_samp(v).alias(f"sd{i}"), F.count_if(v.isNull()).alias(f"z{i}")]
    medians = exact_medians(_long_values(read, [f"v{i}" for i in range(len(cols))],
                                         {f"v{i}": F.col(f"v{i}") for i in range(len(cols))}))
    zero = F.lit(0.0)

    def filled(c):
        return F.coalesce(F.when(~F.isnan(c), c), zero)

    rows = [
        F.struct(
            F.lit(c).alias("coluna"), filled(F.col(f"a{i}")).alias("media"),
            F.lit(medians.get(f"v{i}") if medians.get(f"v{i}") is not None else 0.0).cast("double").alias("mediana"),
            filled(F.col(f"s{i}")).alias("soma"), filled(F.col(f"lo{i}")).alias("minimo"),
            filled(F.col(f"hi{i}")).alias("maximo"), filled(F.col(f"sd{i}")).alias("desvio"),
            F.col(f"z{i}").cast("long").alias("nulos"),
        )
        for i, c in enumerate(cols)
    ]
    return read.agg(*aggs).select(F.inline(F.array(*rows)))


def approx_medians(df: DataFrame, kinds: dict[str, str], accuracy: int = 10_000) -> DataFrame:
    """Approximate median per numeric column; rank error at most n / accuracy."""
    cols = numeric_columns(df, kinds)
    if not cols:
        return df.sparkSession.createDataFrame([], "coluna string, n bigint, mediana_aprox double")
    read = df.select(*[numeric_reading(df, c).alias(f"v{i}") for i, c in enumerate(cols)])
    aggs = []
    for i in range(len(cols)):
        aggs += [F.count(f"v{i}").alias(f"n{i}"), F.percentile_approx(f"v{i}", 0.5, accuracy).alias(f"m{i}")]
    rows = [F.struct(F.lit(c).alias("coluna"), F.col(f"n{i}").cast("long").alias("n"),
                     F.coalesce(F.col(f"m{i}"), F.lit(0.0)).alias("mediana_aprox")) for i, c in enumerate(cols)]
    return read.agg(*aggs).select(F.inline(F.array(*rows)))


def _long_values(df: DataFrame, cols: list[str], value: dict) -> DataFrame:
    """Unpivot the given columns into (coluna, value) rows."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("coluna"), value[c].alias("v")) for c in cols
    ])))


def top_values(df: DataFrame, kinds: dict[str, str], k: int = 8) -> DataFrame:
    """The ``k`` most frequent values of each categorical column, ties by value."""
    cols = [c for c in df.columns if kinds.get(c) == CATEGORICAL]
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "coluna string, posicao int, valor string, contagem bigint, pct double")
    total = df.count()
    labelled = {c: F.coalesce(F.col(c).cast("string"), F.lit(NULL_LABEL)) for c in cols}
    counts = _long_values(df, cols, labelled).groupBy("coluna", F.col("v").alias("valor")).agg(
        F.count(F.lit(1)).alias("contagem"))
    w = Window.partitionBy("coluna").orderBy(F.col("contagem").desc(), F.col("valor").asc())
    ranked = counts.withColumn("posicao", F.row_number().over(w)).where(F.col("posicao") <= k)
    return ranked.select(
        "coluna", F.col("posicao").cast("int"), "valor", "contagem",
        (F.col("contagem") * 100.0 / F.lit(max(total, 1))).alias("pct"),
    )


def time_series(df: DataFrame, kinds: dict[str, str], max_points: int = MAX_POINTS) -> DataFrame:
    """Row counts per timestamp of each date column, per month when it has over ``max_points`` points."""
    cols = [c for c in df.columns if kinds.get(c) == DATE]
    if not cols:
        return df.sparkSession.createDataFrame([], "coluna string, ponto string, contagem bigint")
    parsed = {}
    for c in cols:
        dt = df.schema[c].dataType
        parsed[c] = F.col(c).cast("timestamp_ntz") if _is_date(dt) else parse_mixed_dates(F.col(c))
    points = (_long_values(df, cols, parsed).where(F.col("v").isNotNull())
              .groupBy("coluna", "v").agg(F.count(F.lit(1)).alias("_n")))
    per_col = points.groupBy("coluna").agg(F.count(F.lit(1)).alias("_points"))
    grained = lookup_join(points, per_col, "coluna", dim_rows=len(cols)).select(
        "coluna",
        F.when(F.col("_points") > max_points, F.date_format("v", "yyyy-MM"))
        .otherwise(F.date_format("v", "yyyy-MM-dd HH:mm:ss")).alias("ponto"),
        "_n",
    )
    return grained.groupBy("coluna", "ponto").agg(F.sum("_n").alias("contagem"))


def correlations(df: DataFrame, kinds: dict[str, str], strong: float = STRONG) -> DataFrame:
    """Pearson r for each pair of numeric columns over rows where both are present."""
    cols = numeric_columns(df, kinds)
    pairs = list(combinations(range(len(cols)), 2))
    if not pairs:
        return df.sparkSession.createDataFrame([], "coluna_a string, coluna_b string, r double, forte boolean")
    read = df.select(*[numeric_reading(df, c).alias(f"v{i}") for i, c in enumerate(cols)])
    aggs = []
    for j, (a, b) in enumerate(pairs):
        y, x = F.col(f"v{b}"), F.col(f"v{a}")
        aggs += [F.regr_sxy(y, x).alias(f"xy{j}"), F.regr_sxx(y, x).alias(f"xx{j}"),
                 F.regr_syy(y, x).alias(f"yy{j}")]
    rows = []
    for j, (a, b) in enumerate(pairs):
        denom = F.sqrt(F.col(f"xx{j}") * F.col(f"yy{j}"))
        r = F.when(denom > 0, F.col(f"xy{j}") / denom)
        rows.append(F.struct(F.lit(cols[a]).alias("coluna_a"), F.lit(cols[b]).alias("coluna_b"), r.alias("r")))
    out = read.agg(*aggs).select(F.inline(F.array(*rows))).where(F.col("r").isNotNull())
    return out.withColumn("r", F.least(F.greatest(F.col("r"), F.lit(-1.0)), F.lit(1.0))).withColumn(
        "forte", F.abs(F.col("r")) >= strong)


def histogram(df: DataFrame, kinds: dict[str, str], bins: int = 20) -> DataFrame:
    """Equal-width bin counts per numeric column; the maximum joins the last bin."""
    cols = numeric_columns(df, kinds)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "coluna string, bin int, inicio double, fim double, contagem bigint")
    values = _long_values(df, cols, {c: numeric_reading(df, c) for c in cols})
    return grouped_histogram(values, bins, groups=len(cols))


def grouped_histogram(values: DataFrame, bins: int = 20, groups: int | None = None) -> DataFrame:
    """Equal-width bin counts of ``v`` per ``coluna`` of a long (coluna, v) table, empty bins included.

    Bin i covers [lo + (i - 1) w, lo + i w) with w = (hi - lo) / bins; the
    maximum joins the last bin and a constant group puts every value in bin 1.
    The per-group ranges are one small row per group.
    """
    values = values.where(F.col("v").isNotNull())
    ranges = values.groupBy("coluna").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = lookup_join(values, ranges, "coluna", dim_rows=groups).select(
        "coluna",
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1, F.lit(bins)))
        .alias("bin"),
    )
    counts = binned.groupBy("coluna", "bin").agg(F.count(F.lit(1)).alias("contagem"))
    grid = ranges.select("coluna", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    full = grid.join(counts, ["coluna", "bin"], "left")
    return full.select(
        "coluna", F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("inicio"),
        (F.col("lo") + F.col("bin") * width).alias("fim"),
        F.coalesce(F.col("contagem"), F.lit(0)).cast("long").alias("contagem"),
    )


def insights(summary_df: DataFrame, top: DataFrame, corr: DataFrame) -> DataFrame:
    """Findings: repeated rows, empty cells, each categorical mode, strong correlations, else 'limpa'."""
    def finding(tipo: str, count: str, metric: Column, message: str) -> Column:
        return F.when(F.col(count) > 0, F.struct(
            F.lit(tipo).alias("tipo"), F.lit("").alias("colunas"), F.lit(None).cast("string").alias("valor"),
            metric.cast("double").alias("metrica"), F.format_string(message, F.col(count)).alias("mensagem")))

    # Both come from one reading of the summary, or the rows would be shuffled and compared once for each.
    rows = summary_df.select(F.inline(F.array_compact(F.array(
        finding("duplicadas", "duplicados", F.col("duplicados") / F.greatest(F.col("linhas"), F.lit(1)), "%d linhas repetidas"),
        finding("vazias", "nulos_total", F.col("nulos_total") * 100.0 / (F.col("linhas") * F.col("colunas")),
                "%d células vazias")))))
    mode = top.where(F.col("posicao") == 1).select(
        F.lit("moda").alias("tipo"), F.col("coluna").alias("colunas"), F.col("valor"),
        F.col("pct").alias("metrica"),
        F.format_string("valor mais comum em %s: %s", F.col("coluna"), F.col("valor")).alias("mensagem"),
    )
    strong = corr.where(F.col("forte")).select(
        F.lit("correlacao").alias("tipo"), F.concat_ws(",", "coluna_a", "coluna_b").alias("colunas"),
        F.lit(None).cast("string").alias("valor"), F.col("r").alias("metrica"),
        F.format_string("correlação forte entre %s e %s", F.col("coluna_a"), F.col("coluna_b")).alias("mensagem"),
    )
    found = rows.unionByName(mode).unionByName(strong)
    clean = found.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0).select(
        F.lit("limpa").alias("tipo"), F.lit("").alias("colunas"), F.lit(None).cast("string").alias("valor"),
        F.lit(None).cast("double").alias("metrica"), F.lit("nenhum problema encontrado").alias("mensagem"),
    )
    return found.unionByName(clean)


def profile(df: DataFrame) -> dict:
    """Every profile section of a table as DataFrames (kinds collected once)."""
    kinds = kinds_of(df)
    s = summary(df)
    top = top_values(df, kinds)
    corr = correlations(df, kinds)
    spark = df.sparkSession
    return {
        "tipos": spark.createDataFrame(list(kinds.items()), "coluna string, tipo string"),
        "resumo": s,
        "numericas": numeric_stats(df, kinds),
        "categorias": top,
        "series": time_series(df, kinds),
        "correlacoes": corr,
        "insights": insights(s, top, corr),
    }


def profile_long(sections: dict) -> DataFrame:
    """All sections as one long table of (secao, coluna, item, valor) text rows."""
    out = None
    for name, df in sections.items():
        key = "coluna" if "coluna" in df.columns else ("coluna_a" if "coluna_a" in df.columns else None)
        others = [c for c in df.columns if c != key]
        items = F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("string").alias("valor")) for c in others])
        part = df.select(
            F.lit(name).alias("secao"),
            (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("coluna"),
            F.monotonically_increasing_id().alias("linha"),
            F.explode(items).alias("_kv"),
        ).select("secao", "coluna", "linha", "_kv.item", "_kv.valor")
        out = part if out is None else out.unionByName(part)
    return out
