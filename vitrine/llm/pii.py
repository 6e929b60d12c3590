"""Personal data in text: format rules, and boosted trees over loose candidates.

Spans that pass a strict format (email, IP address, payment card, phone) are
always reported. Loose patterns propose further, overlapping spans. Boosted
trees learn from the format and the surroundings of all candidates which of
them look like the strict ones, and per kind a threshold is calibrated so that
the accepted candidates reach a set precision. The features take few values, so
trees are fitted and applied on one weighted row per combination of them,
counted over all texts. Only Spark expressions and Spark's own trees are used.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.staging import staged

KINDS = ["email", "ip", "card", "phone"]

# Possessive repeats keep the search linear on long runs of letters or digits. Numbers start
# with a digit that doesn't follow another, which is tested only where there is a digit.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?<![0-9]{2})(?:[ -]?[0-9]){11,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

#: Digits in groups, and addresses with a spelled-out or spaced at sign.
LOOSE_NUMBER = r"[0-9](?<![0-9]{2})(?:[ ().\-/]{0,2}+[0-9]){8,}+"
LOOSE_EMAIL = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?"
               r"[A-Za-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)++")
HINT = r"(?i)(?:mail|contact|phone|tel|fone|call|mobile|card|visa|pay|iban|ip|host|server)\W{0,3}$"

FEATURES = ["kind", "digits", "separators", "before", "after", "hint"]
#: Share of accepted candidates that must follow the strict format of their kind.
PRECISION = 0.9


#: Pattern and what a text must contain for it to match.
PATTERNS = {"email": (EMAIL, ["@"]), "ip": (IP, ["."]), "card": (CARD, [""]), "phone": (PHONE, ["+"]),
            "number": (LOOSE_NUMBER, [""]), "address": (LOOSE_EMAIL, ["@", "(at)", "[at]"])}


def _found(text: Column) -> dict[str, Column]:
    """All strings that each pattern finds."""
    none = F.array().cast("array<string>")
    return {f"_{name}": F.when(reduce(or_, [F.contains(text, F.lit(x)) for x in needed]),
                               F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none)
            for name, (pattern, needed) in PATTERNS.items()}


def _matches(text: Column, name: str) -> Column:
    """(start, end, found) of a pattern's matches, in code points, end exclusive."""
    found = F.col(f"_{name}")
    gaps = F.transform(F.split(text, PATTERNS[name][0], -1), F.length)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("out"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["found"])
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), pair["found"].alias("found")))).alias("out"))

    pairs = F.arrays_zip(found.alias("found"), F.slice(gaps, F.lit(1), F.size(found)).alias("gap"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, add, lambda state: state["out"])).otherwise(start["out"])


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _strict(text: Column) -> dict[str, Column]:
    """Valid spans of each kind."""
    card_ok = lambda m: F.length(_digits(m["found"])).between(12, 19) & F.call_function("luhn_check", _digits(m["found"]))
    return {
        "email": _matches(text, "email"),
        "ip": F.filter(_matches(text, "ip"), lambda m: m["found"].rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")),
        "card": F.filter(_matches(text, "card"), card_ok),
        "phone": F.filter(_matches(text, "phone"),
                          lambda m: F.length(_digits(m["found"])).between(9, 15)),
    }


def _character_class(c: Column) -> Column:
    return (F.when(c == "", 0).when(c.rlike(r"\s"), 1).when(c.rlike(r"\p{L}"), 2).when(c == "+", 3)
            .when(c.rlike(r"[.,;:!?)\"'(]"), 4).otherwise(5))


def _candidates(text: Column) -> Column:
    """Loose spans with their features."""
    def described(kind: Column, m: Column) -> Column:
        n = F.length(_digits(m["found"]))
        before = F.when(m["start"] > 0, F.substr(text, m["start"], F.lit(1))).otherwise("")
        after = F.substr(text, m["end"] + 1, F.lit(1))
        lead = F.substr(text, F.greatest(m["start"] - 19, F.lit(1)), F.least(m["start"], F.lit(20)))
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), F.array(
            kind, F.least(n, F.lit(20)), F.least(F.length(F.regexp_replace(m["found"], "[A-Za-z0-9]", "")), F.lit(6)),
            _character_class(before), _character_class(after), F.rlike(lead, F.lit(HINT)).cast("int")).alias("features"))

    number = F.transform(_matches(text, "number"), lambda m: described(
        F.when(m["found"].rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), 1).when(F.length(_digits(m["found"])) >= 12, 2).otherwise(3), m))
    email = F.transform(_matches(text, "address"), lambda m: described(F.lit(0), m))
    return F.concat(number, email)


def _scores(candidates: DataFrame) -> DataFrame:
    """(features): combinations whose candidates are accepted, with their probability."""
    combined = staged(candidates.groupBy("features").agg(
        F.sum("valid").cast("double").alias("valid"), F.count(F.lit(1)).cast("double").alias("n")).coalesce(1), "features")
    if combined.isEmpty():
        return combined.select("features", F.lit(0.0).alias("p"))
    columns = [F.get("features", F.lit(k)).cast("double").alias(name) for k, name in enumerate(FEATURES)]
    rows = VectorAssembler(inputCols=FEATURES, outputCol="x").transform(combined.select("*", *columns))
    weighted = rows.withColumn("label", F.explode(F.array(F.lit(0.0), F.lit(1.0)))).withColumn(
        "weight", F.when(F.col("label") == 1, F.col("valid")).otherwise(F.col("n") - F.col("valid"))).where("weight > 0")
    trees = GBTClassifier(featuresCol="x", labelCol="label", weightCol="weight", maxIter=8, maxDepth=4, stepSize=0.3,
                          seed=1).fit(weighted)
    scored = trees.transform(rows).withColumn("p", F.element_at(vector_to_array("probability"), 2))
    # At most one row per combination of feature values, whatever the number of texts.
    better = Window.partitionBy("kind").orderBy(F.desc("p")).rangeBetween(Window.unboundedPreceding, 0)
    precision = F.sum("valid").over(better) / F.sum("n").over(better)
    threshold = F.min(F.when(F.col("precision") >= PRECISION, F.col("p"))).over(Window.partitionBy("kind"))
    return (scored.withColumn("precision", precision).withColumn("threshold", threshold)
            .where(F.col("p") >= F.col("threshold")).select("features", "p"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every whole text: one row per input row with the id, ``base`` and ``spans``.

    Both are arrays of (start, kind, end), sorted, in code points with the end
    exclusive; ``kind`` is an index into KINDS. ``base`` has the spans in strict
    format, ``spans`` also the accepted candidates that don't overlap them or a
    likelier candidate. Null and empty texts have no spans.
    """
    text = F.col("text")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    spans_of = lambda kind, found: F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))
    strict = F.concat(*[spans_of(KINDS.index(kind), found) for kind, found in _strict(text).items()])
    read = staged(texts.withColumns(_found(text)).select("id", F.sort_array(strict).alias("base"),
                              _candidates(text).alias("loose")).withColumn("row", F.monotonically_increasing_id()), "spans")
    loose = read.select("row", "base", F.explode("loose").alias("c")).select("row", "c.*", "base")
    overlaps = lambda s: (s["start"] < F.col("end")) & (F.col("start") < s["end"])
    labelled = loose.select("row", "start", "end", "features", F.exists(
        "base", lambda s: overlaps(s) & (s["kind"] == F.get("features", F.lit(0)))).cast("int").alias("valid"),
        F.exists("base", overlaps).alias("known"))
    accepted = (labelled.where("not known").join(_scores(labelled), "features").groupBy("row").agg(F.collect_list(F.struct(
        "p", "start", F.get("features", F.lit(0)).alias("kind"), "end")).alias("more")))
    alone = F.filter("more", lambda c: ~F.exists("more", lambda o: (o["start"] < c["end"]) & (c["start"] < o["end"])
                                                 & (F.struct(o["p"], o["start"]) > F.struct(c["p"], c["start"]))))
    added = F.transform(alone, lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))
    return read.select("row", "id", "base").join(accepted, "row", "left").select(
        F.col("id").alias(id_col), "base",
        F.when(F.col("more").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", added))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_spans(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
