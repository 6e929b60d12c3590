import os
import random

import pytest
from pyspark.sql import types as T

# Spark's Python workers import the library too.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                     T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                     T.StructField("n_chars", T.LongType())])


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) or (id, text, source) rows; all made up by the tests."""
    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCS)
    return make


@pytest.fixture()
def words():
    """A source of made-up sentences."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7))) for _ in range(3000)]
    return lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
