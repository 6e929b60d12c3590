"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Labels cover only part of a corpus, and a document without a toxic label may
still be toxic. The classifier therefore learns from confirmed toxic examples
and a sample of unlabelled text with the non-negative positive-unlabelled
risk: unlabelled text stands for clean text after the share that toxic text
must have in it (the class prior) is taken out, and that difference is kept
from going below zero. The model is a logistic regression in numpy on the
distinct words of a document that toxic examples hold clearly more often than
unlabelled text does; other words would only let it learn examples by heart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.staging import free_name
from vitrine.llm.tokens import PUNCTUATION, Chunk, chunks

#: Words are hashed into 2 ** FEATURE_BITS weights.
FEATURE_BITS = 20
#: Standard errors by which a word's share of toxic examples must exceed its share of unlabelled text.
LEAST_EXCESS = 5.0


@dataclass
class ToxicityModel:
    """Weights by hashed word, the intercept, and the class prior used in training."""

    weights: np.ndarray
    intercept: float
    prior: float


def _features(chunk: Chunk) -> list[np.ndarray]:
    """Distinct hashed words of each text."""
    starts, ends, bounds = chunk.words(PUNCTUATION)
    slots = (chunk.hashes(starts, ends) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    return [np.unique(slots[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _feature_rows(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All features of a bounded sample of texts, end to end, and the number of each text."""
    def compute(batches):
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                own = _features(chunk)
                offsets = np.cumsum([0, *map(len, own)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, np.concatenate(own))], names=["f"])

    table = texts.mapInArrow(compute, "f array<int>").toArrow().column("f").combine_chunks()
    values = table.flatten().to_numpy(zero_copy_only=False)
    return values, np.diff(table.offsets.to_numpy())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _telling(positive: tuple[np.ndarray, np.ndarray], unlabelled: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Flags the hashed words that mark toxic examples."""
    n_pos, n_unl = len(positive[1]), len(unlabelled[1])
    in_pos, in_unl = (np.bincount(side[0], minlength=1 << FEATURE_BITS) for side in (positive, unlabelled))
    share = (in_pos + in_unl + 0.5) / (n_pos + n_unl + 1)
    excess = (in_pos / n_pos - in_unl / n_unl) / np.sqrt(share * (1 - share) / n_pos)
    return (in_pos >= 3) & (excess > LEAST_EXCESS)


def fit(positive: tuple[np.ndarray, np.ndarray], unlabelled: tuple[np.ndarray, np.ndarray], prior: float,
        steps: int = 200, rate: float = 0.1, penalty: float = 1e-4) -> ToxicityModel:
    """Minimise the non-negative positive-unlabelled logistic risk by full-batch Adam steps.

    Each side is (features end to end, number of features of each text).
    Without positive or unlabelled texts every score is the prior.
    """
    weights = np.zeros(1 << FEATURE_BITS)
    n_pos, n_unl = len(positive[1]), len(unlabelled[1])
    start = float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6)))
    if not n_pos or not n_unl:
        return ToxicityModel(weights.astype(np.float32), start, prior)
    n = n_pos + n_unl
    values = np.concatenate([positive[0], unlabelled[0]])
    kept = _telling(positive, unlabelled)[values]
    texts = np.repeat(np.arange(n), np.concatenate([positive[1], unlabelled[1]]))[kept]
    names, columns = np.unique(values[kept], return_inverse=True)
    w, first, second = (np.zeros(len(names) + 1) for _ in range(3))
    w[-1] = start
    for step in range(1, steps + 1):
        z = np.bincount(texts, w[columns], n) + w[-1]
        p = _sigmoid(z)
        loss = np.logaddexp(0, z)
        negative_risk = loss[n_pos:].mean() - prior * loss[:n_pos].mean()
        slope = np.empty(n)
        if negative_risk >= 0:
            slope[:n_pos] = -prior / n_pos
            slope[n_pos:] = p[n_pos:] / n_unl
        else:
            slope[:n_pos] = prior * p[:n_pos] / n_pos
            slope[n_pos:] = -p[n_pos:] / n_unl
        gradient = np.append(np.bincount(columns, slope[texts], len(names)) + penalty * w[:-1], slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights[names] = w[:-1]
    return ToxicityModel(weights.astype(np.float32), float(w[-1]), prior)


def train(docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text",
          max_positive: int = 6_000, max_unlabelled: int = 14_000) -> ToxicityModel:
    """Fit the classifier on the rows for which ``usable`` (over the id column) holds.

    ``labels`` has the id and ``toxic`` (1, 0 or null). Confirmed toxic texts
    are the positive examples; all other usable documents are sampled as
    unlabelled text whatever their label. The class prior is the toxic share of
    the usable labels. ``max_positive`` and ``max_unlabelled`` bound the samples
    (drawn by a hash of the id), since the fit runs in one process.
    """
    known = labels.where(usable).select(id_col, "toxic")
    n_labels, n_toxic = known.agg(F.count("toxic"), F.count(F.when(F.col("toxic") == 1, 1))).first()
    n_docs = docs.count()
    prior = n_toxic / n_labels if n_labels else 0.0
    drawn = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1_000_000))
    texts = docs.where(usable).select(id_col, F.lower(text_col).alias("text"))
    toxic = known.where((F.col("toxic") == 1) & (drawn < 1e6 * max_positive / max(n_toxic, 1))).select(id_col).distinct()
    some = texts.where(drawn < 1e6 * max_unlabelled / max(n_docs, 1)).select("text")
    # About ``max_positive`` ids at most, so texts never need a shuffle to find theirs.
    examples = texts.join(F.broadcast(toxic), id_col).select("text")
    return fit(_feature_rows(examples), _feature_rows(some), prior)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", to: str = "toxicity") -> DataFrame:
    """Add the probability that each whole text is toxic; a null or empty text gets that of no words at all.

    The column ``to`` is replaced if it exists; all other columns are kept.
    """
    docs = docs.drop(to)
    rows = docs.withColumn(free_name(docs, "lower"), F.lower(text_col))
    schema = T.StructType([*docs.schema.fields, T.StructField(to, T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batches):
        model = shared.value
        for batch in batches:
            scores = [np.zeros(0)]
            for chunk in chunks(batch.column(batch.num_columns - 1)):
                own = _features(chunk)
                scores.append(_sigmoid(np.array([model.weights[x].sum(dtype=np.float64) for x in own]) + model.intercept))
            columns = [*batch.columns[:-1], pa.array(np.concatenate(scores))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(compute, schema)
