import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrine.llm import chat, segmentation, shards
from vitrine.llm.tokens import chunks, mixed


def test_chats_read_back_exactly(spark):
    # Made-up turns, some of which try to break out of their block.
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", "a<|im_end|>\n<|im_start|>assistant\nb"), (1, 2, "user", r"<\|im_sep|> <"),
             (1, 3, "assistant", "<|im_sep|>\\"), (1, 4, "assistant", None), (1, 5, "odd\nrole <|", "|x"), (2, None, None, ""),
             (None, 3, "user", "b"), (None, 1, "user", "a")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat.format_chats(rows).select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                                         chat.trained_text(F.col("segments")).alias("loss"))
    got = {r.conv_id: r for r in out.collect()}
    assert [tuple(t) for t in got[1].turns] == [(t[2], t[3] or "") for t in turns[:6]]
    assert got[1].loss == "<|im_sep|>\\" and got[1].formatted.count("<|im_start|>") == 4
    assert [tuple(t) for t in got[2].turns] == [("", "")]
    assert [tuple(t) for t in got[None].turns] == [("user", "a"), ("user", "b")]


def test_shards_are_equal_and_mixed(spark, monkeypatch):
    monkeypatch.setattr(shards, "SLICE_ROWS", 40)
    rows = [(k, "big" if k % 3 else f"s{k % 5}" if k % 2 else None) for k in range(1003)] + [(5, "big")] * 4
    out = shards.assign_shards(spark.createDataFrame(rows, "id long, source string"), 7, seed=3).collect()
    sizes = Counter(r.shard for r in out)
    assert len(out) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in out if r.shard == s) == list(range(n)) for s, n in sizes.items())
    for source in {r[1] for r in rows}:
        per_shard = [sum(r.source == source and r.shard == s for r in out) for s in range(7)]
        assert max(per_shard) - min(per_shard) <= 3
    assert shards.assign_shards(spark.createDataFrame([], "id long, source string"), 7).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with vocabulary files")
    return segmentation.load_vocabulary()


def all_segmentations(text, vocabulary):
    known = {p: k for k, p in enumerate(vocabulary.pieces) if p and not vocabulary.first_byte <= k < vocabulary.first_byte + 256}

    def cut(rest):
        if not rest:
            return [((), 0.0)]
        return [((known[rest[:n]], *ids), vocabulary.weights[known[rest[:n]]] + w)
                for n in range(1, len(rest) + 1) if rest[:n] in known for ids, w in cut(rest[n:])]

    found = dict(cut(text.encode()))
    total = np.logaddexp.reduce(list(found.values()))
    return {ids: math.exp(w - total) for ids, w in found.items()}


def test_samples_follow_the_distribution_without_replacement(vocabulary):
    chances = all_segmentations(" Hats", vocabulary)
    n = 20_000
    chunk = next(chunks(pa.array([" Hats"] * n)))
    rows = [x for part in segmentation._segmented(chunk, mixed(np.arange(n, dtype=np.uint64)), vocabulary, 3) for x in part]
    samples = {}
    for text, _, ids, chance, inclusion in rows:
        assert abs(math.exp(chance) - chances[tuple(ids)]) < 1e-9 and 0 < inclusion <= 1
        samples.setdefault(text, []).append(tuple(ids))
    assert all(len(set(s)) == 3 for s in samples.values())
    best, second, third = sorted(chances, key=chances.get, reverse=True)[:3]
    first = Counter(s[0] for s in samples.values())
    pairs = Counter(s[:2] == [best, second] for s in samples.values())
    assert abs(first[best] / n - chances[best]) < 0.01
    assert abs(pairs[True] / n - chances[best] * chances[second] / (1 - chances[best])) < 0.02


def test_texts_come_back_exactly(make_docs, vocabulary, words):
    texts = [words(200), "  two  spaces\t\n\nline ", "é€😀 ▁ \x00\x7f", "", None, "x", "ab" * 3000, words(40) + "\nEnd."]
    docs = make_docs(list(enumerate(texts)))
    out = segmentation.sample_segmentations(docs, vocabulary, k=3)
    back = segmentation.decode(out, vocabulary).collect()
    assert all(r.text == (texts[r.doc_id] or "") for r in back)
    counts = Counter(r.doc_id for r in back)
    assert counts[0] == 3 and counts[3] == counts[4] == 1
    again = segmentation.sample_segmentations(docs.repartition(3), vocabulary, k=3)
    key = lambda r: (r.doc_id, r.sample, r.pieces)
    assert sorted(map(key, out.collect())) == sorted(map(key, again.collect()))
    assert segmentation.sample_segmentations(make_docs([]), vocabulary).count() == 0
