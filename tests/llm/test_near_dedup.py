import random

import numpy as np

from vitrine.llm import near_dedup
from vitrine.llm.components import connected_components
from vitrine.llm.near_dedup import drop_near_duplicates, near_duplicate_groups


def shingles(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[k: k + n]) for k in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def expected_groups(rows, n):
    """Smallest id reachable over all pairs with a similarity of 0.8 or more."""
    sets = {i: shingles(t, n) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[b] < group[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a], changed = group[b], True
    return group


def edited(text, times, pick):
    words = text.split()
    for _ in range(times):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10 ** 6)}"
    return " ".join(words)


def test_groups_equal_all_pairs(make_docs, words):
    pick = random.Random(1)
    texts = [words(pick.randint(1, 90)) for _ in range(25)]
    chain = [words(80)]
    for _ in range(6):
        chain.append(edited(chain[-1], 4, pick))
    texts += chain + [edited(chain[0], k, pick) for k in range(12)] + [texts[0], texts[0].upper(), "one", "One", "", None, " \n"]
    pick.shuffle(texts)
    rows = list(enumerate(texts))
    for size in (2, 5):
        got = near_duplicate_groups(make_docs(rows), words=size).collect()
        assert {r.doc_id: r.component_id for r in got} == expected_groups(rows, size)
        assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t, size)) for i, t in rows}


def test_one_document_of_each_group_stays(make_docs, words):
    text, other = words(60), words(60)
    docs = make_docs([(3, text), (1, text), (2, other), (2, other), (None, text), (4, None), (5, "")])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 1, 2, 2, 4, 5]


def test_empty_table(make_docs):
    assert near_duplicate_groups(make_docs([])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(30)] + [(7, 7)]
    labels = {r.node: r.label for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {labels[k] for k in range(41)} != {labels[k] for k in range(100, 130)}
    assert len({labels[k] for k in range(41)}) == len({labels[k] for k in range(100, 130)}) == 1


def test_estimates_of_short_texts_are_unbiased():
    pick = np.random.default_rng(2)
    kind, lost = (2048, 1), 0
    functions = near_dedup._functions(kind[0])
    for _ in range(200):
        values = pick.integers(0, 1 << 64, 20, np.uint64)
        one, other = (near_dedup._packed(near_dedup._minima(x, *functions)[None], kind[1])[0]
                      for x in (values[:18], values[2:]))
        equal = kind[0] - sum(int(x).bit_count() for x in one ^ other)
        lost += 2 * equal / kind[0] - 1 < near_dedup._likely(0.8, kind)
    assert lost == 0


def test_groups_of_short_texts_that_differ_by_a_word(make_docs, words):
    texts = []
    for _ in range(40):
        text = words(9)
        texts += [text, *(f"{text} {words(1)}" for _ in range(5)), *(f"{words(1)} {text}" for _ in range(5))]
    rows = list(enumerate(texts))
    got = near_duplicate_groups(make_docs(rows), words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == expected_groups(rows, 2)


def test_dense_group_around_the_threshold(make_docs, words, spark, monkeypatch):
    # Copies of one text with more and more replaced words: many pairs lie just below the threshold.
    base = words(100).split()
    rows = []
    for k in range(150):
        own = list(base)
        for at in range(k % 15):
            own[(7 * k + 13 * at) % 100] = f"w{k}x{at}"
        rows.append((k, " ".join(own)))
    compared = []
    confirmed = near_dedup._confirmed

    def counted(pairs, *rest):
        compared.append(pairs.distinct().count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_dedup, "_confirmed", counted)
    got = near_duplicate_groups(make_docs(rows), words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == expected_groups(rows, 2)
    # Each text meets the first centres of its bands; after that hardly any pair is left to compare.
    assert compared[-1] < 150
