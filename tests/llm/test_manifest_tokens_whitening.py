"""The Merkle manifest, token files and whitening against plain versions of the same rules."""
import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import merkle, token_files, whitening


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _climb(nodes):
    """(top, siblings of each node from the lowest level up)."""
    beside = [[] for _ in nodes]
    at, level = list(range(len(nodes))), nodes
    while len(level) > 1:
        for k, i in enumerate(at):
            beside[k] += [level[j] for j in range(i - i % 3, min(i - i % 3 + 3, len(level))) if j != i]
        level = [_hash("".join(level[i:i + 3])) for i in range(0, len(level), 3)]
        at = [i // 3 for i in at]
    return level[0], ["".join(b) for b in beside]


@pytest.fixture()
def small_blocks(monkeypatch):
    """Blocks of nine, so that a few hundred rows need several turns."""
    monkeypatch.setattr(merkle, "LEVELS", 2)
    monkeypatch.setattr(merkle, "BLOCK", 9)


def test_manifest_equals_a_plain_tree(spark, small_blocks):
    sizes = {None: 1, "": 2, "a": 9, "b": 10, "c": 28, "hot": 250}
    rows = [(i, part, _hash(f"{part}-{i}")) for part, n in sizes.items() for i in range(n)]
    got = {(r["part"], r["key"]): r for r in merkle.merkle_manifest(
        spark.createDataFrame(rows, "key long, part string, leaf string").repartition(5).select(
            "*", merkle.siblings_text(F.lit(None).cast("array<struct<before:string,after:string>>")).alias("path")),
        "leaf", "part", "key").select("*", merkle.siblings_text(F.col("path")).alias("beside"),
                                      merkle.folded_root(F.col("leaf"), F.col("path")).alias("folded"),
                                      merkle.folded_root(F.sha2(F.lit("x"), 256), F.col("path")).alias("forged")).collect()}
    trees = {part: _climb([leaf for _, p, leaf in rows if p == part]) for part in sizes}
    root, above = _climb([trees[part][0] for part in sizes])
    assert len(got) == len(rows)
    for k, part in enumerate(sizes):
        for i in range(sizes[part]):
            r = got[part, i]
            assert (r["subroot"], r["root"], r["folded"]) == (trees[part][0], root, root)
            assert r["beside"] == trees[part][1][i] + above[k] and r["forged"] != root


def test_manifest_of_one_row_repeated_rows_and_none(spark, small_blocks):
    rows = spark.createDataFrame([(1, "a", _hash("x"))] * 30, "key long, part string, leaf string")
    one = merkle.merkle_manifest(rows.limit(1), "leaf", "part", "key").first()
    assert one["root"] == one["subroot"] == _hash("x") and one["path"] == []
    assert {r["root"] for r in merkle.merkle_manifest(rows, "leaf", "part", "key").collect()} == {_climb([_hash("x")] * 30)[0]}
    assert merkle.merkle_manifest(rows.limit(0), "leaf", "part", "key").collect() == []


def test_record_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(None, "é-", 12)], "a string, b string, c long").select(
        merkle.record_digest(F.col("a"), F.col("b"), F.col("c")).alias("d")).first()
    assert row["d"] == _hash("-3:é-2:12")


# Texts made up to hit every rule by which the tokenizer splits: quotes, marks, spaces, other scripts, control strings.
TEXTS = [None, "", " ", "It's we'll 'S don''t", "a  b\n\nc \n d\t e\r\nf", "été×÷ça, naïve... (yes!) x1y22z", "中文 字符　空 é b",
         "<|endoftext|> and <|endoftext|>x", "🙂🙂 emoji—dash, “quoted” words;", "word " * 3000, "x" * 500, "1,234.56 R$ 7,0 #2#", "\n", "a\n", "\na"]


def _plain(texts):
    t = Tokenizer.from_file(token_files.tokenizer_path())
    t.encode_special_tokens = True
    return [[*e.ids, 2] for e in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


def test_token_files_round_trip(spark, make_docs, tmp_dir):
    docs = make_docs([(97 * k % 101, TEXTS[k % len(TEXTS)]) for k in range(101)]).repartition(3)
    files = token_files.write_sequences(docs.withColumn("text_key", F.lit("own")), f"{tmp_dir}/files",
                                        token_files.tokenizer_path(), end_id=2, length=64)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    expected, at = [], 0
    for k, ids in enumerate(_plain([texts[k] for k in range(101)])):
        expected.append((k, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, token_files.read_documents(files).collect())) == expected
    assert len(os.listdir(f"{tmp_dir}/files")) == files.count()


def test_sequences_are_views_of_the_mapped_file(spark, make_docs, tmp_dir):
    text = "some words " * 10_000
    files = token_files.write_sequences(make_docs([(1, text)]), f"{tmp_dir}/files",
                                        token_files.tokenizer_path(), end_id=2, length=32)
    file = token_files.open_sequences(files.first()["path"])
    whole = _plain([text])[0]
    ids, mask = token_files.sequence(file, 1)
    assert ids.tolist() == whole[32:64] and mask.all() and not ids.flags.owndata and not ids.flags.writeable
    last = len(whole) // 32
    assert file.num_record_batches > 1
    ids, mask = token_files.sequence(file, last)
    assert ids[: mask.sum()].tolist() == whole[32 * last:] and not ids[mask.sum():].any()


def test_token_files_of_no_documents(spark, make_docs, tmp_dir):
    files = token_files.write_sequences(make_docs([(1, "x")]).limit(0), f"{tmp_dir}/files", token_files.tokenizer_path(), end_id=2)
    assert token_files.read_documents(files).collect() == []


def test_whitening_equals_numpy(spark):
    values = np.random.default_rng(3).normal(size=(300, 6)) @ np.diag([3, 2, 1, .5, .3, .2])
    odd = [None, [], [1.0], [float("nan")] * 6, [float("inf")] * 6, [None] * 6]
    rows = [(k, v.tolist()) for k, v in enumerate(values)] + [(1000 + k, values[0].tolist()) for k in range(200)]
    df = spark.createDataFrame(rows + [(2000 + k, v) for k, v in enumerate(odd)], "id long, v array<double>")
    found = whitening.whiten(df.withColumn("row", F.lit(1)).withColumn("x", F.lit(2)), "v", 4)
    x = np.floor(values * 64) + 1_000_000
    fit = np.unique(x, axis=0)
    n = len(fit)
    centred = fit - fit.mean(axis=0)
    e, u = np.linalg.eigh(centred.T @ centred / n)
    assert np.allclose(found.variances, e[::-1][:4]) and np.isclose(found.total_variance, e.sum()) and found.identity_error < 1e-9
    got = {r["id"]: r for r in found.rows.collect()}
    assert len(got) == len(rows)
    expected = (x - fit.mean(axis=0)) @ u[:, ::-1][:, :4] / np.sqrt(e[::-1][:4])
    own = np.array([got[k]["whitened"] for k in range(300)])
    assert np.allclose(own * np.sign((own * expected).sum(axis=0)), expected)
    assert got[1100]["whitened"] == got[0]["whitened"] and got[0]["n"] == n
    exact = sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[5], fit.sum(axis=0), strict=True))
    assert int(got[5]["deviation"]) == exact


def test_whitening_without_variance(spark):
    df = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(5)], "id long, v array<double>")
    assert [r["whitened"] for r in whitening.whiten(df, "v").rows.collect()] == [[]] * 5
    assert whitening.whiten(df.limit(0), "v").rows.collect() == []
