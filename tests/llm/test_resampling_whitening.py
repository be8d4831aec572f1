"""Resampling to a target corpus and whitening embeddings, against plain Python and numpy.
All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonelake.llm import target_resampling, whitening

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_resample(docs, target, percent, longest, buckets):
    def features(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % buckets
                            for k in range(1, longest + 1) for i in range(len(words) - k + 1)]

    source, wanted = (Counter(b for text in texts for b in features(text)[1])
                      for texts in ([text for _, text in docs], target))
    s_all, t_all = source.total(), wanted.total()
    out, able = [], []
    for doc_id, text in docs:
        words, found = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((source[b] + 1) * (t_all + buckets))))
                 for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        out.append([doc_id, len(found), weight, score, None])
        if words >= 5:
            able.append(out[-1])
    able.sort(key=lambda r: (-r[3], r[0]))
    for i, row in enumerate(able[:len(able) * percent // 100]):
        row[4] = i + 1
    return sorted(map(tuple, out))


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_plain_python(spark, longest):
    rng = random.Random(longest)
    vocabulary = ["Ärger", "été", "word", "WORD", "x1", "don't", "a_b", "\x85", "日本", "one\ttwo", "!!"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(30)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "word " * 200_000)]
    target = ["word one two", None, "Ärger 日本 été"]
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = target_resampling.resample(rows, wanted, percent=25, least_words=5, buckets=97, longest=longest)
    assert sorted(map(tuple, got.collect())) == plain_resample(docs, target, 25, longest, 97)


def test_resampling_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert target_resampling.resample(none, none).isEmpty()
    alone = target_resampling.resample(spark.createDataFrame([(1, "a b")], none.schema), none).collect()
    assert [r["rank"] for r in alone] == [None]


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((400, 12)) * np.linspace(3, 0.3, 12)) @ np.linalg.qr(rng.standard_normal((12, 12)))[0]
    vectors[7] = vectors[3]     # a repeated row
    unusable = [(1000, None), (1001, []), (1002, [1.0] * 11 + [None]), (1003, [1.0] * 11 + [float("nan")]),
                (1004, [float("inf")] + [0.0] * 11), (1005, [1.0, 2.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + unusable,
                                 "vec_id long, embedding array<double>").withColumn("n", F.lit("clash")).repartition(3)
    got = whitening.whiten(rows, components=5).toPandas().sort_values(["vec_id", "component"])
    assert got.vec_id.tolist() == np.repeat(np.arange(400), 5).tolist() and set(got.n) == {400}

    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    away = 400 * x - x.sum(axis=0)
    covariance = (away / 400).T @ (away / 400) / 400
    values, components = (a[..., ::-1][..., :5] for a in np.linalg.eigh(covariance))
    expected = away / 400 @ components / np.sqrt(values)
    whitened = got.whitened.to_numpy().reshape(-1, 5)
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-10)
    assert [int(d) for d in got.deviation[::5]] == (away ** 2).sum(axis=1).tolist()
    assert np.allclose(got.explained[:5], values / np.trace(covariance)) and got.identity_error.max() < 1e-10


@pytest.mark.parametrize("vectors,components", [([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [3.0, 2.0]], 1)])
def test_whitening_has_no_components_without_variance(spark, vectors, components):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert whitening.whiten(rows).count() == components * len(vectors)


@pytest.mark.parametrize("width,wanted,values", [
    (200, 10, 2.0 ** -np.arange(200)), (150, 20, np.linspace(3, 1, 150)), (40, 12, np.repeat([5.0, 1.0], 20)),
    (40, 12, np.repeat([1.0, 0.0], [7, 33]))])
def test_eigenpairs_settle_to_double_precision(width, wanted, values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((width, width)))[0]
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading_pairs(lambda block: matrix @ block, width, wanted)
    assert np.allclose(found, values[:wanted], atol=1e-13 * values[0])
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(wanted)).max() < 1e-13
