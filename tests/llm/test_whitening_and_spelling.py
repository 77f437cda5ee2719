"""Whitening against NumPy's eigenvectors, spelling forms against all pairs.

All vectors and words are made up for the tests.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tabwright.llm import spelling, whitening


def whitened(spark, rows, count=16):
    table = spark.createDataFrame([(i, None if v is None else [float(c) for c in v], "kept") for i, v in enumerate(rows)],
                                  "id int, v array<double>, n string")
    good = whitening.finite_vectors(table, "v")
    return whitening.whiten(good.select("id", "n", whitening.fixed_point(F.col("v"), 1).alias("x")), "x", count).toPandas()


def expected(x, count):
    fit = np.unique(x, axis=0)
    off = (x - fit.mean(axis=0))
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    return values[::-1][:count], off @ vectors[:, ::-1][:, :count] / np.sqrt(values[::-1][:count]), len(fit)


def test_whitening_matches_eigenvectors(spark):
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=(300, 40)) * np.geomspace(1000, 30, 40)) + 10**6
    x = np.vstack([x, x[:1].repeat(200, axis=0)])  # copies don't weigh
    odd = [None, [], [float("nan")] * 40, [1.0, 2.0], [float("inf")] * 40]
    got = whitened(spark, [*x, *odd], 10)
    values, white, n = expected(x, 10)
    table = got.pivot(index="id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.abs(table) - np.abs(white)).max() < 1e-8 and (got["n"] == n).all()
    assert got["identity_error"].max() < 1e-10
    total = np.cov(np.unique(x, axis=0).T, bias=True).trace()
    assert np.allclose(got.groupby("component")["explained"].first(), values / total, rtol=1e-10)
    fit = np.unique(x, axis=0).astype(int)
    exact = [sum(int(c) ** 2 for c in n * row - fit.sum(axis=0)) for row in x.astype(int)]
    assert got.groupby("id")["deviation"].first().tolist() == exact


def test_whitening_of_equal_deviations_and_missing_dimensions(spark):
    corners = np.vstack([np.eye(20), -np.eye(20)]) * 50  # every direction has the same deviation
    got = whitened(spark, corners)
    assert len(got) == 40 * 16 and got["identity_error"].max() < 1e-10 and np.allclose(got["explained"], 1 / 20)
    flat = np.array([[1, 5, 7], [2, 5, 7], [4, 5, 7]])
    assert set(whitened(spark, flat)["component"]) == {1}
    assert whitened(spark, []).empty and whitened(spark, [[1, 2], [1, 2]]).empty


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_forms_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    words = {"colour": 5000, "color": 300, "colors": 20, "coloré": 2, "a": 3, "b": 40, "": 1}
    for _ in range(250):
        words["".join(rng.choice(list("abcé"), rng.integers(3, 8)))] = int(10 ** rng.uniform(0, 4))
    got = {r["word"]: r for r in spelling.spelling_forms(spark.createDataFrame(list(words.items()), "word string, n bigint")).collect()}
    forms, near = {}, {}
    for word, n in words.items():
        near[word] = [o for o in words if one_apart(word, o)]
        best = min(near[word], key=lambda o: (-words[o], o), default=None)
        forms[word] = best if best is not None and words[best] >= 10 * n else None
    assert len(got) == len(words) and sum(f is not None and forms[f] is not None for f in forms.values()) > 5
    for word, n in words.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        want = (forms[word], root, n, len(near[word]), words.get(forms[word]))
        assert tuple(got[word][c] for c in ("form", "root", "n", "n_near", "form_n")) == want


def test_no_words(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n bigint")).count() == 0
