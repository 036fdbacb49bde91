"""Whitening, exact search and collocations against brute force, on rows made up here."""

import re
from collections import Counter

import numpy as np
import pytest

from spanstat.llm import collocations, nearest, singular, whitening

SCHEMA = "vec_id long, embedding array<float>, v string, x int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(0, 1, 6) * [3, 2, 1, 1, 0.5, 0]], "a", 1) for i in range(150)]
    rows += [(200 + i, rows[3][1], None, None) for i in range(20)]  # copies of one vector
    odd = [(300, None, "a", 1), (301, [1.0, None, 1.0, 1.0, 1.0, 1.0], "a", 1), (302, [float("nan")] * 6, "a", 1),
           (303, [1.0, 2.0], "a", 1), (304, [], "a", 1)]
    return spark.createDataFrame(rows + odd, SCHEMA), rows


def test_singular_vectors_of_hard_matrices():
    rng = np.random.default_rng(1)
    for a in (rng.standard_normal((40, 12)) * np.logspace(0, -12, 12), np.vstack([np.eye(7)] * 3),
              rng.integers(-2, 3, (9, 5)).astype(float), np.outer(np.arange(9.0), [1, 2, 0, 4])):
        r = np.linalg.qr(a, mode="r")
        squares, axes, whole = singular.directions(r, 12)
        assert len(squares) == np.linalg.matrix_rank(a)
        assert squares == pytest.approx(np.linalg.svd(a, compute_uv=False)[:len(squares)] ** 2, rel=1e-10)
        assert np.abs(axes.T @ axes - np.eye(len(squares))).max() < 1e-10
        assert whole == pytest.approx((a ** 2).sum())


def test_whitening_equals_an_eigenvalue_solver(vectors):
    table, rows = vectors
    x = np.floor(64 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = (n * fit - total) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    found = whitening.whitened(table).collect()
    got = {(r["vec_id"], r["component"]): r for r in found}
    assert len(found) == len(rows) * 5  # one dimension does not vary
    for (vec_id, *_), row in zip(rows, x):
        c = n * row - total
        for k in range(1, 6):
            r = got[vec_id, k]
            assert r["n"] == n and int(r["deviation"]) == int((c ** 2).sum())
            assert abs(r["whitened"]) == pytest.approx(abs(c / n @ axes[:, -k]) / values[-k] ** 0.5, abs=1e-8)
            assert r["explained"] == pytest.approx(values[-k] / values.sum()) and r["identity_error"] < 1e-8
    assert whitening.whitened(table.limit(0)).count() == 0
    assert whitening.whitened(table.where("vec_id >= 200 and vec_id < 300")).count() == 0  # one distinct vector


def test_nearest_equals_a_full_sort(vectors):
    table, rows = vectors
    x = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(np.int64)
    ids = np.array([r[0] for r in rows])
    found = nearest.top_inner_products(table, table.where("vec_id % 10 = 0"), k=5).collect()
    for q in np.flatnonzero(ids % 10 == 0):
        scores, others = x @ x[q], ids != ids[q]
        order = np.lexsort((ids[others], -scores[others]))[:5]
        expected = [(i + 1, int(ids[others][o]), int(scores[others][o])) for i, o in enumerate(order)]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == ids[q]) == expected
    assert nearest.top_inner_products(table.limit(0), table).count() == 0
    few = nearest.top_inner_products(table.where("vec_id < 3"), table.where("vec_id = 1"), k=5).collect()
    assert {r["vec_id"] for r in few} == {0, 2}


def _phrases(rows, least, top):
    """The definition, word by word."""
    out = []
    for lang in {r[0] or "und" for r in rows}:
        counts, n = Counter(), 0
        for text in (r[1] or "" for r in rows if (r[0] or "und") == lang):
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            for piece in re.split(r"[.,;:!?\n-\r]", text):
                words = re.findall(r"[^ \t]+", piece)
                n += len(words)
                counts.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        candidates = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * candidates[p[i:j]]}
        rated = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                            for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(rated)[:top], 1)]
    return sorted(out)


def test_collocations_equal_their_definition(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vocabulary = "The the a of, new York. City é Éa x\ty big! apple pie\nand 北京".split(" ")
    rows = [(["en", "de", None][i % 3], " ".join(rng.choice(vocabulary, 40, p=rng.dirichlet(np.ones(len(vocabulary)))))) for i in range(150)]
    rows += [("en", "again and again " * 300), ("en", None), ("de", ""), ("fr", " \t.\n"), *[("en", rows[0][1])] * 9]
    docs = spark.createDataFrame([(lang, text, "x") for lang, text in rows], "lang string, text string, phrase string")
    expected = _phrases(rows, 10, 40)
    assert sorted(map(tuple, collocations.collocations(docs, least=10, top=40).collect())) == expected
    monkeypatch.setattr(collocations, "CHUNK", 200)  # long texts in parts give the same
    parts = list(collocations._parts(b"again and again " * 300))
    assert len(parts) > 10 and sum(len(p.split()) - c for p, c in parts) == 900
