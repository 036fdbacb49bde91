"""Density clusters, mixtures and fitted bins, against plain Python."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanstat.operators import density
from spanstat.operators.fitted_bins import fitted_histogram
from spanstat.operators.mixture import fit_mixture, mixture_shares

POINTS = "point_id long, features array<double>"


def _clusters(rows, radius_sq, least=10):
    """Clusters by comparing every row with every other."""
    ids, x = [i for i, _ in rows], np.array([f for _, f in rows])
    near = [np.flatnonzero(((x - p) ** 2).sum(axis=1) <= radius_sq) for p in x]
    dense = [len(n) >= least for n in near]
    cluster = [None] * len(rows)
    for i in sorted(range(len(rows)), key=ids.__getitem__):
        open_rows = [i] if dense[i] and cluster[i] is None else []
        while open_rows:
            j = open_rows.pop()
            if cluster[j] is None:
                cluster[j] = ids[i]
                open_rows += [k for k in near[j] if dense[k]]
    found = {}
    for i, row in enumerate(ids):
        reached = [(((x[j] - x[i]) ** 2).sum(), cluster[j]) for j in near[i] if dense[j]]
        found[row] = (cluster[i] if dense[i] else min(reached)[1] if reached else None, dense[i])
    return found


@pytest.mark.parametrize("d, radius_sq", [(1, 0.02), (2, 0.02), (3, 0.16)])
def test_density_clusters_equal_brute_force(spark, monkeypatch, d, radius_sq):
    # Small limits, so that crowded cells are dealt out and boxes are split several times.
    monkeypatch.setattr(density, "PART", 7)
    monkeypatch.setattr(density, "DIRECT", 20)
    rng = np.random.default_rng(d)
    places = np.concatenate([rng.normal(0, 0.05, (150, d)), rng.normal(1, 0.4, (200, d)), rng.uniform(-4, 4, (100, d)),
                             np.full((40, d), -3.0), np.round(rng.uniform(2, 3, (60, d)), 1)])
    rows = [(1000 - i, [float(v) for v in p]) for i, p in enumerate(places)]
    rows += rows[100:120]  # repeated rows count each time
    table = spark.createDataFrame(rows + [(5000, []), (5001, None)], POINTS)
    got = density.density_clusters(table, radius_sq).collect()
    assert len(got) == len({r["point_id"] for r in got})
    assert {r["point_id"]: (r["cluster"], r["dense"]) for r in got} == _clusters(rows, radius_sq)


@pytest.mark.parametrize("limits", [{}, {"HELD": 1, "DIRECT": 20}, {"HELD": 1, "PART": 60}])
def test_density_clusters_in_tiles_and_crowded_cells(spark, monkeypatch, limits):
    # Whole tiles; then also cells linked by boxes, and tiles dealt out in parts.
    for name, value in limits.items():
        monkeypatch.setattr(density, name, value)
    rng = np.random.default_rng(8)
    places = np.concatenate([rng.normal(0, 0.05, (200, 2)), rng.normal(1, 0.3, (200, 2)), rng.uniform(-9, 9, (100, 2))])
    rows = [(1000 - i, [float(v) for v in p]) for i, p in enumerate(places)] + [(2000 + i, [9.5, 9.5]) for i in range(12)]
    got = density.density_clusters(spark.createDataFrame(rows, POINTS), 0.03).collect()
    assert {r["point_id"]: (r["cluster"], r["dense"]) for r in got} == _clusters(rows, 0.03)


def test_density_search_copies_few_places(spark):
    # Each place goes to its tile, and only near a border to others too: not to every neighbour cell.
    places = spark.range(20_000).select(F.rand(1).alias("x0"), F.rand(2).alias("x1"))
    assert density._Tiles(2, 0.003, 1.8e-5).around(places).count() < 1.5 * 20_000


def test_density_of_odd_tables(spark):
    assert density.density_clusters(spark.createDataFrame([], POINTS)).collect() == []
    lone = density.density_clusters(spark.createDataFrame([(1, [0.0, -0.0]), (2, [1e3, 0.0])], POINTS)).collect()
    assert sorted(map(tuple, lone)) == [(1, None, False), (2, None, False)]
    for bad in ([1.0], [1.0, float("nan")], [1.0, None]):
        with pytest.raises(Exception, match="length|finite"):
            density.density_clusters(spark.createDataFrame([(1, [0.0, 0.0]), (2, bad)], POINTS)).collect()


def test_mixture_equals_a_plain_loop(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(0, 1, (120, 2)), rng.normal((3, 1), (0.5, 2), (80, 2)), [[400.0, -300.0]]])
    start = np.array([[0.0, 0.0], [2.0, 2.0], [1e5, 1e5]])
    table = spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(x)] + [(900, []), (901, None)], POINTS)
    model = fit_mixture(table, [(i, list(m)) for i, m in enumerate(start)], iterations=8)
    weights, means, covs, trace = np.full(3, 1 / 3), start.copy(), [2.89 * np.eye(2)] * 3, []
    for turn in range(9):
        logs = np.array([[(math.log(w) if w else -math.inf) - 0.5 * (p - m) @ np.linalg.inv(c) @ (p - m)
                          - 0.5 * math.log(np.linalg.det(2 * math.pi * c)) for w, m, c in zip(weights, means, covs)] for p in x])
        density_of = np.logaddexp.reduce(logs, axis=1)
        shares = np.exp(logs - density_of[:, None])
        trace.append(density_of.sum())
        if turn == 8:
            break
        weights = shares.mean(axis=0)
        held = [shares[:, j].sum() > 0 for j in range(3)]
        means = [np.average(x, axis=0, weights=shares[:, j]) if held[j] else means[j] for j in range(3)]
        covs = [np.cov(x.T, aweights=shares[:, j], bias=True) + 1e-6 * np.eye(2) if held[j] else covs[j] for j in range(3)]
    assert model.log_likelihood == pytest.approx(trace, rel=1e-9)
    assert all(b >= a - 1e-6 for a, b in itertools.pairwise(model.log_likelihood))
    assert model.weights == pytest.approx(weights) and model.weights[2] == 0
    assert np.allclose(model.means, means) and np.allclose(model.covariances, covs)
    rows = {r["point_id"]: r["shares"] for r in mixture_shares(table, model).collect()}
    assert len(rows) == len(x) and all(rows[i] == pytest.approx(list(shares[i]), abs=1e-9) for i in rows)


def _least_variation(values, bins):
    """Least variation over all cuts between distinct values."""
    values = np.sort(values)
    ends = [0, *(np.flatnonzero(np.diff(values)) + 1), len(values)]
    spread = {(a, b): ((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in itertools.combinations(ends, 2)}
    least = {0: 0.0}
    for _ in range(bins):
        least = {b: min(v + spread[a, b] for a, v in least.items() if a < b) for b in ends if any(a < b for a in least)}
    return least[len(values)]


@pytest.mark.parametrize("values", [
    np.random.default_rng(1).normal(0, 1, 300), np.round(np.random.default_rng(2).lognormal(3, 2, 400), 1),
    np.r_[np.repeat(5.0, 200), np.arange(40.0), 1e9], 1e9 + np.random.default_rng(3).integers(0, 60, 300).astype(float)])
def test_fitted_bins_vary_least(spark, values):
    table = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "value double")
    rows = fitted_histogram(table, bins=5).orderBy("bin").collect()
    assert [r["bin"] for r in rows] == list(range(5)) and sum(r["n"] for r in rows) == len(values)
    for r in rows:
        inside = values[(values >= r["lo"]) & (values <= r["hi"])]
        assert r["n"] == len(inside) and {r["lo"], r["hi"]} <= set(inside)
        assert r["mean"] == pytest.approx(inside.mean(), rel=1e-12)
        assert r["variation"] == pytest.approx(((inside - inside.mean()) ** 2).sum(), rel=1e-8, abs=1e-9)
    assert sum(r["variation"] for r in rows) <= 1.001 * _least_variation(values, 5) + 1e-9


def test_fitted_bins_of_few_values(spark):
    table = spark.createDataFrame([(v,) for v in (2.0, 1.0, 2.0, None, 7.5)], "value double")
    assert [tuple(r) for r in fitted_histogram(table).orderBy("bin").collect()] == [
        (0, 1, 1.0, 1.0, 1.0, 0.0), (1, 2, 2.0, 2.0, 2.0, 0.0), (2, 1, 7.5, 7.5, 7.5, 0.0)]
    assert fitted_histogram(table.where("value IS NULL")).collect() == []
    with pytest.raises(Exception, match="finite"):
        fitted_histogram(spark.createDataFrame([(1.0,), (float("inf"),)], "value double")).collect()
