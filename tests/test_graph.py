"""PageRank against a dense power iteration; betweenness against all-paths brute force."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from skyledger.operators import graph


def edges_df(spark, edges):
    return spark.createDataFrame([(a, b, w) for a, b, w in edges],
                                 "origin_airport string, destination_airport string, flight_count long")


def dense_pagerank(edges, alpha=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(5000):
        r = (1 - alpha) / n + alpha * ((w / np.where(out > 0, out, 1)[:, None]).T @ r + r[out == 0].sum() / n)
    return {v: r[idx[v]] for v in nodes}


def brute_betweenness(edges, cost):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    adj = {}
    for a, b, w in edges:
        adj.setdefault(a, []).append((b, {"flight_count": w, "unit": 1, "inverse": Fraction(1, w)}[cost]))
    paths = {}

    def walk(path, length):
        v = path[-1]
        paths.setdefault((path[0], v), []).append((length, list(path)))
        for u, c in adj.get(v, ()):
            if u not in path:
                walk(path + [u], length + c)

    for s in nodes:
        walk([s], 0)
    score = dict.fromkeys(nodes, 0.0)
    for (s, t), ps in paths.items():
        if s == t:
            continue
        best = min(length for length, _ in ps)
        shortest = [p for length, p in ps if length == best]
        for v in nodes:
            if v not in (s, t):
                score[v] += sum(v in p for p in shortest) / len(shortest)
    n = len(nodes)
    return {v: (score[v] / ((n - 1) * (n - 2)) if n > 2 else 0.0) for v in nodes}


def random_graph(seed, n=7, p=0.35):
    rng = random.Random(seed)
    nodes = [f"N{i}" for i in range(n)]
    return [(a, b, rng.randint(1, 3)) for a, b in itertools.permutations(nodes, 2) if rng.random() < p]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pagerank_matches_dense_iteration(spark, seed):
    edges = random_graph(seed) + [("N0", "SINK", 2)]
    got = {r["airport_code"]: r["pagerank"] for r in graph.pagerank(edges_df(spark, edges)).collect()}
    want = dense_pagerank(edges)
    assert set(got) == set(want)
    assert sum(abs(got[v] - want[v]) for v in want) / len(want) < 1e-6
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


@pytest.mark.parametrize("seed", [4, 5, 6])
@pytest.mark.parametrize("cost", ["flight_count", "unit"])
def test_betweenness_matches_brute_force(spark, seed, cost):
    edges = random_graph(seed)
    got = {r["airport_code"]: r["betweenness"] for r in graph.betweenness(edges_df(spark, edges), cost=cost).collect()}
    want = brute_betweenness(edges, cost)
    for v in want:
        assert got[v] == pytest.approx(want[v], abs=1e-12)


def test_diamond_with_sink(spark):
    edges = [("S", "A", 1), ("S", "B", 1), ("A", "T", 1), ("B", "T", 1), ("T", "Z", 1)]
    df = edges_df(spark, edges)
    bt = {r["airport_code"]: r["betweenness"] for r in graph.betweenness(df, cost="unit").collect()}
    # A and B each carry half of S->T and of S->Z; T carries A->Z, B->Z and S->Z.
    n = 5
    assert bt["A"] == pytest.approx(1.0 / ((n - 1) * (n - 2)))
    assert bt["T"] == pytest.approx(3.0 / ((n - 1) * (n - 2)))
    pr = [r["pagerank"] for r in graph.pagerank(df).collect()]
    assert sum(pr) == pytest.approx(1.0)


def test_degrees_balance(spark):
    df = edges_df(spark, random_graph(7))
    deg = graph.airport_degrees(df).collect()
    assert sum(r["inbound_flight_volume"] for r in deg) == sum(r["outbound_flight_volume"] for r in deg)


@pytest.mark.parametrize("seed", [8, 9])
@pytest.mark.parametrize("cost", ["flight_count", "unit", "inverse"])
def test_betweenness_adds_up_over_slices(spark, seed, cost):
    edges = random_graph(seed, n=8, p=0.4) + [("N0", "N0", 3)]
    found = graph.betweenness(edges_df(spark, edges), cost=cost, sources_per_task=3)
    got = {r["airport_code"]: r["betweenness"] for r in found.collect()}
    want = brute_betweenness([e for e in edges if e[0] != e[1]], cost)
    assert got == pytest.approx(want, abs=1e-12)
