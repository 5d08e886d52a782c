"""Pruning the rating graph: the k-core, bounded rounds, degrees and core numbers."""

from __future__ import annotations

import collections
import random

import pytest

from cinesift.operators import graph

EDGES = [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (4, "d")]


def _df(spark, edges):
    return spark.createDataFrame([(u, t, 4.0) for u, t in edges], "userId bigint, imdbId string, rating double")


def _pairs(df):
    return sorted((r.userId, r.imdbId) for r in df.collect())


def peel(edges, k):
    """Plain-Python k-core: remove rows of low-degree titles, then users, until stable."""
    cur = list(edges)
    while True:
        dt = collections.Counter(t for _, t, *_ in cur)
        nxt = [e for e in cur if dt[e[1]] >= k]
        du = collections.Counter(u for u, *_ in nxt)
        nxt = [e for e in nxt if du[e[0]] >= k]
        if len(nxt) == len(cur):
            return nxt
        cur = nxt


@pytest.mark.parametrize("k,expected", [(1, EDGES), (2, EDGES[:4]), (3, [])])
def test_k_core_small_cases(spark, k, expected):
    assert _pairs(graph.k_core(_df(spark, EDGES), k)) == sorted(expected)


def test_one_round_is_not_the_core(spark):
    got = _pairs(graph.k_core_bounded(_df(spark, EDGES), 2, rounds=1))
    assert got == sorted(EDGES[:6])


def test_null_title_is_one_group(spark):
    edges = [(1, None), (1, "b"), (2, None), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (4, "d")]
    got = graph.k_core(_df(spark, edges), 2).collect()
    assert sorted((r.userId, r.imdbId or "") for r in got) == [(1, ""), (1, "b"), (2, ""), (2, "b")]


def test_repeated_rows_count_and_are_kept(spark):
    assert len(graph.k_core(_df(spark, [(9, "z"), (9, "z")]), 2).collect()) == 2


def test_empty_core_is_typed_and_empty(spark):
    out = graph.k_core(_df(spark, EDGES), 5)
    assert out.count() == 0 and out.columns == ["userId", "imdbId", "rating"]


def test_rounds_are_reported(spark):
    rounds = []
    graph.k_core(_df(spark, EDGES), 2, on_round=rounds.append)
    assert rounds[0]["rows_before"] == 8 and rounds[-1]["rows"] == 4


def random_edges(seed, n=400, users=40, titles=25):
    rng = random.Random(seed)
    hot = [rng.randrange(titles) for _ in range(3)]
    out = []
    for _ in range(n):
        t = rng.choice(hot) if rng.random() < 0.3 else rng.randrange(titles)
        out.append((rng.randrange(users), None if t == 0 else f"t{t:03d}"))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_k_core_properties(spark, seed):
    edges = random_edges(seed)
    for k in (3, 6, 10):
        core = graph.k_core(_df(spark, edges), k)
        got = sorted((r.userId, r.imdbId or "") for r in core.collect())
        expect = sorted((u, t or "") for u, t in peel(edges, k))
        assert got == expect
        assert sorted((r.userId, r.imdbId or "") for r in graph.k_core(core, k).collect()) == got
        # Fewer shuffle partitions and a zero broadcast limit give the same rows.
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        alt = graph.k_core(_df(spark, edges), k, limit=0)
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert sorted((r.userId, r.imdbId or "") for r in alt.collect()) == got


def brute_core_numbers(edges):
    best = {}
    k = 1
    while True:
        core = peel(edges, k)
        if not core:
            return best
        for u, t in core:
            best[("user", str(u))] = k
            best[("title", t)] = k
        k += 1


@pytest.mark.parametrize("seed,options", [(4, {}), (5, {"limit": 0, "narrow_above": 0})])
def test_core_numbers_match_repeated_peeling(spark, seed, options):
    edges = random_edges(seed, n=300)
    got = {(r.side, r.id): r.core for r in graph.core_numbers(_df(spark, edges), **options).collect()}
    expect = brute_core_numbers(edges)
    for key, c in got.items():
        assert expect.get(key, 0) == c, key


def test_core_numbers_of_a_long_chain_read_a_shrinking_part(spark, monkeypatch):
    # Dense blocks of different sizes, and a chain along which estimates fall one step an iteration.
    edges = [(100 * b + u, f"b{b}t{t:02d}") for b in (4, 7, 9) for u in range(b) for t in range(b)]
    edges += [(1000 + i, f"c{i + d:03d}") for i in range(12) for d in (0, 1)] + [(None, "c000"), (400, "b7t00"), (700, "b9t01")] * 2
    left, narrow = [], graph._narrow

    def counted(*args):
        out = narrow(*args)
        left.append(out[0].count())
        return out

    monkeypatch.setattr(graph, "_narrow", counted)
    df = spark.createDataFrame(edges, "userId int, imdbId string")
    got = {(r.side, r.id): r.core for r in graph.core_numbers(df, narrow_above=0).collect()}
    assert got == {(s, None if i == "None" else i): c for (s, i), c in brute_core_numbers(edges).items()}
    assert left == sorted(left, reverse=True) and left[0] < len(set(edges)) / 2


def test_core_numbers_iterate_over_numbered_vertices(spark, monkeypatch):
    seen, lower = [], graph._lower

    def noted(pairs, *args):
        seen.append(dict(pairs.dtypes))
        return lower(pairs, *args)

    monkeypatch.setattr(graph, "_lower", noted)
    got = {(r.side, r.id): r.core for r in graph.core_numbers(_df(spark, [*EDGES, (None, "a"), (1, None)])).collect()}
    assert got == {(s, None if i == "None" else i): c for (s, i), c in brute_core_numbers([*EDGES, (None, "a"), (1, None)]).items()}
    assert seen and all(kinds == {"u": "bigint", "t": "bigint", "m": "bigint"} for kinds in seen)


def test_open_ranges_merge_where_they_touch():
    assert graph.open_ranges({1: 3, 3: 5, 7: 8, 9: 100}, 12) == [(1, 5), (7, 8), (9, 12)]
    assert graph.open_ranges({}, 5) == []


def test_sweep_matches_direct_cores(spark):
    edges = random_edges(6, n=350)
    got = {r.k: (r.rows, r.users, r.titles) for r in graph.k_core_sweep(_df(spark, edges), (1, 4, 8, 30)).collect()}
    for k, (rows, users, titles) in got.items():
        core = peel(edges, k)
        assert (rows, users, titles) == (len(core), len({u for u, _ in core}), len({t for _, t in core}))


def test_min_degree_and_degree_table(spark):
    df = _df(spark, EDGES)
    row = graph.min_degree(df).first()
    assert (row.min_title, row.min_user, row.min_degree) == (1, 2, 1)
    degrees = {(r.side, r.id): r.n for r in graph.degree_table(df).collect()}
    assert degrees[("title", "b")] == 3 and degrees[("user", "1")] == 2


def test_sweep_stops_as_soon_as_its_own_thresholds_are_settled(spark, monkeypatch):
    # Along the chain, core numbers fall one step an iteration, all of them below the thresholds.
    edges = [(100 * b + u, f"b{b}t{t:02d}") for b in (4, 7) for u in range(b) for t in range(b)]
    edges += [(1000 + i, f"c{i + d:03d}") for i in range(12) for d in (0, 1)] + [(None, "c000"), (None, None), (400, None)]
    calls, lower = [], graph._lower
    monkeypatch.setattr(graph, "_lower", lambda *args: calls.append(1) or lower(*args))
    got = [tuple(r) for r in graph.k_core_sweep(spark.createDataFrame(edges, "userId int, imdbId string"), (4, 7, 9)).collect()]
    assert sorted(got) == [(4, 65, 11, 11), (7, 49, 7, 7), (9, 0, 0, 0)]
    assert len(calls) <= 4
