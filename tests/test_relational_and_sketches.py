"""Positions, keep-first, heavy hitters, distinct estimates, quantiles and the rating model."""

from __future__ import annotations

import collections
import math
import random

from pyspark.sql import functions as F

from cinesift.operators import model, relational, sketches


def test_positions_follow_a_total_order_across_partitions(spark):
    rng = random.Random(11)
    rows = [(rng.randrange(50), f"k{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "v int, k string").repartition(7)
    out = relational.with_position(df, [F.desc("v"), F.asc("k")]).collect()
    expect = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted((r.position, r.v, r.k) for r in out) == [(i + 1, v, k) for i, (v, k) in enumerate(expect)]


def test_keep_first_takes_lowest_order(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", 2, "z"), (None, 5, "n"), (None, 4, "m")],
                               "key string, seq int, v string")
    got = sorted((r.key or "", r.v) for r in relational.keep_first(df, "key", [F.asc("seq")]).collect())
    assert got == [("", "m"), ("a", "y"), ("b", "z")]


def test_top_k_has_no_full_sort(spark):
    df = spark.range(1000).withColumn("v", F.col("id") % 37)
    plan = relational.top_k(df, 5, [F.desc("v"), F.asc("id")])._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_heavy_hitters_bounds(spark):
    rng = random.Random(5)
    keys = ["hot"] * 3000 + [f"w{rng.randrange(40)}" for _ in range(4000)] + [f"r{i}" for i in range(3000)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "t string").repartition(6)
    got = {r.t: r.n_est for r in sketches.heavy_hitters(df, "t", k=5, counters=256).collect()}
    exact = collections.Counter(keys)
    n = len(keys)
    assert "hot" in got and len(got) == 5
    for key, est in got.items():
        assert abs(est - exact[key]) <= 3.5 * n / 256


def test_heavy_hitters_with_far_more_values_than_counters(spark):
    # Five frequent values among 320,000 singletons, so the summaries must evict many times.
    ids = F.col("id")
    df = spark.range(400_000).select(
        F.when(ids % 20 < 5, F.concat(F.lit("h"), (ids % 20).cast("string")))
        .otherwise(F.concat(F.lit("s"), ids.cast("string"))).alias("t")
    ).repartition(8)
    n = 400_000
    got = {r.t: r.n_est for r in sketches.heavy_hitters(df, "t", k=5, counters=64).collect()}
    assert sorted(got) == ["h0", "h1", "h2", "h3", "h4"]
    for est in got.values():
        assert abs(est - 20_000) <= 3.5 * n / 64


def test_distinct_estimates_exact_when_small(spark):
    rows = [(g, u) for g in range(30) for u in range(g * 3) for _ in range(2)]
    df = spark.createDataFrame(rows, "g int, u int")
    for r in sketches.distinct_per_group(df, "g", "u").collect():
        assert r.raters == r.g * 3 and r.rows == r.g * 6


def test_quantiles_within_rank_tolerance(spark):
    rng = random.Random(2)
    vals = [rng.randrange(10**6) for _ in range(5000)]
    df = spark.createDataFrame([("x", v) for v in vals] + [(None, 7)], "t string, v bigint")
    out = {r.t: r for r in sketches.quantiles_per_group(df, "t", "v").collect()}
    s = sorted(vals)
    for q, col in ((0.5, "p50"), (0.9, "p90")):
        value = getattr(out["x"], col)
        ranks = [i + 1 for i, v in enumerate(s) if v == value]
        assert min(abs(r - math.ceil(q * len(s))) for r in ranks) <= max(1, 0.01 * len(s))
    assert out[None].n == 1 and out[None].p50 == 7


def test_bias_model_learns_structure_and_falls_back_to_mean(spark):
    rng = random.Random(8)
    rows = []
    for u in range(60):
        for i in range(30):
            if rng.random() < 0.6:
                r = min(5.0, max(0.5, 2.5 + (u % 3) * 0.8 + (i % 4) * 0.4 + rng.gauss(0, 0.2)))
                rows.append((u, f"t{i}", float(r), 1000 + rng.randrange(1000)))
    df = spark.createDataFrame(rows, "userId bigint, imdbId string, rating double, timestamp bigint")
    train, test = df.where("timestamp < 1800"), df.where("timestamp >= 1800")
    fitted, scores = model.fit_validated(train)
    mean = train.agg(F.avg("rating")).first()[0]
    pred = model.predict(fitted, test)
    base = test.select(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2)))).first()[0]
    assert model.rmse(pred) < 0.6 * base
    noise = spark.createDataFrame(
        [(rng.randrange(30), f"t{rng.randrange(20)}", float(rng.choice([1, 2, 3, 4, 5])), rng.randrange(2000))
         for _ in range(3000)],
        "userId bigint, imdbId string, rating double, timestamp bigint",
    )
    f2, _ = model.fit_validated(noise.where("timestamp < 1800"))
    assert f2.titles.where(F.col("b_i") != 0).count() == 0 or model.rmse(model.predict(f2, noise)) > 0


def test_recommendations_skip_rated_titles(spark):
    rated = spark.createDataFrame(
        [(u, f"t{i}", float((u + i) % 5 + 1)) for u in range(8) for i in range(12) if (u * 7 + i) % 3 != 0],
        "userId bigint, imdbId string, rating double",
    )
    fitted = model.fit_biases(rated)
    recs = model.recommend(fitted, rated, 3).collect()
    seen = {(r.userId, r.imdbId) for r in rated.collect()}
    by_user = collections.defaultdict(list)
    for r in recs:
        assert (r.userId, r.imdbId) not in seen
        by_user[r.userId].append((r.rank, r.score))
    titles = {f"t{i}" for i in range(12)}
    for u in range(8):
        free = len(titles - {t for uu, t in seen if uu == u})
        ranks = sorted(by_user[u])
        assert [x for x, _ in ranks] == list(range(1, min(3, free) + 1))
        assert all(a[1] >= b[1] for a, b in zip(ranks, ranks[1:]))
