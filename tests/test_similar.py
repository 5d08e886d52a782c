"""Similar titles, duplicate titles and personal recommendations against plain Python."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from cinesift.operators import similarity, tastes


@pytest.mark.parametrize("part_items,limit", [(4, 1000), (1000, 0)])
def test_similar_titles_match_brute_force(spark, part_items, limit):
    r = random.Random(1)
    likes = [(u, f"t{int(r.expovariate(0.15))}") for u in range(40) for _ in range(r.choice([1, 3, 30]))]
    likes += [(99, f"t{i}") for i in range(30)] + [(None, "t1"), (3, None), (200, "alone")] + likes[:9]
    fans = defaultdict(set)
    for u, t in likes:
        if u is not None and t is not None:
            fans[t].add(u)
    wanted = []
    for t, own in fans.items():
        scored = sorted((-Fraction(len(own & o), len(own | o)), x, len(own & o)) for x, o in fans.items() if x != t and own & o)
        wanted += [(t, i, x, n, float(-s)) for i, (s, x, n) in enumerate(scored[:5], 1)]
    frame = spark.createDataFrame(likes, "userId int, imdbId string")
    found = similarity.most_similar(frame, n=5, part_items=part_items, limit=limit)
    assert found.columns == ["imdbId", "rank", "other_imdbId", "common", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    assert similarity.most_similar(frame.limit(0)).count() == 0


def test_common_counts_do_not_depend_on_the_pieces():
    r = random.Random(4)
    rows = [(r.sample(range(1, 9), r.choice([1, 3])), r.sample(range(1, 30), r.choice([1, 20]))) for _ in range(50)] + [([5], [i]) for i in range(1, 30)]
    wanted = Counter(a * 30 + b for own, others in rows for a in own for b in others)
    likes = pa.table({"own": [own for own, _ in rows], "others": [others for _, others in rows]})
    for size in (7, 100, 10_000):
        keys, counts = (np.concatenate(x) for x in zip(*similarity.common_counts(likes, 30, size), strict=True))
        assert list(zip(keys.tolist(), counts.tolist(), strict=True)) == sorted(wanted.items())


def grams(name: str) -> set[str]:
    return {name[i : i + 3] for i in range(max(len(name) - 2, 1))}


def test_recommendations_follow_each_users_taste(spark):
    r = random.Random(3)
    rows = [(u, f"t{t:03d}", 4.5 if u % 2 == t % 2 else 1.5) for u in range(40) for t in r.sample(range(60), 20)]
    rows += [(100, f"t{t:03d}", 4.5) for t in range(57)] + [(None, "t001", 3.0), (1, None, 3.0)] + rows[:5]
    frame = spark.createDataFrame(rows, "userId long, imdbId string, rating double")
    found = tastes.recommend_unrated(tastes.fit_tastes(frame), 8).collect()
    seen = {(u, t) for u, t, _ in rows}
    lists = defaultdict(list)
    for x in sorted(found, key=lambda x: x["rank"]):
        assert (x["userId"], x["imdbId"]) not in seen
        lists[x["userId"]].append((x["rank"], x["imdbId"], x["score"]))
    assert {u: len(v) for u, v in lists.items()} == {u: 3 if u == 100 else 8 for u in [*range(40), 100]}
    for own in lists.values():
        assert [x[0] for x in own] == list(range(1, len(own) + 1)) and len({x[1] for x in own}) == len(own)
        assert [x[2] for x in own] == sorted((x[2] for x in own), reverse=True)
    fitting = [int(t[1:]) % 2 == u % 2 for u, own in lists.items() if u != 100 for _, t, _ in own]
    assert sum(fitting) / len(fitting) > 0.95
    assert tastes.recommend_unrated(tastes.fit_tastes(frame.where("userId = 100 AND imdbId = 't001'"))).count() == 0


def test_recommendations_equal_scoring_every_title_but_score_few(spark, monkeypatch):
    r = random.Random(8)
    titles = [(t, [r.gauss(0, 3 if t % 10 == 0 else 0.1) for _ in range(3)]) for t in range(600)]
    users = [(u, [r.gauss(0, 1) for _ in range(3)]) for u in range(40)]
    rated = {(u, t) for u in range(40) for t in r.sample(range(600), 30)}
    frame = lambda rows, columns: spark.createDataFrame(rows, columns)
    factors = SimpleNamespace(userFactors=frame(users, "id int, features array<float>"), itemFactors=frame(titles, "id int, features array<float>"))
    named = frame([(u, u, 3.0) for u, _ in users], "userId int, user_code int, mean double"), frame([(f"t{t}", t) for t, _ in titles], "imdbId string, title_code int")
    model = tastes.TasteModel(factors, *named, frame(list(rated), "user_code int, title_code int"), "userId", "imdbId")
    slices, send = [], spark.sparkContext.broadcast
    monkeypatch.setattr(spark.sparkContext, "broadcast", lambda value: slices.append(len(value[0])) or send(value))
    found = {(x["userId"], x["rank"]): (x["imdbId"], x["score"]) for x in tastes.recommend_unrated(model, 4, slice_titles=40).collect()}
    for u, own in users:
        fits = sorted(((-sum(a * b for a, b in zip(own, f, strict=True)), t) for t, f in titles if (u, t) not in rated))[:4]
        for rank, (fit, t) in enumerate(fits, 1):
            title, score = found.pop((u, rank))
            assert title == f"t{t}" and score == pytest.approx(3.0 - fit, abs=1e-4)
    assert not found and 1 < len(slices) < 6 and set(slices) == {40}
