"""Keeping saved results up to date: dense ratings, catalog changes, retries and merged store batches."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cinesift.operators.changes import apply_changes, changes_between
from cinesift.plans import retries
from cinesift.schemas import TMDB_STORE


def random_edges(r: random.Random, n: int) -> list[tuple]:
    titles = [f"{i:07d}" for i in range(12)] + [None]
    return [(min(int(r.expovariate(0.1)), 30), r.choice(titles[: r.randint(2, 13)]), r.choice([0.5, 3.5, 4.0])) for _ in range(n)]


def test_changes_lead_from_one_version_to_the_next(spark):
    r = random.Random(4)
    rows = {i: (i, r.choice(["a", "b", None]), r.choice([1.0, None, float("nan")]), r.randint(0, 2)) for i in [*range(40), None]}
    old = [v for k, v in rows.items() if k is None or k % 7]
    new = [(k, *(r.choice([v[1], "c"]), v[2], r.choice([v[3], None]))) for k, v in rows.items() if k is None or k % 5]
    schema = "id int, name string, x double, n int"
    before, after = (spark.createDataFrame(v, schema) for v in (old, new))
    found = changes_between(before, after, "id").cache()
    text = lambda df: sorted(map(str, df.collect()))
    assert text(apply_changes(before, found, "id")) == text(after)
    assert changes_between(after, after, "id").count() == 0 and changes_between(before.limit(0), after, "id").count() == len(new)
    kinds = {x["id"]: (x["change"], x["changed_columns"]) for x in found.collect()}
    assert kinds[5] == ("removed", []) and kinds[7] == ("added", [])
    assert {c for k, v in kinds.values() if k == "changed" for c in v} == {"name", "n"}
    wider = after.withColumn("more", F.lit(1))
    assert set(changes_between(after, wider, "id").select("changed_columns").distinct().first()[0]) == {"more"}


# Made-up answers: (title, status, body, hour).
ANSWERS = [
    ("once", 500, None, 0), ("twice", 200, "{}", 0), ("twice", 500, None, 1), ("twice", 200, "not json", 2),
    ("same time", 500, None, 3), ("same time", 200, "{}", 3), ("well", None, None, 1), ("well", 200, '{"movie_results": []}', 2),
    *[("often", 429, None, i) for i in range(9)], ("repeated", 500, None, 1), ("repeated", 500, None, 1), *[("ever", None, None, i) for i in range(1100)],
]


def test_delays_grow_and_end_with_a_success(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(t, s, b, start + dt.timedelta(hours=h)) for t, s, b, h in ANSWERS]
    random.Random(5).shuffle(rows)
    plan = retries.plan_retries(spark.createDataFrame(rows, "tconst string, status int, body string, received_at timestamp"))
    hours = {x["tconst"]: (x["failures"], (x["next_attempt"] - x["last_failed"]).total_seconds() / 3600) for x in plan.collect()}
    assert hours == {"once": (1, 24), "twice": (2, 48), "often": (9, 720), "repeated": (2, 48), "ever": (1100, 720)}
    assert [x["tconst"] for x in retries.due(plan, "2024-01-02 12:00:00").collect()] == ["once"]


def store_rows(first: int, n: int) -> list[tuple]:
    return [(f"tt{i % 7:07d}", None, None, None, None, f"text {i}", None, None, i) for i in range(first, first + n)]
