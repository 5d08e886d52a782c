"""Store upkeep and frontier planning on the store example with cutoff 2024-01-10."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cinesift import schemas
from cinesift.operators import store

D = dt.date
STORE_ROWS = [
    (1, "t1", D(2000, 1, 1), D(2024, 1, 20)),
    (2, "t2", D(2001, 1, 1), D(2024, 1, 10)),
    (3, "t3", None, D(2024, 1, 20)),
    (4, "t4", D(2002, 1, 1), D(2024, 1, 5)),
    (5, "t4", D(2002, 1, 1), D(2024, 1, 25)),
    (6, "t5", D(2003, 1, 1), None),
]


def store_df(spark):
    rows = [(t, "movie", r, 1.0, "en", "o", None, f, s) for s, t, r, f in STORE_ROWS]
    return spark.createDataFrame(rows, schemas.TMDB_STORE)


def candidates(spark, names=("t1", "t2", "t3", "t4", "t5", "t6")):
    return spark.createDataFrame([(t, 5.0 - i / 10, i + 1) for i, t in enumerate(names)], schemas.FETCH_CANDIDATES)


def test_retained_rows(spark):
    kept = store.retained_store(store_df(spark), cutoff="2024-01-10")
    assert sorted(r.tconst for r in kept.collect()) == ["t1", "t3"]
    redo = store.retained_store(store_df(spark), cutoff="2024-01-10", redo_incomplete=True)
    assert sorted(r.tconst for r in redo.collect()) == ["t1"]


def test_evictions_and_backfill(spark):
    s = store_df(spark).unionByName(
        spark.createDataFrame([("t9", None, None, None, None, "", None, D(2024, 1, 1), 7),
                               ("t8", "tv", None, None, None, None, None, None, 8)], schemas.TMDB_STORE))
    assert {r.tconst for r in store.evict_all_null(s).collect()} >= {"t9"}
    assert "t8" not in {r.tconst for r in store.evict_all_null(s).collect()}
    assert store.backfill_type(s).where(F.col("tconst") == "t9").first().type == "movie"
    prof = {(r.scope, r.type): r.n for r in store.store_profile(s).collect()}
    assert prof[("total", None)] == 8 and prof[("type", None)] == 1 and prof[("type", "tv")] == 1
