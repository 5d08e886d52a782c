"""Normalizing lookup responses: parsing, first match, shapes and lenient dates.

The response bodies below are made up for the tests; they follow the shape of the service's
find answers.
"""

from __future__ import annotations

import datetime as dt
import json

from cinesift import schemas
from cinesift.functions.dates import parse_release_date
from cinesift.plans import responses

T0 = dt.datetime(2024, 1, 1, 12, 0)


def movie(i, date="2020-01-05", **extra):
    return {"id": i, "title": f"M{i}", "original_title": f"OM{i}", "release_date": date, "popularity": 1.5,
            "original_language": "en", "overview": "x", "poster_path": "/p.jpg", **extra}


def tv(i, date="2011-04-17"):
    return {"id": i, "name": f"S{i}", "original_name": f"OS{i}", "first_air_date": date, "popularity": 2.0,
            "original_language": "en", "overview": "y", "poster_path": None, "origin_country": ["US"]}


def body(movies=(), tvs=(), persons=()):
    return json.dumps({"movie_results": list(movies), "person_results": list(persons), "tv_results": list(tvs),
                       "tv_episode_results": [], "tv_season_results": []}, ensure_ascii=False)


def frame(spark, rows):
    return spark.createDataFrame([(t, s, b, T0) for t, s, b in rows], schemas.TMDB_RESPONSES)


CASES = [
    ("tt9000001", 200, body([movie(1)])),
    ("tt9000002", 200, body([movie(2, overview="大醉俠")])),
    ("tt9000003", 200, body()),
    ("tt9000004", 200, body([{"id": 4, "original_title": "No poster", "poster_path": None}])),
    ("tt9000005", 200, body([movie(5), movie(6)])),
    ("tt9000006", 200, body(tvs=[tv(7)])),
    ("tt9000007", 200, body([movie(8)], [tv(9)])),
    ("tt0000010", 500, None),
    ("tt0000011", None, None),
    ("tt0000012", 200, body([movie(12)])[:-20]),
    ("tt0000013", 200, body(persons=[{"id": 13}])),
    ("tt0000014", 200, "null"),
]


def test_records_follow_first_match_rules(spark):
    out = {r.tconst: r for r in responses.normalize_responses(frame(spark, CASES)).collect()}
    assert set(out) == {"tt9000001", "tt9000002", "tt9000004", "tt9000005", "tt9000006", "tt9000007"}
    assert out["tt9000001"].type == "movie" and str(out["tt9000001"].date_release) == "2020-01-05"
    assert out["tt9000002"].overview == "大醉俠"
    assert out["tt9000004"].poster_path is None and out["tt9000004"].date_release is None
    assert out["tt9000004"].type == "movie"
    assert out["tt9000005"].tmdbid == 5
    assert out["tt9000006"].type == "tv" and str(out["tt9000006"].date_release) == "2011-04-17"
    assert out["tt9000006"].original_title == "OS7"
    assert out["tt9000007"].type == "movie"


def test_shapes_and_failures(spark, tmp_path):
    parsed = responses.save_parsed(frame(spark, CASES), str(tmp_path / "parsed"))
    assert set(map(tuple, responses.records(parsed).collect())) == set(
        map(tuple, responses.normalize_responses(frame(spark, CASES)).collect())
    )
    shape = {r.tconst: r for r in responses.document_shape(parsed).collect()}
    assert shape["tt9000007"].parsed and shape["tt9000007"].n_movie == 1 and shape["tt9000007"].n_tv == 1
    for failed in ("tt0000010", "tt0000011", "tt0000012", "tt0000014"):
        assert shape[failed].parsed is False and shape[failed].n_movie is None
    assert shape["tt0000013"].n_person == 1
    failed = {r.tconst: r.body for r in responses.failures(parsed).collect()}
    assert failed == {"tt0000010": None, "tt0000011": None, "tt0000012": CASES[9][2], "tt0000014": "null"}
    # Failures lie in a folder of their own.
    apart = spark.read.parquet(str(tmp_path / "parsed" / "outcome=failed"))
    assert {r.tconst for r in apart.collect()} == set(failed)


def test_no_responses_give_no_results(spark, tmp_path):
    parsed = responses.save_parsed(frame(spark, []), str(tmp_path / "parsed"))
    assert responses.document_shape(parsed).count() == responses.records(parsed).count() == 0


def test_misses_become_tombstones_and_failures_nothing(spark):
    wide = {r.tconst: r for r in responses.widened(frame(spark, CASES)).collect()}
    assert "tt0000010" not in wide and "tt0000012" not in wide
    miss = wide["tt9000003"]
    assert miss.type is None and all(getattr(miss, c) is None for c in schemas.PAYLOAD_COLUMNS)
    assert wide["tt0000013"].type is None


def test_outcomes_use_the_latest_response(spark, tmp_path):
    rows = [("a", 500, None, T0), ("a", 200, body([movie(1)]), T0 + dt.timedelta(days=1)),
            ("b", 200, body([movie(2)]), T0), ("b", 429, None, T0 + dt.timedelta(days=2)),
            ("c", 200, body(), T0), ("d", 200, body(tvs=[tv(3)]), T0)]
    df = spark.createDataFrame(rows, schemas.TMDB_RESPONSES)
    got = {r.tconst: (r.outcome, r.attempts, r.last_status) for r in responses.lookup_outcomes(df, str(tmp_path / "out")).collect()}
    assert got == {"a": ("movie", 2, 200), "b": ("failed", 2, 429), "c": ("miss", 1, 200), "d": ("tv", 1, 200)}


def test_release_dates_are_lenient(spark):
    texts = ["", "2021-02-30", "2020-1-5", "2020-01-05T10", None, "abc", "2019-12-31 extra"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_release_date("t").alias("d")).collect()]
    assert got[:5] == [None, None, dt.date(2020, 1, 5), dt.date(2020, 1, 5), None]
    assert got[5] is None and got[6] == dt.date(2019, 12, 31)


def test_parsing_is_vectorized_builtin(spark):
    plan = responses.normalize_responses(frame(spark, CASES))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEvalPython" not in plan
