"""Inputs that earlier lost rows: odd JSON types, unusual file names, repeated streams, other cuts."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from cinesift import schemas
from cinesift.operators import sketches
from cinesift.operators.store import first_per_title
from cinesift.plans import responses
from cinesift.sources import digests

T0 = dt.datetime(2024, 1, 2)

BODIES = {
    "type drift": ('{"movie_results": [{"id": 1, "adult": "no", "vote_count": 12.5}], "person_results": [{"id": "x"}]}', True, "movie", 1),
    "text after": ('{"movie_results": [{"id": 2}]} and more', False, None, None),
    "two objects": ('{"movie_results": [{"id": 3}]}{"tv_results": []}', False, None, None),
    "two with comma": ('{"movie_results": [{"id": 3}]}, {}', False, None, None),
    "null first": ('{"movie_results": [null], "tv_results": [{"id": 4}]}', True, "movie", None),
    "empty object": ("{}", True, None, None),
    "cut off": ('{"movie_results": [{"id": 5}', False, None, None),
    "a list": ("[]", False, None, None),
}


def test_bodies_are_judged_by_their_syntax(spark, tmp_path):
    rows = [(name, 200, body, T0) for name, (body, *_) in BODIES.items()]
    frame = spark.createDataFrame(rows, schemas.TMDB_RESPONSES)
    parsed = {r.tconst: r.parsed for r in responses.document_shape(responses.save_parsed(frame, str(tmp_path / "p"))).collect()}
    assert parsed == {name: ok for name, (_, ok, _, _) in BODIES.items()}
    found = {r.tconst: (r.type, r.tmdbid) for r in responses.first_matches(frame).collect()}
    assert found == {name: (kind, id_) for name, (_, ok, kind, id_) in BODIES.items() if ok}


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_digests_of_names_with_blanks_and_accents(spark, tmp_path, limit):
    folder = tmp_path / "in put"
    folder.mkdir()
    names = ["a b.txt", "é%20ü.txt", "plain.txt"]
    for name in names:
        (folder / name).write_bytes(name.encode())
    found = {r.file_name.rsplit("/", 1)[-1]: r.md5 for r in digests.file_digests(spark, str(folder), limit).collect()}
    assert found == {n: hashlib.md5(n.encode()).hexdigest() for n in names}


def test_blank_manifest_lines_are_reported(spark, tmp_path):
    (tmp_path / "list").write_text("\n")
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a").write_text("a")
    rows = digests.verify_manifest(spark, str(tmp_path / "list"), str(tmp_path / "files")).collect()
    assert [r.status for r in rows] == ["malformed"]
    with pytest.raises(digests.ManifestMismatch, match="1 lines fail"):
        digests.verify_manifest(spark, str(tmp_path / "list"), str(tmp_path / "files"), strict=True)


def test_flat_counts_keep_their_top_values(spark):
    flat = spark.range(30_000).selectExpr("cast(id % 15000 as string) AS title")
    assert {r.n_est for r in sketches.heavy_hitters(flat, "title", 20, counters=15_000).collect()} == {2}
    with pytest.raises(ValueError, match="at most"):
        sketches.heavy_hitters(flat, "title", 20, counters=2_000_000)
