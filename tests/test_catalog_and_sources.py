"""Catalog cuts, delimited readers and snapshots on small hand-written inputs."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest

from cinesift import schemas
from cinesift.operators import catalog as cat
from cinesift.sources import delimited


def _titles(spark, rows):
    full = [(t, ty, "T", "T", 0, 2000, None, 90, "Drama") for t, ty in rows]
    return spark.createDataFrame(full, schemas.TITLE_BASICS)


def test_catalog_cuts_follow_type_and_vote_rules(spark):
    basics = _titles(spark, [("a", "movie"), ("b", "movie"), ("c", "movie"), ("d", "movie"), ("e", "tvSeries"),
                             ("f", "tvMiniSeries"), ("g", "tvMovie"), ("h", None)])
    ratings = spark.createDataFrame(
        [("a", 7.0, 50), ("b", 7.0, 49), ("d", 7.0, None), ("e", 7.0, 5), ("f", 7.0, 900), ("g", 7.0, 900), ("h", 7.0, 900)],
        schemas.TITLE_RATINGS,
    )
    rated = cat.rated_titles(basics, ratings)

    def ids(df):
        return sorted(r.tconst for r in df.collect())

    assert ids(cat.catalog_cut(rated, "all")) == ["a", "f"]
    assert ids(cat.catalog_cut(rated, "movies")) == ["a", "b", "d"]
    assert ids(cat.catalog_cut(rated, "series")) == ["e", "f"]
    assert ids(cat.catalog_cut(rated, "movies", min_votes=50)) == ["a"]
    assert "titleType" not in cat.catalog_cut(rated, "movies").columns
    with pytest.raises(ValueError):
        cat.catalog_cut(rated, "shorts")


def test_tsv_reader_keeps_quotes_and_na_and_trims(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    path = os.path.join(folder, "title.basics.tsv.gz")
    lines = [
        "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres",
        'tt0000001\tmovie\t"Unclosed start\t"Unclosed start\t0\t1999\t\\N\t90\tDrama',
        "tt0000002\tmovie\tNA\tNA\t0\t2001\t\\N\tabc\t\\N",
        "tt0000003\tmovie\t  Padded  \t\t0\t\\N\t\\N\t\\N\tComedy,Drama",
    ]
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = {r.tconst: r for r in delimited.read_dump(spark, path, "title.basics").collect()}
    assert len(rows) == 3
    assert rows["tt0000001"].primaryTitle == '"Unclosed start'
    assert rows["tt0000001"].startYear == 1999 and rows["tt0000001"].runtimeMinutes == 90
    assert rows["tt0000002"].primaryTitle == "NA"
    assert rows["tt0000002"].runtimeMinutes is None
    assert rows["tt0000003"].primaryTitle == "Padded"
    assert rows["tt0000003"].originalTitle is None


def test_csv_reader_keeps_leading_zeros(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "links.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("movieId,imdbId,tmdbId\n1,0114709,862\n2,0113497,\n")
    rows = sorted(delimited.read_rating_file(spark, path, "links").collect())
    assert rows[0].imdbId == "0114709" and rows[1].tmdbId is None


def test_top_titles_match_whole_director_text(spark):
    basics = spark.createDataFrame(
        [("t1", "movie", "A", "A", 0, 2000, None, 100, "Drama"), ("t2", "movie", "B", "B", 0, 1980, None, 100, None),
         ("t3", "movie", "C", "C", 0, 2005, None, 40, None), ("t4", "movie", "D", "D", 0, 2010, None, 120, None)],
        schemas.TITLE_BASICS,
    )
    ratings = spark.createDataFrame([("t1", 8.0, 10), ("t2", 8.0, 99)], schemas.TITLE_RATINGS)
    crew = spark.createDataFrame([("t1", "nm1,nm2", None), ("t4", "nm1", "nm3")], schemas.TITLE_CREW)
    names = spark.createDataFrame([("nm1", "Someone", 1950, None, "director", "t4")], schemas.NAME_BASICS)
    out = {r.tconst: r for r in cat.top_titles_with_directors(basics, ratings, crew, names).collect()}
    assert set(out) == {"t1", "t4"}
    assert out["t1"].primaryName is None and out["t1"].n_directors == 2
    assert out["t4"].primaryName == "Someone" and out["t4"].n_directors == 1
