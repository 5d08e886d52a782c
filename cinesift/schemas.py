"""Fixed schemas of every input and output table. Types are never inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
_DATE = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TITLE_BASICS = _struct(
    ("tconst", _S), ("titleType", _S), ("primaryTitle", _S), ("originalTitle", _S), ("isAdult", _I),
    ("startYear", _I), ("endYear", _I), ("runtimeMinutes", _I), ("genres", _S),
)
TITLE_RATINGS = _struct(("tconst", _S), ("averageRating", _D), ("numVotes", _L))
TITLE_AKAS = _struct(
    ("titleId", _S), ("ordering", _I), ("title", _S), ("region", _S), ("language", _S),
    ("types", _S), ("attributes", _S), ("isOriginalTitle", _I),
)
TITLE_CREW = _struct(("tconst", _S), ("directors", _S), ("writers", _S))
TITLE_EPISODE = _struct(("tconst", _S), ("parentTconst", _S), ("seasonNumber", _I), ("episodeNumber", _I))
TITLE_PRINCIPALS = _struct(
    ("tconst", _S), ("ordering", _I), ("nconst", _S), ("category", _S), ("job", _S), ("characters", _S),
)
NAME_BASICS = _struct(
    ("nconst", _S), ("primaryName", _S), ("birthYear", _I), ("deathYear", _I),
    ("primaryProfession", _S), ("knownForTitles", _S),
)

ML_RATINGS = _struct(("userId", _L), ("movieId", _L), ("rating", _D), ("timestamp", _L))
ML_LINKS = _struct(("movieId", _L), ("imdbId", _S), ("tmdbId", _L))
ML_MOVIES = _struct(("movieId", _L), ("title", _S), ("genres", _S))
ML_TAGS = _struct(("userId", _L), ("movieId", _L), ("tag", _S), ("timestamp", _L))

TMDB_RESPONSES = _struct(("tconst", _S), ("status", _I), ("body", _S), ("received_at", T.TimestampType()))
RAW_ANSWERS = _struct(("tconst", _S), ("status", _I), ("body", _S))
FETCH_CANDIDATES = _struct(("tconst", _S), ("rating", _D), ("seq", _L))

# The eight public columns of the enrichment store, in their order.
STORE_COLUMNS = [
    "tconst", "type", "date_release", "popularity", "original_language", "overview", "poster_path",
    "date_fetched",
]
# The five payload fields a lookup fills in (type aside).
PAYLOAD_COLUMNS = ["date_release", "popularity", "original_language", "overview", "poster_path"]
TMDB_STORE = _struct(
    ("tconst", _S), ("type", _S), ("date_release", _DATE), ("popularity", _D),
    ("original_language", _S), ("overview", _S), ("poster_path", _S), ("date_fetched", _DATE), ("seq", _L),
)

# Catalog dumps are gzipped TSV files named as the public dumps are.
TSV_SCHEMAS = {
    "title.basics": TITLE_BASICS,
    "title.ratings": TITLE_RATINGS,
    "title.akas": TITLE_AKAS,
    "title.crew": TITLE_CREW,
    "title.episode": TITLE_EPISODE,
    "title.principals": TITLE_PRINCIPALS,
    "name.basics": NAME_BASICS,
}
CSV_SCHEMAS = {"links": ML_LINKS, "ratings": ML_RATINGS, "movies": ML_MOVIES, "tags": ML_TAGS}

TABLE_SCHEMAS = {
    "title_basics": TITLE_BASICS,
    "title_ratings": TITLE_RATINGS,
    "title_akas": TITLE_AKAS,
    "title_crew": TITLE_CREW,
    "name_basics": NAME_BASICS,
    "ml_ratings": ML_RATINGS,
    "ml_links": ML_LINKS,
    "tmdb_responses": TMDB_RESPONSES,
    "tmdb_store": TMDB_STORE,
    "fetch_candidates": FETCH_CANDIDATES,
    "title_episode": TITLE_EPISODE,
    "title_principals": TITLE_PRINCIPALS,
    "ml_tags": ML_TAGS,
}

# Lists in a lookup body, and the field that keeps the text of one that does not parse.
RESULT_LISTS = ("movie_results", "person_results", "tv_results", "tv_episode_results", "tv_season_results")
CORRUPT_FIELD = "_corrupt_body"
