"""Catalog operators: rated titles, the three catalog cuts, feature filters and crew joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.functions.columns import count_list
from cinesift.operators.relational import top_k

TITLE_COLUMNS = [
    "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
    "runtimeMinutes", "genres",
]
RATED_COLUMNS = TITLE_COLUMNS + ["averageRating", "numVotes"]

# Title types of each catalog cut, and the vote floor of the default cut.
CUT_TYPES = {
    "all": ("movie", "tvSeries", "tvMiniSeries"),
    "movies": ("movie",),
    "series": ("tvSeries", "tvMiniSeries"),
}
ALL_MIN_VOTES = 50
CUTS = tuple(CUT_TYPES)


def rated_titles(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles that have a ratings row, with their average rating and vote count. Unrated titles and
    ratings of unknown titles are dropped."""
    return basics.join(ratings, "tconst", "inner").select(*RATED_COLUMNS)


def catalog_cut(rated: DataFrame, cut: str = "all", min_votes: int | None = None) -> DataFrame:
    """One cut of the rated titles.

    ``all``: movies, series and mini-series with at least 50 votes. ``movies``: movies without the
    titleType and endYear columns. ``series``: series and mini-series with every column. The movie
    and series cuts have no vote floor unless ``min_votes`` is given.
    """
    if cut not in CUT_TYPES:
        raise ValueError(f"unknown catalog cut {cut!r}; expected one of {', '.join(CUTS)}")
    if cut == "all" and min_votes is None:
        min_votes = ALL_MIN_VOTES
    cond = F.col("titleType").isin(*CUT_TYPES[cut])
    if min_votes is not None:
        cond = cond & (F.col("numVotes") >= min_votes)
    out = rated.where(cond)
    if cut == "movies":
        out = out.drop("titleType", "endYear")
    return out


def feature_films(basics: DataFrame, min_runtime: int = 50, after_year: int = 1990) -> DataFrame:
    """Movies longer than ``min_runtime`` minutes that started after ``after_year``; both strict."""
    return basics.where(
        (F.col("titleType") == "movie") & (F.col("runtimeMinutes") > min_runtime) & (F.col("startYear") > after_year)
    )


def title_lookup(akas: DataFrame, title_id: str) -> DataFrame:
    """Every alternative title recorded for one id."""
    return akas.where(F.col("titleId") == F.lit(title_id))


PERSON_COLUMNS = ["primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"]


def attach_director(df: DataFrame, names: DataFrame) -> DataFrame:
    """Attach the person whose nconst equals the whole ``directors`` text, so a list of several
    directors matches no one.

    Many titles have no director, and a shuffle join would send every null key to one task. Null
    keys are therefore hashed by their title id instead, and the join condition still requires a
    director, so they spread over all tasks and never match. A hot non-null director is left to the
    adaptive skew-join split (the people side has one row per id).
    """
    people = names.select(F.col("nconst").alias("_nconst"), *PERSON_COLUMNS)
    spread = df.withColumn("_dkey", F.coalesce(F.col("directors"), F.concat(F.lit("\u0000"), F.col("tconst"))))
    cond = (spread["_dkey"] == people["_nconst"]) & spread["directors"].isNotNull()
    return spread.join(people, cond, "left").drop("_dkey", "_nconst")


def crew_with_names(basics: DataFrame, ratings: DataFrame, crew: DataFrame, names: DataFrame) -> DataFrame:
    """Every title with its ratings, crew lists and directing person, nulls where absent."""
    joined = basics.join(ratings, "tconst", "left").join(crew, "tconst", "left")
    return attach_director(joined, names).select(
        "tconst", "titleType", "primaryTitle", "startYear", "averageRating", "numVotes", "directors",
        "writers", *PERSON_COLUMNS,
    )


def most_voted(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-voted rows, unrated last, ties by tconst, with positions 1..k."""
    return top_k(df, k, [F.desc_nulls_last("numVotes"), F.asc("tconst")])


def top_titles_with_directors(
    basics: DataFrame, ratings: DataFrame, crew: DataFrame, names: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` most-voted recent feature films with crew, director details and director count.

    The chosen films' keys are broadcast to the crew and people tables, so neither is shuffled.
    """
    films = feature_films(basics).join(ratings, "tconst", "left")
    top = most_voted(films, k).drop("position").checkpoint()
    # Both sides below have at most one row for each of the k films.
    with_crew = top.join(F.broadcast(crew.join(F.broadcast(top.select("tconst")), "tconst")), "tconst", "left").checkpoint()
    wanted = with_crew.select(F.col("directors").alias("nconst")).dropna().distinct()
    people = names.join(F.broadcast(wanted), "nconst").withColumnRenamed("nconst", "directors")
    joined = with_crew.join(F.broadcast(people), "directors", "left")
    return joined.select(
        "tconst", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear", "runtimeMinutes",
        "genres", "averageRating", "numVotes", "directors", "writers", *PERSON_COLUMNS,
        count_list("directors").alias("n_directors"),
    )


def directors(crew: DataFrame, people: DataFrame) -> DataFrame:
    """Each title's directors in listed order, one row each; empty entries take no position."""
    entries = F.filter(F.split("directors", ","), lambda entry: entry != "")
    listed = crew.select("tconst", F.posexplode(entries).alias("position", "nconst"))
    details = people.select("nconst", "primaryName", "birthYear", "deathYear")
    return listed.join(details, "nconst", "left").select(
        "tconst", (F.col("position") + 1).alias("position"), "nconst", "primaryName", "birthYear", "deathYear"
    )
