"""What each user likes: their taste by genre, and learned factors for users and titles.

For the factors, a rating is explained by the user's own mean and by how the user's factors fit the title's. The factors come from
Spark's alternating least squares, fitted to what the mean leaves over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.config import BROADCAST_KEY_LIMIT, shared_dir
from cinesift.operators.relational import with_position

RANK = 8
ROUNDS = 12
REGULARIZATION = 0.1
MEAN_WEIGHT = 5.0  # ratings at the overall mean that every user's own mean starts from
SLICE_TITLES = 131_072  # titles whose factors are broadcast at once
# Users and titles scored at once: small enough for a processor's cache. The first titles only give a level to start from.
PIECE_USERS, PIECE_TITLES, FIRST_TITLES = 512, 4096, 256


def genre_profile(ratings: DataFrame, links: DataFrame, basics: DataFrame, limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """How much every user watches of each genre and how they rate it, beside their mean over everything.

    A rating counts fully for each genre of its title. Ratings of movies without a title in ``basics`` are left out; those of titles
    without genres count for ``overall_mean`` only. Ratings are summed per user and title first, so that neither a title
    that many rate nor one with many genres multiplies them.
    """
    named = links.select("movieId", F.concat(F.lit("tt"), "imdbId").alias("tconst"))
    genres = F.array_distinct(F.filter(F.split("genres", ","), lambda g: g != "")).alias("genres")
    titles = named.join(basics.select("tconst", genres), "tconst")
    if titles.count() <= limit:
        titles = F.broadcast(titles)
    seen = ratings.select("userId", "movieId", "rating").join(titles, "movieId").groupBy("userId", "tconst", "genres")
    seen = seen.agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    overall = seen.groupBy("userId").agg((F.sum("total") / F.sum("n")).alias("overall_mean"))
    each = seen.select("userId", "n", "total", F.explode("genres").alias("genre")).groupBy("userId", "genre")
    profile = each.agg(F.count("*").alias("n_titles"), F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating"))
    return profile.join(overall, "userId").select("userId", "genre", "n_titles", "n_ratings", "mean_rating", "overall_mean")


@dataclass
class TasteModel:
    factors: ALSModel
    users: DataFrame  # user, user_code, mean, rated: the number of titles
    titles: DataFrame  # title, title_code
    pairs: DataFrame  # user_code, title_code, residual: one row per user and rated title
    user: str
    title: str


def fit_tastes(
    ratings: DataFrame, user: str = "userId", title: str = "imdbId", rating: str = "rating",
    rank: int = RANK, rounds: int = ROUNDS, regularization: float = REGULARIZATION, limit: int = BROADCAST_KEY_LIMIT,
) -> TasteModel:
    """Learn factors from ``ratings``. Repeated ratings of a title by a user count as their mean; rows with a null are left out.

    Users and titles are broadcast to the ratings when their number is within ``limit``.
    """
    shared_dir(ratings.sparkSession)
    once = ratings.select(user, title, F.col(rating).cast("double").alias("_r")).dropna().groupBy(user, title).agg(F.avg("_r").alias("_r"))
    once = once.checkpoint(eager=True)
    overall = once.agg(F.avg("_r")).first()[0] or 0.0
    mean = (F.sum("_r") + F.lit(overall * MEAN_WEIGHT)) / (F.count("*") + F.lit(MEAN_WEIGHT))
    as_code = lambda df, name: df.withColumn(name, F.col(name).cast("int"))
    users = as_code(with_position(once.groupBy(user).agg(mean.alias("mean"), F.count("*").alias("rated")), [F.asc(user)], "user_code"), "user_code")
    titles = as_code(with_position(once.select(title).distinct(), [F.asc(title)], "title_code"), "title_code")
    side = lambda df: F.broadcast(df) if df.count() <= limit else df
    pairs = once.join(side(users), user).join(side(titles), title).select("user_code", "title_code", (F.col("_r") - F.col("mean")).cast("float").alias("residual"))
    pairs = pairs.checkpoint(eager=True)
    als = ALS(
        rank=rank, maxIter=rounds, regParam=regularization, userCol="user_code", itemCol="title_code", ratingCol="residual",
        seed=11, coldStartStrategy="drop", checkpointInterval=4,
    )
    return TasteModel(als.fit(pairs), users, titles, pairs, user, title)


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the row of each."""
    return np.repeat(np.arange(len(column)), pc.list_value_length(column).to_numpy()), pc.list_flatten(column).to_numpy()


def _add_best(users: pa.RecordBatch, slice_of: tuple[np.ndarray, np.ndarray, np.ndarray], n: int) -> pa.RecordBatch:
    """The best ``n`` of every user's titles so far and the unrated ones of a slice: codes, factors and their lengths, longest first.

    ``open`` says whether a title after the slice, with factors no longer than its last, could still be among them.
    """
    codes, factors, lengths = slice_of
    size = len(users)
    own = _flat(users["features"])[1].reshape(size, -1)
    reach = np.linalg.norm(own.astype(float), axis=1) * (1 + 1e-5)  # a little more than exact, as scores are rounded
    (row, title), score = _flat(users["titles"]), _flat(users["scores"])[1]
    rated_row, rated = _flat(users["rated"])

    def nth_score() -> np.ndarray:
        count = np.bincount(row, minlength=size)
        least = np.full(size, -np.inf, np.float32)
        least[count == n] = score[np.cumsum(count)[count == n] - 1]
        return least

    lo, least = 0, nth_score()
    while lo < len(codes) and (reach * lengths[lo] >= least).any():
        hi = min(max(2 * lo, FIRST_TITLES), lo + PIECE_TITLES, len(codes))
        fit = own @ factors[lo:hi].T
        here = (rated >= lo) & (rated < hi)
        fit[rated_row[here], rated[here] - lo] = -np.inf
        if np.isneginf(least).any() and hi - lo > n:
            least = np.maximum(least, np.partition(fit, -n, axis=1)[:, -n])
        new, at = np.divmod(np.flatnonzero(fit >= np.maximum(least, np.finfo(np.float32).min)[:, None]), hi - lo)
        row, title, score = np.append(row, new), np.append(title, codes[lo + at]), np.append(score, fit[new, at])
        order = np.lexsort((title, -score, row))
        order = order[np.arange(len(row)) - np.searchsorted(row[order], row[order]) < n]
        row, title, score = row[order], title[order], score[order]
        lo, least = hi, nth_score()
    ends = np.append(0, np.cumsum(np.bincount(row, minlength=size))).astype(np.int32)
    lists = [pa.ListArray.from_arrays(ends, pa.array(x, t)) for x, t in ((title, pa.int32()), (score, pa.float32()))]
    still_open = pa.array(reach * lengths[-1] >= least)
    return pa.RecordBatch.from_arrays([users["user_code"], users["features"], *lists, still_open], ["user_code", "features", "titles", "scores", "open"])


def recommend_unrated(model: TasteModel, n: int = 10, slice_titles: int = SLICE_TITLES) -> DataFrame:
    """For every user, the ``n`` titles without a rating of theirs that fit best: ``rank`` from 1 and ``score``.

    No fit is above the product of the lengths of the user's and the title's factors. Titles are therefore scored by falling
    length, and a user is done once no title that is left can reach their ``n``-th best. The lists are those of scoring every
    title for every user; few users ever get that far. Each slice of titles is broadcast to the tasks, which hold parts of the users.
    """
    spark = model.users.sparkSession
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    titles = model.factors.itemFactors.select(F.col("id").alias("title_code"), "features", length.alias("length"))
    titles = with_position(titles, [F.desc("length"), F.asc("title_code")], "place")
    none = [F.array().cast(f"array<{t}>").alias(c) for c, t in (("titles", "int"), ("scores", "float"))]
    users = model.factors.userFactors.select(F.col("id").alias("user_code"), "features", *none)
    done = []
    for start in range(0, titles.count(), slice_titles):
        part = titles.where(F.col("place").between(start + 1, start + slice_titles)).withColumn("at", (F.col("place") - start - 1).cast("int"))
        table = part.select("at", "title_code", "features", "length").toArrow().sort_by("at").combine_chunks()
        factors = pc.list_flatten(table["features"]).to_numpy().reshape(len(table), -1)
        shared = spark.sparkContext.broadcast((table["title_code"].to_numpy(), factors, table["length"].to_numpy()))

        def best(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lo in range(0, len(batch), PIECE_USERS):
                    yield _add_best(batch.slice(lo, PIECE_USERS), shared.value, n)

        rated = model.pairs.join(F.broadcast(part.select("title_code", "at")), "title_code").groupBy("user_code").agg(F.collect_list("at").alias("rated"))
        asked = users.join(rated, "user_code", "left").withColumn("rated", F.coalesce("rated", F.array().cast("array<int>")))
        # Few bytes a user, but much work: more tasks than their size asks for.
        asked = asked.repartition(4 * spark.sparkContext.defaultParallelism)
        scored = asked.mapInArrow(best, "user_code int, features array<float>, titles array<int>, scores array<float>, open boolean").checkpoint(eager=True)
        shared.unpersist()
        done.append(scored.where("NOT open").drop("open"))
        users = scored.where("open").drop("open")
        if users.isEmpty():
            break
    for other in done:
        users = users.unionByName(other)
    picked = users.select("user_code", F.posexplode(F.arrays_zip("titles", "scores")).alias("at", "best"))
    picked = picked.select("user_code", (F.col("at") + 1).alias("rank"), F.col("best.titles").alias("title_code"), F.col("best.scores").alias("fit"))
    score = (F.col("mean") + F.col("fit")).cast("double").alias("score")
    return picked.join(model.users, "user_code").join(model.titles, "title_code").select(model.user, "rank", model.title, score)
