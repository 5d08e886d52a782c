"""Rating models on the user-title graph: a regularized bias model, and top-n recommendations.

The model predicts ``mean + user bias + title bias``. Biases are shrunk toward zero by a
regularization count, fitted with a few alternating passes of grouped sums, so fitting is a handful
of aggregations and joins. Unseen users or titles get a zero bias.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesift.config import BROADCAST_KEY_LIMIT
from cinesift.operators.relational import with_position

MIN_RATING, MAX_RATING = 0.5, 5.0


@dataclass
class BiasModel:
    mean: float
    titles: DataFrame
    users: DataFrame
    user: str = "userId"
    title: str = "imdbId"


def _join_titles(df: DataFrame, titles: DataFrame, title: str, n_titles: int, limit: int) -> DataFrame:
    side = titles.withColumnRenamed(title, "_t")
    if n_titles <= limit:
        side = F.broadcast(side)
    return df.join(side, df[title].eqNullSafe(side["_t"]), "left").drop("_t")


def _join_users(df: DataFrame, users: DataFrame, user: str, n_users: int, limit: int) -> DataFrame:
    """Left join of ``users`` on ``user``, broadcast when ``n_users`` is within ``limit`` so the rows
    are not shuffled by user (one user may hold a large share of them)."""
    side = F.broadcast(users) if n_users <= limit else users
    return df.join(side, user, "left")


def fit_biases(
    train: DataFrame,
    reg_title: float | None = 10.0,
    reg_user: float | None = 10.0,
    passes: int = 2,
    user: str = "userId",
    title: str = "imdbId",
    rating: str = "rating",
    limit: int = BROADCAST_KEY_LIMIT,
    prepared: bool = False,
) -> BiasModel:
    """Fit the global mean and shrunk per-title and per-user biases on ``train``. A regularization
    of ``None`` drops that kind of bias (infinite shrinkage). ``prepared`` says ``train`` is already
    materialized with the columns ``user``, ``title`` and ``_r`` (the rating as a double)."""
    rows = train if prepared else prepare(train, user, title, rating)
    first = rows.agg(F.avg("_r"), F.count_distinct(user)).first()
    mean = float(first[0]) if first[0] is not None else (MIN_RATING + MAX_RATING) / 2
    n_users = int(first[1])
    if reg_title is None and reg_user is None:
        titles = rows.select(title).distinct().withColumn("b_i", F.lit(0.0))
        users = rows.select(user).distinct().withColumn("b_u", F.lit(0.0))
        return BiasModel(mean, titles, users, user, title)
    reg_title = 1e300 if reg_title is None else reg_title
    reg_user = 1e300 if reg_user is None else reg_user
    users = None
    titles = None
    n_titles = None
    held: list[DataFrame] = []
    for _ in range(max(1, passes)):
        resid = F.col("_r") - F.lit(mean)
        if users is not None:
            with_u = _join_users(rows, users, user, n_users, limit)
            resid = resid - F.coalesce("b_u", F.lit(0.0))
        else:
            with_u = rows
        titles = (
            with_u.groupBy(title)
            .agg((F.sum(resid) / (F.count(F.lit(1)) + F.lit(reg_title))).alias("b_i"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        held.append(titles)
        if n_titles is None:
            n_titles = titles.count()
        with_t = _join_titles(rows, titles, title, n_titles, limit)
        users = (
            with_t.groupBy(user)
            .agg((F.sum(F.col("_r") - F.lit(mean) - F.coalesce("b_i", F.lit(0.0))) / (F.count(F.lit(1)) + F.lit(reg_user))).alias("b_u"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        held.append(users)
    # Materialize the final tables, then release the earlier passes they were built from.
    titles.count()
    users.count()
    for d in held[:-2]:
        d.unpersist()
    return BiasModel(mean, titles, users, user, title)


def prepare(train: DataFrame, user: str = "userId", title: str = "imdbId", rating: str = "rating") -> DataFrame:
    """Training rows reduced to the three model columns and written once as a checkpoint."""
    return train.select(user, title, F.col(rating).cast("double").alias("_r")).checkpoint(eager=True)


# Regularization pairs (titles, users) tried by the validated fit; (None, None) is the mean alone.
# A candidate is taken only if its gain over the mean exceeds this many standard errors.
MIN_GAIN = 3.0
REG_CANDIDATES = ((10.0, 10.0), (50.0, 50.0), (200.0, 200.0), (None, 50.0), (50.0, None), (None, None))


def fit_validated(
    train: DataFrame,
    time_col: str = "timestamp",
    holdout: float = 0.1,
    candidates: tuple = REG_CANDIDATES,
    user: str = "userId",
    title: str = "imdbId",
    rating: str = "rating",
    limit: int = BROADCAST_KEY_LIMIT,
) -> tuple[BiasModel, dict]:
    """Choose the regularization on the latest ``holdout`` share of ``train`` (by time), then refit
    on all of it. Returns the model and the holdout error of every candidate. The mean alone is used unless a
    candidate's squared error is lower by more than ``MIN_GAIN`` standard errors.

    Every candidate is scored in the same passes: one grouped sum per title, one per user with a
    column per candidate, and one error sum over the held-out rows, so the number of candidates adds
    columns, not jobs. Judging on later ratings mirrors how the model is used; when users and titles
    carry no signal the mean alone wins and the model predicts the training mean.
    """
    split = train.agg(F.percentile_approx(time_col, 1.0 - holdout, 10_000)).first()[0]
    scores: dict = {}
    better: set = set()
    if split is not None:
        early = prepare(train.where(F.col(time_col) < split), user, title, rating)
        late = train.where(F.col(time_col) >= split).select(user, title, F.col(rating).cast("double").alias("_r"))
        mean, n_users = early.agg(F.avg("_r"), F.count_distinct(user)).first()
        if mean is not None:
            stats = early.groupBy(title).agg(F.sum(F.col("_r") - F.lit(mean)).alias("_s"), F.count(F.lit(1)).alias("_n"))
            n_titles = stats.count()
            t_cols = [
                (F.col("_s") / (F.col("_n") + F.lit(rt)) if rt is not None else F.lit(0.0)).alias(f"_bi{j}")
                for j, (rt, _) in enumerate(candidates)
            ]
            tb = stats.select(title, *t_cols).persist(StorageLevel.MEMORY_AND_DISK)
            with_t = _join_titles(early, tb, title, n_titles, limit)
            u_cols = [
                (
                    F.sum(F.col("_r") - F.lit(mean) - F.coalesce(f"_bi{j}", F.lit(0.0))) / (F.count(F.lit(1)) + F.lit(ru))
                    if ru is not None else F.lit(0.0)
                ).alias(f"_bu{j}")
                for j, (_, ru) in enumerate(candidates)
            ]
            ub = with_t.groupBy(user).agg(*u_cols)
            scored = _join_users(_join_titles(late, tb, title, n_titles, limit), ub, user, n_users, limit)
            errs, gains = [], []
            from_mean = F.pow(F.col("_r") - F.lit(mean), 2)
            for j in range(len(candidates)):
                raw = F.lit(mean) + F.coalesce(f"_bu{j}", F.lit(0.0)) + F.coalesce(f"_bi{j}", F.lit(0.0))
                pred = F.least(F.greatest(raw, F.lit(MIN_RATING)), F.lit(MAX_RATING))
                error = F.pow(F.col("_r") - pred, 2)
                errs.append(F.sqrt(F.avg(error)).alias(f"_e{j}"))
                gain = from_mean - error
                gains.append((F.avg(gain) > MIN_GAIN * F.stddev(gain) / F.sqrt(F.count(gain))).alias(f"_g{j}"))
            row = scored.agg(*errs, *gains).first()
            tb.unpersist()
            scores = {c: row[f"_e{j}"] for j, c in enumerate(candidates)}
            better = {c for j, c in enumerate(candidates) if row[f"_g{j}"]}
    valid = {c: v for c, v in scores.items() if c in better}
    best = min(valid, key=lambda c: valid[c]) if valid else (None, None)
    return fit_biases(train, best[0], best[1], user=user, title=title, rating=rating), scores


def predict(model: BiasModel, rows: DataFrame, name: str = "prediction", limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """``rows`` with a prediction clipped to the rating scale."""
    with_t = _join_titles(rows, model.titles, model.title, model.titles.count(), limit)
    with_u = _join_users(with_t, model.users, model.user, model.users.count(), limit)
    raw = F.lit(model.mean) + F.coalesce("b_u", F.lit(0.0)) + F.coalesce("b_i", F.lit(0.0))
    pred = F.least(F.greatest(raw, F.lit(MIN_RATING)), F.lit(MAX_RATING))
    return with_u.withColumn(name, pred).drop("b_u", "b_i")


def rmse(df: DataFrame, truth: str = "rating", prediction: str = "prediction") -> float | None:
    v = df.agg(F.sqrt(F.avg(F.pow(F.col(truth) - F.col(prediction), 2)))).first()[0]
    return None if v is None else float(v)


def recommend(
    model: BiasModel,
    rated: DataFrame,
    n: int = 10,
    limit: int = BROADCAST_KEY_LIMIT,
) -> DataFrame:
    """For every user of ``rated``, up to ``n`` titles they have no row for, best first.

    Titles are ranked once by bias (ties by id); a user's list is the first ``n`` ranks they have not
    rated. Each user's candidate ranks are generated from the front of the ranking, ``window`` at a
    time: users who rated so many of the first ``window`` titles that fewer than ``n`` remain are
    tried again with a window twice as large, until the ranking is exhausted. A user's candidates
    never exceed the window, which is bounded by the number of titles.
    """
    user, title = model.user, model.title
    ranked = with_position(
        model.titles.where(F.col(title).isNotNull()).select(title, "b_i"), [F.desc("b_i"), F.asc(title)], "_rank"
    ).checkpoint(eager=True)
    n_titles = ranked.count()
    if n_titles == 0:
        return rated.sparkSession.createDataFrame([], f"{user} bigint, rank int, {title} string, score double")
    pairs = rated.select(user, title).where(F.col(title).isNotNull()).distinct().checkpoint(eager=True)
    todo = model.users.select(user, "b_u").join(pairs.select(user).distinct(), user, "left_semi")
    results = []
    window = max(2 * n, 16)
    while True:
        window = min(window, n_titles)
        top = ranked.where(F.col("_rank") <= window)
        top_side = F.broadcast(top) if window <= limit else top
        # How many of the first `window` titles each user has rated.
        seen = pairs.join(top_side.select(title), title).groupBy(user).agg(F.count(F.lit(1)).alias("_seen"))
        status = todo.join(seen, user, "left").withColumn("_free", F.lit(window) - F.coalesce("_seen", F.lit(0)))
        done = status.where((F.col("_free") >= n) | F.lit(window >= n_titles)).select(user, "b_u").checkpoint(eager=True)
        cands = (
            done.withColumn("_rank", F.explode(F.sequence(F.lit(1), F.lit(window).cast("bigint"))))
            .join(top_side, "_rank")
        )
        unrated = cands.join(pairs, [user, title], "left_anti")
        results.append(unrated)
        todo = status.where(~((F.col("_free") >= n) | F.lit(window >= n_titles))).select(user, "b_u").checkpoint(eager=True)
        if window >= n_titles or todo.limit(1).count() == 0:
            break
        window *= 2
    picked = results[0]
    for r in results[1:]:
        picked = picked.unionByName(r)
    w = Window.partitionBy(user).orderBy("_rank")
    score = F.lit(model.mean) + F.col("b_u") + F.col("b_i")
    return (
        picked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(user, F.col("rank").cast("int"), title, score.alias("score"))
    )

