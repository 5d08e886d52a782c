"""The rating log as a bipartite user-title graph: re-keying, degrees and dense-core pruning.

Each rating row is an edge between a user and a catalog title. Degrees count rows, so repeated rows
count every time, and a null title id is one title like any other. Pruning never windows over a key
(one title may hold a large share of all rows): degrees are counted with map-side partial
aggregation and rows are filtered with a semi or anti join against the small table of keys.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.config import BROADCAST_KEY_LIMIT
from cinesift.operators.relational import filter_by_keys

log = logging.getLogger(__name__)

USER, TITLE = "userId", "imdbId"
# Degree threshold of the dense rating set.
DEFAULT_K = 150


def rekey_ratings(ratings: DataFrame, links: DataFrame, links_limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Every rating row with the imdbId and tmdbId of its movie, null when the movie is not linked.

    The link table has one row per movie and does not grow with the rating log; it is broadcast when
    its row count is within ``links_limit``, else the join shuffles and skewed movies are split.
    """
    links = links.select("movieId", "imdbId", "tmdbId")
    if links.count() <= links_limit:
        links = F.broadcast(links)
    return ratings.join(links, "movieId", "left").select(
        "userId", "movieId", "rating", "timestamp", "imdbId", "tmdbId"
    )


def degrees(edges: DataFrame, key: str) -> DataFrame:
    """Rows per value of ``key``; null is its own group."""
    return edges.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def degree_table(edges: DataFrame, user: str = USER, title: str = TITLE) -> DataFrame:
    """Rows per title (side ``title``) and per user (side ``user``), ids as text."""
    t = degrees(edges, title).select(F.lit("title").alias("side"), F.col(title).cast("string").alias("id"), "n")
    u = degrees(edges, user).select(F.lit("user").alias("side"), F.col(user).cast("string").alias("id"), "n")
    return t.unionByName(u)


def min_degree(edges: DataFrame, user: str = USER, title: str = TITLE) -> DataFrame:
    """Least degree over titles, over users, and of both; null when there are no rows."""
    both = degree_table(edges, user, title).agg(
        F.min(F.when(F.col("side") == "title", F.col("n"))).alias("min_title"),
        F.min(F.when(F.col("side") == "user", F.col("n"))).alias("min_user"),
    )
    return both.select("min_title", "min_user", F.least("min_title", "min_user").alias("min_degree"))


@dataclass
class PassResult:
    edges: DataFrame
    removed_keys: int
    kept_keys: int
    rows: int
    degrees: DataFrame
    rows_before: int


def prune_pass(edges: DataFrame, key: str, k: int, limit: int = BROADCAST_KEY_LIMIT) -> PassResult:
    """One pruning pass: drop rows whose ``key`` group has fewer than ``k`` rows.

    The degree table is persisted so that it is aggregated once for both the statistics and the
    filter. The smaller of the removed and the kept key sets drives the join; it is broadcast when
    within ``limit``.
    """
    deg = degrees(edges, key).persist(StorageLevel.MEMORY_AND_DISK)
    stats = deg.agg(
        F.count_if(F.col("n") < k).alias("removed"),
        F.count_if(F.col("n") >= k).alias("kept"),
        F.coalesce(F.sum(F.when(F.col("n") >= k, F.col("n"))), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
    ).first()
    removed, kept, rows = int(stats["removed"]), int(stats["kept"]), int(stats["rows"])
    if removed == 0:
        out = edges
    elif kept == 0:
        out = edges.limit(0)
    elif removed <= kept:
        out = filter_by_keys(edges, deg.where(F.col("n") < k), key, keep=False, n_keys=removed, limit=limit, unique=True)
    else:
        out = filter_by_keys(edges, deg.where(F.col("n") >= k), key, keep=True, n_keys=kept, limit=limit, unique=True)
    return PassResult(out, removed, kept, rows, deg, int(stats["total"]))


# Rounds between checkpoints of the pruned rows. In between, each round's rows are its input filtered
# by the (persisted) degree tables, so a plan never holds more than this many rounds of filters.
CHECKPOINT_EVERY = 3
# Narrowing half a million pairs took longer than it saved.
NARROW_ABOVE = 1_000_000


def _prune(
    edges: DataFrame,
    k: int,
    user: str,
    title: str,
    max_rounds: int | None,
    on_round: Callable[[dict], None] | None,
    limit: int,
    checkpoint_every: int = CHECKPOINT_EVERY,
) -> DataFrame:
    # The input is not checkpointed: the first round re-reads it (a scan and a broadcast join are
    # cheap and deterministic), and its output, usually far smaller, is the first checkpoint.
    current = edges
    held: list[DataFrame] = []
    pending_filters = 0
    rnd = 0
    while max_rounds is None or rnd < max_rounds:
        rnd += 1
        by_title = prune_pass(current, title, k, limit)
        by_user = prune_pass(by_title.edges, user, k, limit)
        held += [by_title.degrees, by_user.degrees]
        info = {
            "round": rnd,
            "rows_before": by_title.rows_before,
            "titles_removed": by_title.removed_keys,
            "users_removed": by_user.removed_keys,
            "rows_after_titles": by_title.rows,
            "rows": by_user.rows,
        }
        log.info("pruning round %(round)d: %(rows)d rows left", info)
        if on_round is not None:
            on_round(info)
        if by_title.removed_keys == 0 and by_user.removed_keys == 0:
            break
        current = by_user.edges
        pending_filters += 1
        if by_user.rows == 0:
            break
        if pending_filters >= checkpoint_every or rnd == 1:
            current = current.checkpoint(eager=True)
            pending_filters = 0
            for d in held:
                d.unpersist()
            held = []
    if pending_filters:
        current = current.checkpoint(eager=True)
    for d in held:
        d.unpersist()
    return current


def k_core(
    edges: DataFrame,
    k: int = DEFAULT_K,
    user: str = USER,
    title: str = TITLE,
    on_round: Callable[[dict], None] | None = None,
    limit: int = BROADCAST_KEY_LIMIT,
) -> DataFrame:
    """The largest set of rows in which every user and every title has at least ``k`` rows.

    Titles and then users are pruned until a round removes nothing; the fixed point does not depend
    on that order. The rows left after the first round, and then every few rounds, are checkpointed
    to the session's checkpoint folder so the plan stays short and a lost executor recomputes only a
    few cheap rounds. ``on_round`` receives the rows left after each round.
    """
    return _prune(edges, k, user, title, None, on_round, limit)


def k_core_bounded(
    edges: DataFrame,
    k: int = DEFAULT_K,
    rounds: int = 3,
    user: str = USER,
    title: str = TITLE,
    on_round: Callable[[dict], None] | None = None,
    limit: int = BROADCAST_KEY_LIMIT,
) -> DataFrame:
    """At most ``rounds`` pruning rounds (titles, then users); the result contains the k-core."""
    return _prune(edges, k, user, title, rounds, on_round, limit)


def grow_core(
    rows: DataFrame,
    k: int = DEFAULT_K,
    user: str = USER,
    title: str = TITLE,
    user_in: str = "user_in",
    title_in: str = "title_in",
    limit: int = BROADCAST_KEY_LIMIT,
) -> DataFrame:
    """The rows that join a k-core that is known already, from all rows outside it.

    ``user_in`` and ``title_in`` say whether a row's user and title are in the core; those stay, whatever happens to
    these rows. All rows of the others lie outside the core, so their degrees can be counted here alone. Without
    anybody in the core this is ``k_core``. Each round's rows are checkpointed; they shrink quickly.
    """
    while True:
        removed = 0
        held = []
        for key, known in ((title, title_in), (user, user_in)):
            few = degrees(rows.where(~F.col(known)), key).where(F.col("n") < k).persist(StorageLevel.MEMORY_AND_DISK)
            held.append(few)
            if n := few.count():
                rows = filter_by_keys(rows, few, key, keep=False, n_keys=n, limit=limit, unique=True)
            removed += n
        if removed:
            rows = rows.checkpoint(eager=True)
        for d in held:
            d.unpersist()
        if not removed:
            return rows


def group_size_filter(edges: DataFrame, key: str = TITLE, k: int = DEFAULT_K, limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Rows whose ``key`` group has at least ``k`` rows; one pruning pass."""
    return prune_pass(edges, key, k, limit).edges


def _round_down(est: Column, ks: Sequence[int] | None) -> Column:
    """The greatest of ``ks`` that is not above an estimate, else 0; without ``ks`` the estimate itself."""
    return est if ks is None else F.greatest(F.lit(0), F.lit(0), *[F.when(est >= k, F.lit(k)) for k in ks]).cast("long")


def _lower(
    pairs: DataFrame, own: str, other: str, others: DataFrame, vertices: DataFrame, small: tuple[bool, bool], ks: Sequence[int] | None
) -> DataFrame:
    """New estimates of one side: the largest h such that h rows lead to neighbours of estimate h or more.

    Rows are first summed per vertex and neighbour's estimate, so a vertex's group is bounded by the number
    of distinct estimates, not by its degree. Neighbours above a vertex's own estimate count as if they were
    equal to it, since it cannot rise; most rows of a vertex are then summed before they cross the network.
    What is known of a vertex joins as rows of its own: ``above`` rows that count at every level up to ``hi``,
    and the level ``lo`` below which it cannot fall. ``small`` says whether ``others`` and ``vertices`` are broadcast.
    """
    near = pairs
    for name, v, few in ((other, others, small[0]), (own, vertices, small[1])):
        v = v.select(F.col("id").alias(name), F.col("est").alias(f"{name}_est"))
        near = near.join(F.broadcast(v) if few else v, name)
    near = near.select(F.col(own).alias("id"), F.least(f"{own}_est", f"{other}_est").alias("level"), "m")
    known = F.inline(F.array(F.struct(F.col("hi").alias("level"), F.col("above").alias("m")), F.struct(F.col("lo").alias("level"), F.col("lo").alias("m"))))
    rows = near.unionByName(vertices.select("*", known), allowMissingColumns=True)
    state = ["lo", "hi", "above"]
    levels = rows.groupBy("id", "level").agg(F.sum("m").alias("m"), *[F.max(c).alias(c) for c in ["est", *state]])
    down = Window.partitionBy("id").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    h = F.max(F.least("level", "reached"))
    return levels.withColumn("reached", F.sum("m").over(down)).groupBy("id").agg(
        F.max("est").alias("old"), _round_down(F.least(F.max("est"), h), ks).alias("est"), *[F.max(c).alias(c) for c in state]
    )


def open_ranges(falls: dict[int, int], top: int) -> list[tuple[int, int]]:
    """The levels that some estimate fell through, as ranges (lo, hi] that do not touch, up to ``top``.

    ``falls`` holds the highest old estimate by new estimate.
    """
    ranges: list[tuple[int, int]] = []
    for new, old in sorted(falls.items()):
        old = min(old, top)
        if ranges and new <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(old, ranges[-1][1]))
        elif new < old:
            ranges.append((new, old))
    return ranges


def _narrow(
    pairs: DataFrame, users: DataFrame, titles: DataFrame, ranges: list[tuple[int, int]], small: tuple[bool, bool]
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Pairs, users and titles that can still change, and the estimates that are final.

    Only pairs with both ends in the same range are kept. Neighbours above a vertex's range count for it
    whatever happens, so they become part of its ``above``; those below it never count again.
    """
    listed = F.inline(F.array(*[F.struct(F.lit(lo).cast("long").alias("lo"), F.lit(hi).cast("long").alias("hi")) for lo, hi in ranges]))
    levels = pairs.sparkSession.range(1).select(listed)
    # At most as many rows as there are different estimates, about the root of the number of ratings.
    levels = F.broadcast(levels.select("lo", "hi", F.explode(F.expr("sequence(lo + 1, hi)")).alias("est")))
    users, titles = (v.select("id", "est", "above").join(levels, "est", "left") for v in (users, titles))
    ends = pairs
    for name, v, few in (("u", users, small[0]), ("t", titles, small[1])):
        v = v.select(F.col("id").alias(f"{name}_id"), F.col("est").alias(f"{name}_est"), F.col("hi").alias(f"{name}_hi"))
        ends = ends.join(F.broadcast(v) if few else v, F.col(name) == F.col(f"{name}_id"))

    def still_open(vertices: DataFrame, own: str, other: str) -> DataFrame:
        more = ends.where(F.col(f"{other}_est") > F.col(f"{own}_hi")).groupBy(F.col(own).alias("_id")).agg(F.sum("m").alias("more"))
        left = vertices.where("hi IS NOT NULL").join(more, F.col("id") == F.col("_id"), "left")
        return left.select("id", "est", "lo", "hi", (F.col("above") + F.coalesce("more", F.lit(0))).alias("above"))

    final = _both_sides(users.where("hi IS NULL"), titles.where("hi IS NULL")).checkpoint(eager=True)
    kept = ends.where("u_hi = t_hi").select("u", "t", "m").checkpoint(eager=True)
    open_users = still_open(users, "u", "t").checkpoint(eager=True)
    return kept, open_users, still_open(titles, "t", "u").checkpoint(eager=True), final


def _both_sides(users: DataFrame, titles: DataFrame) -> DataFrame:
    sides = (("user", users), ("title", titles))
    u, t = (v.select(F.lit(s).alias("side"), "id", F.col("est").alias("core")) for s, v in sides)
    return u.unionByName(t)


def core_numbers(
    edges: DataFrame,
    user: str = USER,
    title: str = TITLE,
    max_iterations: int | None = None,
    limit: int = BROADCAST_KEY_LIMIT,
    narrow_above: int = NARROW_ABOVE,
) -> DataFrame:
    """For every user and title, the greatest k whose k-core still contains it (its core number).

    Every estimate starts at the degree and is lowered to the h-index of its neighbours' estimates, counting
    each row, until no title's estimate changes. Users are updated first, then titles from the new users.

    If no title fell through level k in an iteration, the vertices at k or above are the k-core. So a vertex
    whose estimate is such a level is final, and the others can only fall within the range of levels around
    them that are still crossed. Every few iterations the pairs are narrowed to those with both ends in one
    range: late iterations read only the part of the graph that can still change. Once no more than
    ``narrow_above`` pairs are left, reading them costs less than narrowing them, so they stay as they are.

    Vertex tables within ``limit`` are broadcast to the pairs, and only sums per vertex and estimate cross the
    network, combined map-side. A null user or title is one vertex like any other. Vertices are numbered first, as
    every iteration joins on them.
    """
    pairs, named, small = _numbered(edges, user, title, limit)
    out = _core_levels(pairs, named, small, None, max_iterations, narrow_above)
    names = [v.select(F.lit(s).alias("side"), "id", F.col("name").cast("string").alias("name")) for s, v in zip(("user", "title"), named, strict=True)]
    return out.join(names[0].unionByName(names[1]), ["side", "id"]).select("side", F.col("name").alias("id"), "core")


def _numbered(edges: DataFrame, user: str, title: str, limit: int) -> tuple[DataFrame, list[DataFrame], tuple[bool, bool]]:
    """Rows per pair of numbered vertices (u, t, m), the users and titles (name, est: the degree, id), and whether each are few."""
    named = [
        edges.groupBy(F.col(side).alias("name")).agg(F.count(F.lit(1)).alias("est")).withColumn("id", F.monotonically_increasing_id()).checkpoint(eager=True)
        for side in (user, title)
    ]
    small = named[0].count() <= limit, named[1].count() <= limit
    pairs = edges.select(F.col(user).alias("_user"), F.col(title).alias("_title"))
    for name, number, v, few in zip(("_user", "_title"), ("u", "t"), named, small, strict=True):
        v = v.select(F.col("name").alias("_name"), F.col("id").alias(number))
        pairs = pairs.join(F.broadcast(v) if few else v, F.col(name).eqNullSafe(F.col("_name"))).drop("_name", name)
    return pairs.groupBy("u", "t").agg(F.count(F.lit(1)).alias("m")).checkpoint(eager=True), named, small


def _core_levels(
    pairs: DataFrame, named: list[DataFrame], small: tuple[bool, bool], ks: Sequence[int] | None, max_iterations: int | None, narrow_above: int
) -> DataFrame:
    """Core numbers by side and number of the vertex, rounded down to one of ``ks`` or 0 if these are given.

    Estimates are then rounded in every iteration. They fall from one of ``ks`` to the next, so there are fewer iterations,
    and a vertex has at most one sum for each of ``ks``.
    """
    unknown = [F.lit(0).cast("long").alias("lo"), F.lit(2**62).alias("hi"), F.lit(0).cast("long").alias("above")]
    users, titles = (v.select("id", _round_down(F.col("est"), ks).alias("est"), *unknown) for v in named)
    n_pairs = pairs.count()
    final: list[DataFrame] = []
    held: list[DataFrame] = []
    it = 0
    while max_iterations is None or it < max_iterations:
        it += 1
        users = _lower(pairs, "u", "t", titles, users, small[::-1], ks).persist(StorageLevel.MEMORY_AND_DISK)
        titles = _lower(pairs, "t", "u", users, titles.drop("old"), small, ks).persist(StorageLevel.MEMORY_AND_DISK)
        held += [users, titles]
        fell = titles.where("est < old").groupBy("est").agg(F.max("old").alias("old"))
        falls = {r["est"]: r["old"] for r in fell.collect()}
        log.info("core numbers iteration %d: titles fell to %d levels", it, len(falls))
        if not falls:
            break
        users, titles = users.drop("old"), titles.drop("old")
        if it % CHECKPOINT_EVERY == 0:
            if n_pairs > narrow_above:
                top = users.select("est").unionByName(titles.select("est")).agg(F.max("est")).first()[0]
                pairs, users, titles, done = _narrow(pairs, users, titles, open_ranges(falls, top), small)
                n_pairs = pairs.count()
                final.append(done)
            else:
                users, titles = users.checkpoint(eager=True), titles.checkpoint(eager=True)
            for d in held:
                d.unpersist()
            held = []
    out = _both_sides(users, titles).checkpoint(eager=True)
    for d in held:
        d.unpersist()
    for done in final:
        out = out.unionByName(done)
    return out


def _at_or_above(levels: DataFrame, ks: list[int], name: str) -> DataFrame:
    """For each k of ``ks``, the sum of ``n`` over levels at or above k.

    Each level is put in the bucket of the greatest k not above it, the buckets are summed, and a
    running sum from the top bucket down gives the answer; nothing is joined pair by pair.
    """
    bucket = None
    for k in sorted(ks, reverse=True):
        cond = F.col("level") >= F.lit(k)
        bucket = F.when(cond, F.lit(k)) if bucket is None else bucket.when(cond, F.lit(k))
    spark = levels.sparkSession
    per_bucket = levels.groupBy(bucket.alias("k")).agg(F.sum("n").alias("_n")).where(F.col("k").isNotNull())
    thresholds = spark.createDataFrame([(int(k),) for k in ks], "k int")
    w = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
    # One row per threshold.
    return (
        thresholds.join(F.broadcast(per_bucket), "k", "left")
        .withColumn(name, F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(w).cast("bigint"))
        .select("k", name)
    )


def k_core_sweep(
    edges: DataFrame,
    ks: tuple[int, ...] = (10, 20, 50, 100, 150, 200),
    user: str = USER,
    title: str = TITLE,
    limit: int = BROADCAST_KEY_LIMIT,
) -> DataFrame:
    """Rows, users and titles of the k-core for every k in ``ks``.

    The k-core is the set of rows whose user and title both have core number at least k, so one core
    decomposition, as fine as ``ks``, answers every threshold: a row's level is the smaller core number of its two ends,
    a vertex's level is its own core number, and each k counts what lies at or above it.
    """
    ks = sorted({int(k) for k in ks})
    pairs, named, small = _numbered(edges, user, title, limit)
    cores = _core_levels(pairs, named, small, ks, None, NARROW_ABOVE).checkpoint(eager=True)
    row_levels = pairs
    for side, number, few in zip(("user", "title"), ("u", "t"), small, strict=True):
        v = cores.where(F.col("side") == side).select(F.col("id").alias(number), F.col("core").alias(f"_{number}"))
        row_levels = row_levels.join(F.broadcast(v) if few else v, number)
    row_levels = row_levels.groupBy(F.least("_u", "_t").alias("level")).agg(F.sum("m").alias("n"))
    vertex_levels = cores.groupBy("side", F.col("core").alias("level")).agg(F.count(F.lit(1)).alias("n"))
    rows = _at_or_above(row_levels, ks, "rows")
    users = _at_or_above(vertex_levels.where(F.col("side") == "user").drop("side"), ks, "users")
    titles = _at_or_above(vertex_levels.where(F.col("side") == "title").drop("side"), ks, "titles")
    return rows.join(users, "k").join(titles, "k").select(F.col("k").cast("int"), "rows", "users", "titles")
