"""Titles liked by the same users: the most similar ones of each title, by exact set similarity."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesift.config import BROADCAST_KEY_LIMIT
from cinesift.operators.relational import with_position

# Titles of one user that stand in one row. Longer lists are cut into parts of about this size.
PART_TITLES = 512
# Likes for each block of titles; more likes make more blocks, so that none outgrows its task.
BLOCK_LIKES = 4_000_000
# Pairs that are counted at once.
PIECE_PAIRS = 4_000_000
FOUND = "a int, rank int, b int, common long, score double"


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the length of each list."""
    return pc.list_flatten(column).to_numpy(), pc.list_value_length(column).to_numpy().astype(np.int64)


def common_counts(likes: pa.Table, n_codes: int, piece_pairs: int = PIECE_PAIRS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """How many users every title in ``own`` shares with each title in ``others``, as keys a * n_codes + b and counts.

    All pairs of a title come together and in order, those with itself included. At most about ``piece_pairs`` are
    expanded at once, so a title that very many like takes longer, but not more memory.
    """
    (own, n_own), (others, n_others) = _lists(likes["own"]), _lists(likes["others"])
    order = np.argsort(own, kind="stable")
    row, own = np.repeat(np.arange(len(n_own)), n_own)[order], own[order].astype(np.int64)
    start, length = (np.cumsum(n_others) - n_others)[row], n_others[row]
    cuts = np.flatnonzero(np.diff(np.cumsum(length) // piece_pairs)) + 1
    open_keys = open_counts = np.empty(0, np.int64)
    for lo, hi in zip([0, *cuts], [*cuts, len(own)], strict=True):
        n = length[lo:hi]
        at = np.repeat(start[lo:hi] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        keys, counts = np.unique(np.repeat(own[lo:hi] * n_codes, n) + others[at], return_counts=True)
        if len(open_keys):  # the title that the last piece ended in
            same = np.searchsorted(keys, (open_keys[0] // n_codes + 1) * n_codes)
            merged, place = np.unique(np.concatenate([open_keys, keys[:same]]), return_inverse=True)
            summed = np.bincount(place, np.concatenate([open_counts, counts[:same]])).astype(np.int64)
            keys, counts = np.concatenate([merged, keys[same:]]), np.concatenate([summed, counts[same:]])
        whole = len(keys) if hi == len(own) else np.searchsorted(keys, own[hi - 1] * n_codes)
        yield keys[:whole], counts[:whole]
        open_keys, open_counts = keys[whole:], counts[whole:]


def _best_of_block(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(likes: pa.Table, titles: pa.Table) -> pa.Table:
        codes, sizes = _lists(titles["codes"])[0], _lists(titles["sizes"])[0]
        size = np.zeros(codes.max(initial=0) + 1, np.int64)
        size[codes] = sizes
        found = [[np.empty(0, np.int64)] * 4 + [np.empty(0)]]
        for keys, common in common_counts(likes, len(size)) if len(likes) else ():
            a, b = np.divmod(keys, len(size))
            a, b, common = (x[a != b] for x in (a, b, common))
            score = common / (size[a] + size[b] - common)
            order = np.lexsort((-score, a))  # equal scores stay in the order of b
            rank = np.arange(len(a)) - np.searchsorted(a, a) + 1
            first = order[rank <= n]
            found.append([a[first], rank[rank <= n], b[first], common[first], score[first]])
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c).cast(k) for c, k in zip(columns, kinds, strict=True)], names=["a", "rank", "b", "common", "score"])

    return best


def most_similar(
    likes: DataFrame, user: str = "userId", title: str = "imdbId", n: int = 10, part_items: int = PART_TITLES, limit: int = BROADCAST_KEY_LIMIT
) -> DataFrame:
    """For each title, the ``n`` others whose users overlap most with its own (Jaccard similarity).

    Columns: ``title``, ``rank``, ``other_<title>``, ``common`` and ``score``; ties go to the smaller id. Repeated likes count
    once and rows with a null are left out. Titles that share no user with another have no rows. Nothing is estimated:
    every pair with a common user is counted. Title names are broadcast when their number is within ``limit``.

    Titles are dealt to blocks. A block gets the lists of all users who like one of its titles, so it can count and rank
    all pairs of its titles, and only the best ones leave it. The pairs of a user with very many likes are spread over the blocks.
    """
    spark = likes.sparkSession
    pairs = likes.select(user, title).dropna().distinct()
    titles = with_position(pairs.groupBy(title).agg(F.count("*").alias("size")), [F.asc(title)], "code")
    titles = titles.select(title, "size", F.col("code").cast("int"))  # in the order of the ids
    total = titles.agg(F.count("*").alias("titles"), F.sum("size").alias("likes")).first()
    blocks = max(1, min(total["titles"], max(4 * spark.sparkContext.defaultParallelism, -(-(total["likes"] or 0) // BLOCK_LIKES))))
    side = F.broadcast if total["titles"] <= limit else lambda df: df

    coded = pairs.join(side(titles), title).select(user, "code", F.ceil(F.count("*").over(Window.partitionBy(user)) / part_items).alias("parts"))
    own = coded.groupBy(user, (F.col("code") % blocks).alias("block")).agg(F.collect_list("code").alias("own"))
    others = coded.groupBy(user, F.pmod(F.xxhash64("code"), "parts").alias("part")).agg(F.collect_list("code").alias("others"))
    lists = own.join(others, user).select("block", "own", "others")
    packed = titles.groupBy(F.floor(F.col("code") / 10_000)).agg(F.collect_list("code").alias("codes"), F.collect_list("size").alias("sizes"))
    sizes = packed.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "codes", "sizes")
    # More partitions than blocks, so that few of them get two.
    by_block = [x.repartition(4 * blocks, "block").groupBy("block") for x in (lists, sizes)]
    best = by_block[0].cogroup(by_block[1]).applyInArrow(_best_of_block(n), FOUND)
    named = lambda code, name: side(titles.select(F.col("code").alias(code), F.col(title).alias(name)))
    return best.join(named("a", title), "a").join(named("b", f"other_{title}"), "b").select(title, "rank", f"other_{title}", "common", "score")
