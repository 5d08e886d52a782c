"""Draw the documents that look most like a target collection, by importance resampling.

Features are all runs of one to three words, hashed into buckets. A bucket gains by how much more often the
target uses it than the documents do, and a document's weight is the sum over its features. Seeded noise
turns the weights into a random draw without replacement: the highest sums of weight and noise win, which
favours likely documents without taking only the most typical ones.

The texts of a batch are joined with a mark between them, one regular expression finds the words of all of
them, and the places of the marks tell which runs of words lie within one document. Memory is bounded by a
slice of a batch or, for a longer text, by that text.

Words are runs of digits, letters and all characters beyond ASCII; only A-Z are lower-cased. Null and empty
texts have no features and the weight 0. Repeated rows are scored alike and each counts. Without documents
or without a target the result still has every document, scored by what there is.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.config import shared_dir
from cinesift.llm.words import in_pieces, slices
from cinesift.operators.relational import with_position

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20  # shorter documents are never drawn
SHARE_PERCENT = 5
SEED = 42

_MARK = b"\xff"  # never part of UTF-8
_WORD = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")
_ALL = 0xFFFFFFFF
_STEP = np.array([zlib.crc32(bytes([255 - i])) ^ _ALL ^ 0xFFFFFF for i in range(256)], dtype=np.int64)


def _add_blank(sums: np.ndarray) -> np.ndarray:
    """Checksums after one more blank."""
    inner = sums ^ _ALL
    return _STEP[(inner ^ 32) & 255] ^ (inner >> 8) ^ _ALL


class Features(NamedTuple):
    """All features of some texts: the bucket and the text of each, and the number of words of each text."""

    buckets: np.ndarray
    owners: np.ndarray
    words: np.ndarray


def find_features(texts: Sequence[bytes], buckets: int = BUCKETS) -> Features:
    words = _WORD.findall(_MARK.join([*texts, b""]).lower())
    marks = np.zeros(len(texts), dtype=np.int64)
    at = -1
    for i in range(len(texts)):
        marks[i] = at = words.index(_MARK, at + 1)
    places = np.arange(len(words))
    owners = np.searchsorted(marks, places)
    left = marks[owners] - places  # words from here to the end of the text
    sums = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    found, whose = [sums[left >= 1]], [owners[left >= 1]]
    for n in range(2, LONGEST_RUN + 1):
        ends = words[n - 1 :]
        before = _add_blank(sums[: len(ends)]).tolist()
        sums = np.fromiter(map(zlib.crc32, ends, before), np.int64, len(ends))
        inside = left[: len(ends)] >= n
        found.append(sums[inside])
        whose.append(owners[: len(ends)][inside])
    return Features(np.concatenate(found) % buckets, np.concatenate(whose), np.diff(marks, prepend=-1) - 1)


def count_buckets(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Only sums per task are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in in_pieces(batches):
            for _, texts in slices(batch.column(0).to_pylist()):
                total += np.bincount(find_features(texts, buckets).buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = docs.select(text_col).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for bucket, n in counts.collect():  # at most one row per bucket
        out[bucket] = n
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's frequency in the target to that in the documents, rounded down."""
    buckets = len(raw)
    of_raw, of_target = float(raw.sum() + buckets), float(target.sum() + buckets)
    ratio = lambda s, t: (t + 1.0) * of_raw / ((s + 1.0) * of_target)
    return np.array([math.floor(1000 * math.log(ratio(float(s), float(t)))) for s, t in zip(raw, target, strict=True)])


def noise(id_col: str, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, fixed by seed and id. A null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    part = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(part)))


def weigh(docs: DataFrame, gains: np.ndarray, keep: dict[str, Column], text_col: str = "text") -> DataFrame:
    """The columns `keep` of every document, with `n_words`, `n_features` and `weight`."""
    rows = docs.select(*[c.alias(n) for n, c in keep.items()], F.col(text_col).alias("_text"))
    schema = rows.drop("_text").schema
    for name in ("n_words", "n_features", "weight"):
        schema = schema.add(name, "long")
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            found = [np.zeros((3, 0), dtype=np.int64)]
            for _, texts in slices(batch.column("_text").to_pylist()):
                buckets, owners, words = find_features(texts, len(gains))
                count = np.bincount(owners, minlength=len(texts))
                weight = np.bincount(owners, gains[buckets], len(texts))  # whole numbers, exact below 2^53
                found.append(np.stack([words, count, weight.astype(np.int64)]))
            measured = [pa.array(column) for column in np.concatenate(found, axis=1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *measured], names=names)

    return rows.mapInArrow(run, schema)


def rank_documents(
    docs: DataFrame,
    target: DataFrame,
    keep: dict[str, Column] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    share_percent: int = SHARE_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Every document's id, columns `keep`, `n_words`, `n_features`, `weight`, `score` and `rank`.

    `rank` numbers the drawn documents from 1, best first; ties go to the smaller id, null ids last. It is
    null for the others. Drawn are `share_percent` of the documents with at least `LEAST_WORDS` words.
    """
    gains = bucket_gains(count_buckets(docs, text_col), count_buckets(target, target_text_col))
    shared_dir(docs.sparkSession)
    weighed = weigh(docs, gains, {id_col: F.col(id_col)} | (keep or {}), text_col)
    scored = weighed.withColumn("score", F.col("weight") + noise(id_col, seed)).checkpoint()
    long_enough = F.col("n_words") >= LEAST_WORDS
    placed = with_position(scored.where(long_enough), [F.desc("score"), F.asc_nulls_last(id_col), F.asc("n_features")], "rank")
    drawn = scored.where(long_enough).count() * share_percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    rest = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return placed.select(*scored.columns, rank).union(rest)


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The drawn documents, unchanged. Rows that share id and text are drawn together."""
    text_hash = F.xxhash64(text_col)
    ranked = rank_documents(docs, target, {"_hash": text_hash}, id_col, text_col, **options)
    drawn = ranked.where("rank IS NOT NULL").select(F.col(id_col).alias("_id"), "_hash")
    return docs.join(drawn, F.col(id_col).eqNullSafe(F.col("_id")) & (text_hash == F.col("_hash")), "left_semi")
