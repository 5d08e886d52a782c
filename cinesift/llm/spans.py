"""Remove passages that repeat earlier text of the corpus.

A passage counts as repeated when a window of `WINDOW` consecutive words starts earlier with the same
words: in a document with a smaller id, or further up in the same one. Every word that such a window
covers is removed; windows are judged on the input, so the first occurrence always stays.

Comparing every window of the corpus would move many times the corpus. Instead:

1. Each window names its *anchor*, the run of `ANCHOR` words in it with the smallest hash. Equal windows
   have equal anchors, and neighbouring windows mostly share theirs, so there are few anchors.
2. An anchor that occurs once in the corpus proves that its windows are unique.
3. Only the other windows are hashed and grouped, which leaves the place of the first one of each kind.
   All others are removed.

Both groupings keep one smallest place per key, combined before the shuffle, so a passage that a third
of all documents share costs no more than any other. Documents are never gathered in pairs.

Null, empty and short texts keep all their words. A row that repeats an id is taken as the same document
listed again: it gets a result of its own, but does not count as an earlier occurrence of itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.llm.words import Words, hash_words, in_pieces, rolling, slices

WINDOW = 20
ANCHOR = 8


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows that lie in one text, the anchor position of each, and anchor hashes."""
    grams = rolling(words.hashes, ANCHOR)
    width = window - ANCHOR + 1
    if len(grams) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), grams
    owner = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    starts = np.arange(len(grams) - width + 1)
    starts = starts[owner[starts] == owner[starts + window - 1]]
    # Smallest hash of each window, its leftmost place on ties: compare growing runs of candidates.
    best = np.arange(len(grams))
    span = 1
    while span < width:
        step = min(span, width - span)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(grams[right] < grams[left], right, left)
        span += step
    return starts, best[starts], grams


def _rows(
    columns: dict[str, pa.DataType], work: Callable[[Words, int, dict], Iterator[tuple]]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Run `work` on the words of every slice of texts and send on the columns it returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            rest = {n: batch.column(n) for n in batch.schema.names if n != "text"}
            for first, texts in slices(batch.column("text").to_pylist()):
                part = {n: c.slice(first, len(texts)) for n, c in rest.items()}
                out = work(hash_words(texts), len(texts), part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(out, columns.values(), strict=True)], names=list(columns)
                )

    return run


def _unpack(places: pa.Array, i: int) -> np.ndarray:
    """Places in one text, stored as a list; none if null."""
    cell = places[i]
    return cell.values.to_numpy(zero_copy_only=False) if cell.is_valid else np.zeros(0, np.int64)


def _flags(places: pa.Array, words: Words) -> np.ndarray:
    """For each word of a slice, whether its place in its text is listed."""
    out = np.zeros(len(words.hashes) + 1, dtype=bool)
    for i, start in enumerate(words.offsets[:-1]):
        listed = _unpack(places, i) + start
        out[listed[listed < words.offsets[i + 1]]] = True
    return out


def _open_windows(words: Words, single: pa.Array, window: int) -> np.ndarray:
    """Starts of the windows whose anchor is not known to be unique."""
    starts, anchor, _ = _anchors(words, window)
    return starts[~_flags(single, words)[anchor]]


def _first_places(rows: DataFrame) -> DataFrame:
    """Per hash, how often it occurs and the first (doc_id, place)."""
    return rows.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "place")).alias("first"))


def _by_document(firsts: DataFrame, name: str) -> DataFrame:
    return (
        firsts.select("first.doc_id", "first.place").groupBy("doc_id").agg(F.collect_list("place").alias(name))
    )


def _attach(docs: DataFrame, places: DataFrame) -> DataFrame:
    found = places.withColumnRenamed("doc_id", "_id")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]), "left").drop("_id")


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """Per document: id, its number of words, how many of them repeat earlier text, and the words kept,
    joined by one blank."""
    if window < ANCHOR:
        raise ValueError(f"a window needs at least {ANCHOR} words")
    base = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def places_of(words: Words, n: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        owner = np.searchsorted(words.offsets, at, side="right") - 1
        return owner, (at - words.offsets[owner]).astype(np.int32)

    def anchors(words: Words, n: int, part: dict) -> tuple:
        _, at, grams = _anchors(words, window)
        at = np.unique(at)
        owner, place = places_of(words, n, at)
        return grams[at].view(np.int64), part["doc_id"].take(pa.array(owner)), place

    def windows(words: Words, n: int, part: dict) -> tuple:
        at = _open_windows(words, part["single"], window)
        owner, place = places_of(words, n, at)
        return rolling(words.hashes, window)[at].view(np.int64), part["doc_id"].take(pa.array(owner)), place

    def kept(words: Words, n: int, part: dict) -> tuple:
        at = _open_windows(words, part["single"], window)
        at = at[~_flags(part["first"], words)[at]]
        edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        edges[at] += 1
        np.subtract.at(edges, at + window, 1)
        gone = np.cumsum(edges)[:-1] > 0
        texts, removed = [], []
        for a, b in zip(words.offsets, words.offsets[1:], strict=False):
            own = ~gone[a:b]
            removed.append(int(b - a - own.sum()))
            ends = zip(words.starts[a:b][own].tolist(), words.ends[a:b][own].tolist(), strict=True)
            texts.append(b" ".join([words.data[s:e] for s, e in ends]).decode())
        return part["doc_id"], np.diff(words.offsets), removed, texts

    keys = {"hash": pa.int64(), "doc_id": pa.int64(), "place": pa.int32()}
    ddl = "hash long, doc_id long, place int"
    found = _first_places(base.mapInArrow(_rows(keys, anchors), ddl))
    single = _attach(base, _by_document(found.where("n = 1"), "single"))
    firsts = _first_places(single.mapInArrow(_rows(keys, windows), ddl))
    return _attach(single, _by_document(firsts, "first")).mapInArrow(
        _rows({"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()}, kept),
        "doc_id long, n_words long, n_removed long, kept string",
    )
