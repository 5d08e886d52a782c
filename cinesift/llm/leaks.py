"""Find test items of benchmarks in training documents, also edited or paraphrased ones.

Rare runs of three words of the items are the seeds: a run is rare if, by the corpus frequency of its
words, it turns up by chance less than once in a hundred million words. Every item also keeps its rarest
quarter of runs, so items of common words have seeds too. Where a seed occurs in a document, the passage
around it is aligned with the whole item, word by word (Smith-Waterman: +1 for a match, -1 for a changed,
missing or additional word). The score is the share of the item's words that the best alignment keeps
after these costs; from `MIN_SCORE` on the document counts as contaminated.

Items of fewer than `MIN_WORDS` words are found by their exact words, if these are rare as a whole; a common
word or two says too little. Case and ASCII punctuation do not matter. In scripts written without blanks every
character is a word. Null and empty texts contain nothing, and repeated rows are searched one by one. Every
document is searched for every item; items are taken in blocks of bounded size, each with one pass over the
documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.llm.words import Words, hash_words, in_pieces, rolling, slices

SEED_WORDS = 3
RARE = 1e-8
MIN_WORDS = 6
MIN_SCORE = 0.5
BLOCK_CHARS = 50_000_000  # of items searched for in one pass

# Han, kana, Thai, Lao, Khmer and Burmese characters, written without blanks between words.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
_PLAIN = bytes(
    32 if 33 <= c <= 47 or 58 <= c <= 64 or 91 <= c <= 96 or 123 <= c <= 126 else c for c in range(256)
)


class Items(NamedTuple):
    """Test items and where their seeds lie. Seeds of equal hash are neighbours in the sorted arrays.

    `short` has the items found by their exact words: their hashes and numbers, by number of words."""

    ids: list[Any]
    words: list[np.ndarray]
    seeds: np.ndarray
    item_of: np.ndarray
    place_of: np.ndarray
    short: dict[int, list[tuple[int, int]]]


def _lowered(texts: list[str | None]) -> list[str]:
    low = [(t or "").lower() for t in texts]
    return [_UNSPACED.sub(r" \1 ", t) if _UNSPACED.search(t) else t for t in low]


def _plain_words(texts: list[bytes]) -> Words:
    return hash_words([t.translate(_PLAIN) for t in texts])


def _split(words: Words) -> list[np.ndarray]:
    return np.split(words.hashes, words.offsets[1:-1])


def word_rates(docs: DataFrame, known: np.ndarray, text_col: str = "text") -> np.ndarray:
    """Share of each of the sorted word hashes `known` among all words of all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(known) + 1, dtype=np.int64)
        for batch in in_pieces(batches):
            for _, texts in slices(_lowered(batch.column(0).to_pylist())):
                found = _plain_words(texts).hashes
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                at[known[at] != found] = len(known)
                counts += np.bincount(at, minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"word": pa.array(seen, pa.int64()), "n": pa.array(counts[seen])})

    found = docs.select(text_col).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(len(known) + 1)
    for r in found:
        counts[r["word"]] = r["n"]
    return np.maximum(counts[:-1], 1) / max(counts.sum(), 1)


def _with_seeds(ids: list[Any], words: list[np.ndarray], known: np.ndarray, rates: np.ndarray) -> Items:
    nothing = np.zeros(0, dtype=np.int64)
    seeds, items, places, short = [nothing.astype(np.uint64)], [nothing], [nothing], defaultdict(list)
    for i, own in enumerate(words):
        chance = np.log(rates[np.searchsorted(known, own)])
        if len(own) < MIN_WORDS:
            if chance.sum() <= np.log(RARE):
                short[len(own)].append((int(rolling(own, len(own))[0]), i))
            continue
        chance = np.convolve(chance, np.ones(SEED_WORDS), "valid")
        rare = np.flatnonzero(chance <= max(np.log(RARE), np.quantile(chance, 0.25)))
        seeds.append(rolling(own, SEED_WORDS)[rare])
        items.append(np.full(len(rare), i))
        places.append(rare)
    order = np.argsort(np.concatenate(seeds), kind="stable")
    return Items(ids, words, *(np.concatenate(x)[order] for x in (seeds, items, places)), dict(short))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Score of the best local alignment, and the position in the passage where it ends."""
    steps = np.arange(len(passage) + 1)
    above = np.zeros(len(passage) + 1, dtype=np.int64)
    best, end = 0, 0
    for word in item:
        here = np.zeros_like(above)
        here[1:] = np.maximum(above[:-1] + np.where(passage == word, 1, -1), above[1:] - 1)
        np.maximum(here, 0, out=here)
        here = np.maximum.accumulate(here + steps) - steps  # words that only the passage has
        top = int(here.argmax())
        if here[top] > best:
            best, end = int(here[top]), top
        above = here
    return best, end


def _search_short(items: Items, words: np.ndarray) -> list[tuple[int, float, int]]:
    found = []
    for n, wanted in items.short.items():
        hashes = np.array([h for h, _ in wanted], dtype=np.uint64)
        grams = rolling(words, n)
        hits = np.flatnonzero(np.isin(grams, hashes))
        first = dict(zip(grams[hits][::-1].tolist(), hits[::-1].tolist(), strict=True))
        found += [(i, 1.0, first[h] + n) for h, i in wanted if h in first]
    return found


def search(items: Items, words: np.ndarray) -> list[tuple[int, float, int]]:
    """Items found in one text: number, score, and the word after the passage. One entry per item."""
    found = _search_short(items, words)
    if not len(items.seeds):
        return found
    grams = rolling(words, SEED_WORDS)
    low = np.searchsorted(items.seeds, grams)
    hits = np.flatnonzero(items.seeds[np.minimum(low, len(items.seeds) - 1)] == grams)
    starts = defaultdict(set)
    for at, first in zip(hits.tolist(), low[hits].tolist(), strict=True):
        k = first
        while k < len(items.seeds) and items.seeds[k] == grams[at]:
            starts[int(items.item_of[k])].add(at - int(items.place_of[k]))
            k += 1
    for i, offsets in sorted(starts.items()):
        item = items.words[i]
        slack = len(item) // 4 + 4
        best, end, last = 0, 0, None
        for start in sorted(offsets):
            if last is not None and start - last <= slack // 2:
                continue  # the passage just aligned holds this one
            last = start
            low_edge = max(0, start - slack)
            score, place = align(item, words[low_edge : start + len(item) + slack])
            if score > best:
                best, end = score, low_edge + place
        if best >= MIN_SCORE * len(item):
            found.append((i, best / len(item), end))
    return found


def item_blocks(docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str, item_text_col: str) -> Iterator[Items]:
    """All test items with their seeds, in blocks small enough to hold in every task."""
    chars = benchmark.agg(F.sum(F.length(item_text_col))).first()[0] or 0
    n = chars // BLOCK_CHARS + 1
    rows = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
    for block in range(n):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(n)) == block).dropDuplicates().orderBy("id", "text").collect()
        texts = [t.encode("utf-8", "replace") for t in _lowered([r["text"] for r in part])]
        worded = [(r["id"], own) for r, own in zip(part, _split(_plain_words(texts)) if part else [], strict=True) if len(own)]
        if worded:
            known = np.unique(np.concatenate([own for _, own in worded]))
            yield _with_seeds([i for i, _ in worded], [own for _, own in worded], known, word_rates(docs, known, text_col))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a test item it contains: `doc_id`, `item_id`, `score` (up to 1) and
    `end_word`, the number of the word after the passage (words without punctuation)."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    doc_type, item_type = (df.schema[c].dataType.simpleString() for df, c in ((docs, id_col), (benchmark, item_col)))
    ddl = f"doc_id {doc_type}, item_id {item_type}, score double, end_word long"
    spark = docs.sparkSession
    out = spark.createDataFrame([], ddl)
    for items in item_blocks(docs, benchmark, text_col, item_col, item_text_col):
        shared = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in in_pieces(batches):
                for first, texts in slices(_lowered(batch.column("text").to_pylist())):
                    found = [(first + i, *hit) for i, own in enumerate(_split(_plain_words(texts))) for hit in search(items, own)]
                    if found:
                        at, item, score, end = zip(*found, strict=True)
                        ids = pa.array([items.ids[i] for i in item])
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("doc_id").take(pa.array(at)), ids, pa.array(score), pa.array(end, pa.int64())],
                            names=["doc_id", "item_id", "score", "end_word"],
                        )

        out = out.union(rows.mapInArrow(run, ddl))
    return out


def remove_leaks(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The documents that contain no test item, unchanged."""
    spark = docs.sparkSession
    for items in item_blocks(docs, benchmark, text_col, item_col, item_text_col):
        shared = spark.sparkContext.broadcast(items)
        text_at = docs.columns.index(text_col)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in in_pieces(batches):
                clean = [
                    not search(shared.value, own)
                    for _, texts in slices(_lowered(batch.column(text_at).to_pylist()))
                    for own in _split(_plain_words(texts))
                ]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
