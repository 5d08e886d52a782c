"""Align the tokens of two tokenizers: which tokens cover the same bytes, and which pairs go together.

Both tokenizers read a blank and the text. Where a token of each ends at the same byte, a group ends; within
a group, two tokens are linked if their bytes overlap. A pair of ids counts in how many documents it is
linked, over all documents.

Equal texts are aligned once: documents are shuffled by their full text and counted, pair counts are weighted
with the number of copies, and the measures go back to the documents by a digest of the text. Texts are dealt
to blocks. A block asks for the counts of the pairs that it holds, so the table of all pairs is never sent
to anybody whole, and a pair that every text has is asked for once per block.

Neither tokenizer joins a blank to the characters before it, so a group never goes on after a blank that
follows another character. Texts are cut there, and the parts, mostly words, are aligned once per process while
they are common (`known`).

Null and empty texts, and texts whose tokens do not spell them (a character that one tokenizer replaces),
have no tokens: all their measures are 0. Repeated rows each count as a document.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.config import scratch_path
from cinesift.llm.known import Known, Runs, bytes_of_characters
from cinesift.llm.words import by_size

BLOCK_PAIRS = 1 << 21
_ID_BITS = 20  # of a token id

_BLANK = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
_MORE_SPACE = re.compile(r"\s ")
_MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def cut_at_blanks(text: str) -> list[str]:
    """The text without the blanks that follow another character and precede one, cut there."""
    if text[:1] == " " or text[-1:] == " " or _MORE_SPACE.search(text):
        return _BLANK.split(text)
    return text.split(" ")


class Pair(NamedTuple):
    """The tokens of two tokenizers for one part of a text."""

    groups: str
    n_groups: int
    links: list[int]


def align(a: Sequence[int], b: Sequence[int], a_bytes: Sequence[bytes], b_bytes: Sequence[bytes]) -> Pair:
    """Groups and links of two token lists that spell the same bytes. A link holds id a, then id b in `_ID_BITS`."""
    groups, links = [], []
    i = j = first_a = first_b = 0
    end_a, end_b = len(a_bytes[a[0]]), len(b_bytes[b[0]])
    while True:
        links.append(a[i] << _ID_BITS | b[j])
        if end_a < end_b:
            i += 1
            end_a += len(a_bytes[a[i]])
        elif end_b < end_a:
            j += 1
            end_b += len(b_bytes[b[j]])
        else:
            i, j = i + 1, j + 1
            groups.append(f"{','.join(map(str, a[first_a:i]))}|{','.join(map(str, b[first_b:j]))}")
            if i == len(a):
                return Pair(";".join(groups), len(groups), links)
            first_a, first_b = i, j
            end_a += len(a_bytes[a[i]])
            end_b += len(b_bytes[b[j]])


class Aligner(Known):
    """Aligns texts with a byte-level tokenizer (a) and one of pieces (b)."""

    def __init__(self, a_path: str, b_path: str) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer, pre_tokenizers

        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True  # their names in a text are plain text
        self.b = SentencePieceProcessor(model_file=b_path)
        byte_of = bytes_of_characters()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(byte_of[c] for c in n) if all(c in byte_of for c in n) else n.encode() for n in names]
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.b.get_piece_size())
        ]
        self.groups: list[str] = []
        self.links = Runs(np.int64)
        self.counts = np.zeros((4, 0), dtype=np.int64)  # n_a, n_b, n_groups, and 1 if the tokens do not spell the part

    def learn(self, keys: list[str]) -> None:
        all_a = [e.ids for e in self.a.encode_batch_fast([f" {k}" for k in keys], add_special_tokens=False)]
        all_b = self.b.encode(keys, num_threads=1)
        found, counts = [], []
        for key, a, b in zip(keys, all_a, all_b, strict=True):
            raw = f" {key}".encode()
            spelled = b"".join(map(self.a_bytes.__getitem__, a)) == raw == b"".join(map(self.b_bytes.__getitem__, b))
            pair = align(a, b, self.a_bytes, self.b_bytes) if spelled else Pair("", 0, [])
            found.append(pair)
            counts.append((len(a), len(b), pair.n_groups, not spelled))
        self.groups += [p.groups for p in found]
        sizes = np.array([len(p.links) for p in found], dtype=np.int64)
        self.links.add(np.fromiter(chain.from_iterable(p.links for p in found), np.int64, int(sizes.sum())), sizes)
        self.counts = np.concatenate([self.counts, np.array(counts, dtype=np.int64).T], axis=1)

    def keep(self, places: np.ndarray) -> None:
        self.groups = [self.groups[i] for i in places.tolist()]
        self.links.keep(places)
        self.counts = self.counts[:, places]

    def held(self) -> int:
        return len(self.links.flat)

    def measure(self, texts: Sequence[str]) -> pa.RecordBatch:
        """Per text: `_MEASURES`, `groups_sha256`, and its different links with how often each occurs."""
        cut = [cut_at_blanks(t) if t else [] for t in texts]
        at = self.find(list(chain.from_iterable(cut)))
        ends = np.cumsum([0, *map(len, cut)])
        sums = np.concatenate([np.zeros((4, 1), np.int64), np.cumsum(self.counts[:, at], axis=1)], axis=1)
        counts = np.diff(sums[:, ends], axis=1)
        fits = counts[3] == 0
        places, names = at.tolist(), self.groups
        digests = [
            hashlib.sha256(";".join([names[p] for p in places[first:last]]).encode()).hexdigest() if ok and last > first else ""
            for first, last, ok in zip(ends.tolist(), ends[1:].tolist(), fits.tolist(), strict=False)
        ]
        owners = np.repeat(np.arange(len(texts)), np.diff(ends))
        at, owners = at[fits[owners]], owners[fits[owners]]
        kinds, times = np.unique(np.repeat(owners, self.links.sizes[at]) << 2 * _ID_BITS | self.links.at(at), return_counts=True)
        edges = pa.array(np.searchsorted(kinds >> 2 * _ID_BITS, np.arange(len(texts) + 1)), pa.int32())
        n_a, n_b, n_groups = counts[:3] * fits
        columns = [pa.array(x) for x in (n_a, n_b, n_groups, n_a + n_b - n_groups)]
        columns += [pa.array(digests, pa.string())]
        columns += [pa.ListArray.from_arrays(edges, pa.array(x)) for x in (kinds & (1 << 2 * _ID_BITS) - 1, times.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names=[*_MEASURES, "groups_sha256", "pairs", "times"])


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(a_path: str, b_path: str) -> Aligner:
    if (a_path, b_path) not in _aligners:
        _aligners[a_path, b_path] = Aligner(a_path, b_path)
    return _aligners[a_path, b_path]


def align_texts(texts: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Measures and links of each row of `text` and `copies`, dealt to blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_path, b_path)
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in by_size(batches, "text"):
            found = aligner.measure(batch.column("text").to_pylist())
            own = [pa.array(np.full(batch.num_rows, block)), batch.column("text_md5"), batch.column("copies")]
            yield pa.RecordBatch.from_arrays([*own, *found.columns], names=["block", "text_md5", "copies", *found.schema.names])
            held += len(found.column("pairs").values)
            if held >= BLOCK_PAIRS:
                block, held = block + 1, 0

    schema = "block long, text_md5 string, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    return texts.mapInArrow(run, f"{schema}, pairs array<bigint>, times array<bigint>")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """For each block and pair in it: `n`, the documents that hold the pair linked, and `best`, whether no other
    pair of the same id of a has more."""
    held = aligned.select("block", "copies", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.sum("copies").alias("n"))
    totals = held.groupBy("pair").agg(F.sum("n").alias("n"))
    of_a = Window.partitionBy(F.shiftright("pair", _ID_BITS))  # at most one row per id of b
    totals = totals.withColumn("best", F.col("n") == F.max("n").over(of_a))
    return held.drop("n").join(totals, "pair")


def _add_counts(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """The measures of a block's texts, with those that need the counts of pairs."""
    texts = texts.combine_chunks()
    pairs = counts.column("pair").to_numpy()
    order = np.argsort(pairs)
    n, best = counts.column("n").to_numpy()[order], counts.column("best").to_numpy()[order]
    lists = texts.column("pairs").combine_chunks()
    at = np.searchsorted(pairs[order], lists.flatten().to_numpy())
    times = texts.column("times").combine_chunks().flatten().to_numpy()
    edges = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    total = lambda values: pa.array(np.diff(np.concatenate([[0], np.cumsum(values * times)])[edges]).astype(np.int64))
    columns = [texts.column(c) for c in ("text_md5", *_MEASURES)]
    columns += [total(best[at]), total(n[at]), texts.column("groups_sha256")]
    return pa.table(columns, names=["text_md5", *_MEASURES, "n_best", "count_sum", "groups_sha256"])


def align_documents(docs: DataFrame, a_path: str, b_path: str, keep: dict[str, Column] | None = None, text_col: str = "text") -> DataFrame:
    """The columns `keep` of every document (or all, as `row`) with its measures.

    These are `n_a` and `n_b` (tokens), `n_groups`, `n_links`, `n_best` (links whose pair counts most among
    those of its first id), `count_sum` (over links) and `groups_sha256` (of the groups written as in
    `a1,a2|b1;a3|b2,b3`). `a_path` and `b_path` are tokenizer files on every machine.
    """
    spark = docs.sparkSession
    texts = docs.where(F.length(text_col) > 0).groupBy(F.col(text_col).alias("text")).agg(F.count("*").alias("copies"))
    path = scratch_path(spark, "aligned")
    align_texts(texts.withColumn("text_md5", F.md5("text")), a_path, b_path).write.parquet(path)
    aligned = spark.read.parquet(path)
    longs = ", ".join(f"{m} long" for m in (*_MEASURES, "n_best", "count_sum"))
    measured = (
        aligned.drop("copies")
        .groupBy("block")
        .cogroup(count_pairs(aligned).withColumnRenamed("block", "of").groupBy("of"))
        .applyInArrow(_add_counts, f"text_md5 string, {longs}, groups_sha256 string")
    )
    kept = [c.alias(n) for n, c in (keep or {"row": F.struct("*")}).items()]
    rows = docs.select(F.struct(*kept).alias("_kept"), F.md5(text_col).alias("text_md5"))
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in (*_MEASURES, "n_best", "count_sum")]
    return rows.join(measured, "text_md5", "left").select("_kept.*", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
