"""Token files: documents as token ids, compressed by grammars that allow random access.

Documents are encoded in the order of their ids, each followed by an end id, and packed into blocks of
about `BLOCK_TOKENS` ids. Each block is compressed by Re-Pair: frequent pairs of neighbouring symbols are
replaced by new symbols, again and again, until few pairs repeat or the symbols are used up. A round
replaces many pairs at once, the most frequent first found from the left. No pair contains the end id, so
every document is a whole number of symbols and can be decoded alone.

A token file is a Parquet folder with one row per block:

* `part`, `block`, `before`: ids are ordered by part and block; `before` counts the ids in earlier blocks
  of the part.
* `doc_ids`, `n_tokens`, `ends`: for each document its id, its number of ids with the end id, and the
  symbol after its last one.
* `rules`: pairs of 32-bit symbols; rule i expands symbol `alphabet` + i.
* `lengths`: how many ids each rule expands to (32 bits), to find any id without decoding those before it.
* `symbols`: the compressed ids, of 16 or 32 bits.

Null and empty texts are a lone end id. Null ids come first; rows that repeat an id are ordered by text.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm.known import bytes_of_characters, gather
from cinesift.llm.ranges import id_cuts, range_of, shuffle_parts
from cinesift.llm.words import SLICE_BYTES, by_size

END = 1
BLOCK_TOKENS = 1 << 20
ROUND_PAIRS = 4096
LEAST_REPEATS = 8
LEAST_GAIN = 0.01
_BIN_BITS = 20
_SCHEMA = (
    "part int, block int, before long, doc_ids array<bigint>, n_tokens array<bigint>, ends array<bigint>,"
    " alphabet int, rules binary, lengths binary, symbols binary"
)


# Words of printable Latin-1 characters, and the parts that the tokenizer encodes alone, in lower case.
_LATIN = "^[!-~¡-ÿ]+$"
_PART = "('s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9¹²³¼-¾]|[^ a-z0-9ªµºß-öø-ÿ¹²³¼-¾]+)"
_PART_END = "\0"


class Encoder:
    """Encodes texts with a tokenizer that drops white space, so that each different word of a batch is encoded once.

    Words of Latin characters are cut into parts here and merged by `tiktoken` with the same vocabulary, where
    a zero byte stands for the end of a part. Others go through the tokenizer itself.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.alphabet = self.tokenizer.get_vocab_size()
        byte_of, suffix = bytes_of_characters(), self.tokenizer.model.end_of_word_suffix or ""
        ranks = {}
        for name, i in self.tokenizer.get_vocab(with_added_tokens=True).items():
            letters = name.removesuffix(suffix)
            # A whole word that its own merges do not lead to is never used.
            if letters and all(c in byte_of for c in letters) and (letters == name or len(self.tokenizer.model.tokenize(letters)) == 1):
                ranks[bytes(byte_of[c] for c in letters) + _PART_END.encode() * (letters != name)] = i
        self.merges = Encoding("words", pat_str="[^\\x00 ]*\\x00| ", mergeable_ranks=ranks, special_tokens={})
        self.blank = ranks[b" "]
        self.special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "$^"
        probe = "Überall, ça's (1½) ITS!? x'll.\n d"
        if self.encode(pa.array([probe]))[0].tolist()[:-1] != self.tokenizer.encode(probe, add_special_tokens=False).ids:
            raise ValueError("the tokenizer must work on bytes, mark word ends, ignore case and white space, and keep marks apart")

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of Latin words in a row, and how many belong to each."""
        spaced = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
        parts = pc.replace_substring_regex(pc.utf8_lower(spaced), _PART, rf"\1{_PART_END}")
        ids = np.array(self.merges.encode_ordinary(f"{parts[0]} "), dtype=np.uint32)
        ends = np.flatnonzero(ids == self.blank)
        return np.delete(ids, ends), np.diff(ends, prepend=-1)[: len(words)] - 1

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of ids: all ids, and where those of each word start and how many they are."""
        latin = pc.and_not(pc.match_substring_regex(words, _LATIN), pc.match_substring_regex(words, self.special))
        own, own_sizes = self._merge(words.filter(latin))
        others = words.filter(pc.invert(latin)).to_numpy(zero_copy_only=False).tolist()
        found = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        sizes = np.concatenate([own_sizes, np.fromiter(map(len, found), np.int64, len(found))])
        order = np.argsort(~latin.to_numpy(zero_copy_only=False), kind="stable")
        runs = np.zeros((2, len(words)), dtype=np.int64)
        runs[:, order] = np.cumsum(sizes) - sizes, sizes
        return np.concatenate([own, np.fromiter(chain.from_iterable(found), np.uint32)]), *runs

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, an end id after each, and how many belong to each."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        flat, starts, sizes = self.encode_words(words.dictionary)
        at = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[at])])[np.cumsum(split.value_lengths().to_numpy())]
        return np.insert(gather(flat, starts[at], sizes[at]), ends, END), np.diff(ends, prepend=0) + 1


class Grammar(NamedTuple):
    alphabet: int
    rules: np.ndarray  # rules x 2
    lengths: np.ndarray
    symbols: np.ndarray


def compress(ids: np.ndarray, alphabet: int) -> Grammar:
    """Re-Pair over one block of ids below `alphabet`."""
    most = (1 << 16 if alphabet < 60_000 else 1 << 31) - alphabet
    seq = ids.astype(np.uint32)
    rules = np.zeros((0, 2), np.uint32)
    while len(rules) < most and len(seq) > 1:
        left, right = seq[:-1], seq[1:]
        bins = ((left * np.uint32(0x9E3779B1) ^ right) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - _BIN_BITS)
        ends = np.flatnonzero(seq == END)
        bins[ends[ends < len(bins)]] = bins[ends[ends > 0] - 1] = 1 << _BIN_BITS  # a bin of its own, never replaced
        counts = np.bincount(bins, minlength=(1 << _BIN_BITS) + 1)
        counts[-1] = 0
        room = min(ROUND_PAIRS, most - len(rules))
        top = np.flatnonzero(counts >= LEAST_REPEATS)
        if len(top) > room:
            top = top[np.argpartition(counts[top], -room)[-room:]]
        number = np.full(len(counts), -1, np.int32)
        number[top] = np.arange(len(top))
        which = number[bins]
        at = np.flatnonzero(which >= 0)
        which = which[at]
        # Pairs that share a bin: the first of them is replaced now.
        first = np.zeros(len(top), np.int64)
        first[which[::-1]] = at[::-1]
        kinds = np.stack([left[first], right[first]], axis=1)
        same = (left[at] == kinds[which, 0]) & (right[at] == kinds[which, 1])
        same &= np.bincount(which[same], minlength=len(top))[which] >= LEAST_REPEATS
        at, which = at[same], which[same]
        # Of overlapping pairs, every other one is replaced, from the left.
        fresh = np.diff(at, prepend=-2) != 1
        odd = (np.arange(len(at)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]) % 2 == 1 if len(at) else fresh
        at, which = at[~odd], which[~odd]
        if len(at) < max(LEAST_GAIN * len(seq), 1):
            break
        used = np.bincount(which, minlength=len(top)) > 0
        seq[at] = alphabet + len(rules) + (np.cumsum(used) - 1)[which]
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        seq = seq[keep]
        rules = np.concatenate([rules, kinds[used]])
    narrow = np.uint16 if alphabet + len(rules) <= 1 << 16 else np.uint32
    return Grammar(alphabet, rules, _expansions(alphabet, rules)[2], seq.astype(narrow))


def _expansions(alphabet: int, rules: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What every symbol stands for: runs (start, size) in a row of ids, and the sizes of the rules."""
    flat = np.arange(alphabet, dtype=np.uint32)
    starts, sizes = np.arange(alphabet, dtype=np.int64), np.ones(alphabet, dtype=np.int64)
    done = 0
    while done < len(rules):
        # Rules up to the first that uses one of them can be expanded at once.
        later = np.flatnonzero(rules[done:].max(axis=1) >= alphabet + done)
        end = done + int(later[0]) if len(later) else len(rules)
        parts = rules[done:end].reshape(-1)
        run = gather(flat, starts[parts], sizes[parts])
        own = sizes[parts].reshape(-1, 2).sum(axis=1)
        starts = np.concatenate([starts, len(flat) + np.cumsum(own) - own])
        sizes = np.concatenate([sizes, own])
        flat = np.concatenate([flat, run])
        done = end
    return flat, starts, sizes[alphabet:].astype(np.uint32)


def expand(grammar: Grammar, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids that symbols `first` to `last` stand for."""
    flat, starts, lengths = _expansions(grammar.alphabet, grammar.rules)
    sizes = np.concatenate([np.ones(grammar.alphabet, np.int64), lengths])
    symbols = grammar.symbols[first:last]
    return gather(flat, starts[symbols], sizes[symbols])


def grammar_of(row: dict[str, Any]) -> Grammar:
    """The grammar of a block as read from a token file."""
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    narrow = "<u2" if row["alphabet"] + len(rules) <= 1 << 16 else "<u4"
    return Grammar(row["alphabet"], rules, np.frombuffer(row["lengths"], "<u4"), np.frombuffer(row["symbols"], narrow))


_encoders: dict[str, Encoder] = {}


def _encoder(path: str) -> Encoder:
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def _pack(part: int, block: int, before: int, ids: list[Any], sizes: np.ndarray, tokens: np.ndarray, alphabet: int) -> dict[str, Any]:
    grammar = compress(tokens, alphabet)
    widths = np.concatenate([np.ones(alphabet, np.int64), grammar.lengths])[grammar.symbols]
    ends = np.searchsorted(np.cumsum(widths), np.cumsum(sizes)) + 1
    raw = {n: getattr(grammar, n).astype(getattr(grammar, n).dtype.newbyteorder("<")).tobytes() for n in ("rules", "lengths", "symbols")}
    return {"part": part, "block": block, "before": before, "doc_ids": ids, "n_tokens": sizes, "ends": ends, "alphabet": alphabet} | raw


def write_tokens(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write a token file of all documents. `tokenizer` is the path of a tokenizer file on every machine."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    parts = shuffle_parts(docs)
    rows = rows.withColumn("part", range_of("doc_id", id_cuts(rows, "doc_id", parts)).cast("int"))
    rows = rows.repartitionById(parts, F.col("part")).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
    kinds = {"part": pa.int32(), "block": pa.int32(), "before": pa.int64(), "alphabet": pa.int32()}
    kinds |= dict.fromkeys(("doc_ids", "n_tokens", "ends"), pa.list_(pa.int64())) | dict.fromkeys(("rules", "lengths", "symbols"), pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        part, block, before = 0, 0, 0
        ids, sizes, tokens, held = [], [], [], 0

        def flush() -> pa.RecordBatch:
            row = _pack(part, block, before, ids, np.concatenate(sizes), np.concatenate(tokens), encoder.alphabet)
            return pa.RecordBatch.from_arrays([pa.array([row[n]], kinds[n]) for n in names], names=names)

        for batch in by_size(batches, "text", 4 * SLICE_BYTES):
            part = batch.column("part")[0].as_py()
            new, own = encoder.encode(batch.column("text"))
            ids += batch.column("doc_id").to_pylist()
            sizes.append(own)
            tokens.append(new)
            held += len(new)
            if held >= BLOCK_TOKENS:
                yield flush()
                block, before = block + 1, before + held
                ids, sizes, tokens, held = [], [], [], 0
        if held:
            yield flush()

    names = [c.split()[0] for c in _SCHEMA.split(", ")]
    rows.mapInArrow(run, _SCHEMA).write.option("maxRecordsPerFile", 16).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token file: per document its id, `start` (the number of ids before it), `n_tokens` and
    `ids_crc32`, a checksum of its ids as little-endian 32-bit numbers."""
    blocks = spark.read.schema(_SCHEMA).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b))).collect()
    offsets, total = [], 0
    for part, size in sorted(sizes):
        offsets.append((part, total))
        total += size
    shifted = blocks.join(F.broadcast(spark.createDataFrame(offsets, "part int, offset long")), "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                ids = expand(grammar_of({n: row[n].as_py() for n in ("alphabet", "rules", "lengths", "symbols")})).astype("<u4")
                ends = np.cumsum(row["n_tokens"].values.to_numpy())
                starts = ends - row["n_tokens"].values.to_numpy()
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": row["doc_ids"].values,
                        "start": pa.array(starts + row["before"].as_py() + row["offset"].as_py()),
                        "n_tokens": row["n_tokens"].values,
                        "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)], pa.int64()),
                    }
                )

    return shifted.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
