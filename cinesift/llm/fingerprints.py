"""Document fingerprints by one-permutation MinHash.

Every shingle of five words is hashed once. The top bits of the hash choose one of 256 bins, and
each bin keeps its smallest hash. An empty bin copies a filled one, chosen by a fixed random order
of its own (optimal densification). The fingerprint holds the low eight bits of every bin, as
hexadecimal text. Two fingerprints agree in a bin by chance once in 256 times, and `likeness`
corrects for that.

Null and empty texts, or texts of blanks only, have the empty fingerprint: like each other (1), unlike
any other text (0). A text of one to four words is one shingle. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cinesift.llm.ranges import in_descending_order
from cinesift.llm.words import hash_words, in_pieces, mix, rolling, slices

SHINGLE_WORDS = 5
BINS = 256
_BIN_SHIFT = np.uint64(64 - 8)
_CHANCE = 1 / 256
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)

# For each bin, all bins in a random order that is the same everywhere.
_DONORS = np.argsort(mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), axis=1)


def _densify(bins: np.ndarray) -> np.ndarray:
    """Fill empty bins from the first filled bin in their own order; rows without any stay empty."""
    rows, cols = np.nonzero((bins == _NONE) & (bins != _NONE).any(axis=1)[:, None])
    out = bins.copy()
    for step in range(BINS):
        if not len(rows):
            break
        found = bins[rows, _DONORS[cols, step]]
        out[rows, cols] = found
        open_ = found == _NONE
        rows, cols = rows[open_], cols[open_]
    return out


def minhash(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Low bits of every bin (a row of 256 bytes for each text), and which texts have words."""
    packed, filled = [np.zeros((0, BINS), np.uint8)], [np.zeros(0, bool)]
    for _, run in slices(texts):
        w = hash_words(run)
        counts = np.diff(w.offsets)
        shingles = rolling(w.hashes, SHINGLE_WORDS)
        owner = np.repeat(np.arange(len(run)), counts)[: len(shingles)]
        whole = np.arange(len(shingles)) + SHINGLE_WORDS <= w.offsets[1:][owner]
        shingles, owner = shingles[whole], owner[whole]
        for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
            shingles = np.append(shingles, rolling(w.hashes[w.offsets[i] : w.offsets[i + 1]], counts[i]))
            owner = np.append(owner, i)
        bins = np.full(len(run) * BINS, _NONE)
        np.minimum.at(bins, owner * BINS + (shingles >> _BIN_SHIFT).astype(np.int64), shingles)
        packed.append(_densify(bins.reshape(-1, BINS)).astype(np.uint8))
        filled.append(counts > 0)
    return np.concatenate(packed), np.concatenate(filled)


def to_text(packed: np.ndarray, filled: np.ndarray) -> list[str]:
    return [row.tobytes().hex() if some else "" for row, some in zip(packed, filled, strict=True)]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated share of common shingles, 0 to 1, for each pair of rows."""
    equal = (a[0] == b[0]).mean(axis=1)
    share = np.clip((equal - _CHANCE) / (1 - _CHANCE), 0, 1)
    return np.where(a[1] & b[1], share, (~a[1] & ~b[1]).astype(float))


def add_fingerprint(df: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """All rows and columns of `df`, with each text's fingerprint in a column `name` (replaced if it
    exists)."""
    base = df.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            prints = to_text(*minhash(batch.column(text_col).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(prints, pa.string())], names=[*batch.schema.names, name]
            )

    return base.mapInArrow(run, StructType([*base.schema.fields, StructField(name, StringType())]))


def _edited(text: str, following: str) -> str:
    cut = len(text) // 3
    return text[: len(text) - cut] + following[:cut]


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text, an edited copy, and the next text, to see how likeness follows edits.

    Documents are taken by descending id; the last is followed by the first. In the edited copy the
    last third of a text is replaced by as many characters from the start of the next text. Repeated
    ids are taken in the order of their texts, null ids last.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        texts: list[str] = []
        for batch in in_pieces(batches):
            ids += batch.column("doc_id").to_pylist()
            texts += batch.column("text").to_pylist()
            own = len(ids) - sum(batch.column("borrowed").to_pylist())
            n = min(own, len(ids) - 1)
            if n > 0:
                yield compared(ids[:n], texts[: n + 1])
            ids, texts = ids[n:own], texts[n:own]

    def compared(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
        edited = [_edited(a, b) for a, b in zip(texts, texts[1:], strict=False)]
        bits, filled = minhash(texts)
        new = minhash(edited)
        here, following = (bits[:-1], filled[:-1]), (bits[1:], filled[1:])
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.array(ids, pa.int64()),
                "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                "fingerprint": to_text(*here),
                "edited_fingerprint": to_text(*new),
                "near_edited": likeness(here, new),
                "near_next": likeness(here, following),
            }
        )

    return in_descending_order(rows, "doc_id", "text").mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )
