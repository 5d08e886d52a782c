"""Language identification with a small convolutional network over bytes.

Texts are read in windows of 256 bytes of their lower-cased UTF-8 form. Every byte has a learned vector;
filters over two, three and four neighbouring bytes are applied at every position, each filter keeps its
largest answer in the window, and a softmax layer turns these into language probabilities. The
probabilities of a text are the mean over all its windows, from the first byte to the last.

The network is trained in numpy on at most `SAMPLE_PER_LANGUAGE` labelled texts of each language, chosen
by a hash of their ids, and three windows of each. With many languages each gives fewer texts, at least one,
so that there are about `MOST_WINDOWS` windows. Training has a fixed seed.

Null texts and texts without letters get `und` with score 0. Without any labelled text nothing can be
learned: texts with letters then get a null prediction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.config import shared_dir
from cinesift.llm.words import in_pieces

SAMPLE_PER_LANGUAGE = 600
WINDOWS_PER_TEXT = 3
MOST_WINDOWS = 90_000
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16  # for each width
BYTE_VECTOR = 8
UNKNOWN = "und"

_WIDEST = max(WIDTHS)
_STEP = WINDOW - _WIDEST + 1
_BATCH = 64  # windows scored at once
_SHARES = 64


class Network(NamedTuple):
    languages: list[str]
    vectors: np.ndarray  # BYTE_VECTOR x 256
    filters: np.ndarray  # all filters x (_WIDEST * BYTE_VECTOR); zero beyond a filter's width
    filter_bias: np.ndarray
    weights: np.ndarray  # languages x all filters
    bias: np.ndarray


def cut_windows(text: str) -> np.ndarray:
    """All windows of a text, one per row, overlapping just enough that no byte group is missed."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    n = max(1, -(-(len(raw) - _WIDEST + 1) // _STEP))
    padded = np.full((n - 1) * _STEP + WINDOW, 32, dtype=np.uint8)
    padded[: len(raw)] = raw
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::_STEP]


def _columns(net: Network, windows: np.ndarray) -> np.ndarray:
    """Vectors of the bytes at every position and its followers: (_WIDEST * BYTE_VECTOR) x positions."""
    flat = np.take(net.vectors, windows.reshape(-1), axis=1)
    out = np.empty((_WIDEST, BYTE_VECTOR, flat.shape[1]), dtype=np.float32)
    for k in range(_WIDEST):
        out[k, :, : flat.shape[1] - k] = flat[:, k:]
        out[k, :, flat.shape[1] - k :] = 0
    return out.reshape(_WIDEST * BYTE_VECTOR, -1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=0))
    return e / e.sum(axis=0)


def _answers(net: Network, columns: np.ndarray) -> np.ndarray:
    """Answer of every filter at every position that lies whole in its window."""
    found = (net.filters @ columns).reshape(len(net.filters), -1, WINDOW)
    return found[:, :, :_STEP]


def probabilities(net: Network, windows: np.ndarray) -> np.ndarray:
    """Languages x windows."""
    out = []
    for i in range(0, len(windows), _BATCH):
        pooled = _answers(net, _columns(net, windows[i : i + _BATCH])).max(axis=2)
        hidden = np.maximum(pooled + net.filter_bias[:, None], 0)
        out.append(_softmax(net.weights @ hidden + net.bias[:, None]))
    return np.concatenate(out, axis=1)


def train(texts: Sequence[str], labels: Sequence[str], epochs: int = 6, rate: float = 0.01) -> Network:
    """Fit a network to labelled texts with the Adam rule."""
    random = np.random.default_rng(7)
    languages = sorted(set(labels))
    windows = np.concatenate([cut_windows(t)[:1] for t in texts])
    goal = np.searchsorted(languages, labels)
    total = FILTERS * len(WIDTHS)
    reach = np.repeat(WIDTHS, FILTERS)[:, None] > np.repeat(np.arange(_WIDEST), BYTE_VECTOR)
    draw = lambda *shape: random.normal(0, 0.2, shape).astype(np.float32)
    net = Network(
        languages,
        draw(BYTE_VECTOR, 256),
        draw(total, _WIDEST * BYTE_VECTOR) * reach,
        np.zeros(total, np.float32),
        draw(len(languages), total),
        np.zeros(len(languages), np.float32),
    )
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net[1:]]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), _BATCH):
            picked = order[at : at + _BATCH]
            step += 1
            for p, g, (m, v) in zip(net[1:], _gradients(net, windows[picked], goal[picked], reach), moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def _gradients(net: Network, windows: np.ndarray, goal: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, ...]:
    """Slopes of the mean log loss for every part of the network."""
    n, total = len(windows), len(net.filters)
    columns = _columns(net, windows)
    answers = _answers(net, columns)
    best = answers.argmax(axis=2)
    hidden = np.maximum(np.take_along_axis(answers, best[:, :, None], 2)[:, :, 0] + net.filter_bias[:, None], 0)
    error = _softmax(net.weights @ hidden + net.bias[:, None])
    error[goal, np.arange(n)] -= 1
    error /= n
    back = (net.weights.T @ error) * (hidden > 0)  # filters x windows
    place = best + np.arange(n) * WINDOW
    inputs = columns[:, place.reshape(-1)].reshape(-1, total, n)
    filters = np.einsum("fn,cfn->fc", back, inputs) * reach
    vectors = np.zeros_like(net.vectors)
    to_bytes = (net.filters[:, :, None] * back[:, None, :]).reshape(total, _WIDEST, BYTE_VECTOR, n)
    flat = windows.reshape(-1)
    for k in range(_WIDEST):
        np.add.at(vectors.T, flat[place + k], to_bytes[:, k].transpose(0, 2, 1))
    return vectors, filters, back.sum(axis=1), error @ hidden.T, error.sum(axis=1)


def train_on(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Network | None:
    """Train on a bounded sample of the rows that have a language, a text and letters."""
    rank = F.xxhash64(F.col(id_col).cast("string")).alias("rank")
    lang = F.col(lang_col).cast("string").alias("lang")
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    ranks = usable.select(lang, rank).withColumn("share", F.pmod("rank", F.lit(_SHARES)))
    # First within shares of each language, so that no task sorts what all tasks found of a common one.
    for keys in (["lang", "share"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("rank"))
        ranks = ranks.withColumn("n", place).where(F.col("n") <= SAMPLE_PER_LANGUAGE)
    shared_dir(labelled.sparkSession)
    ranks = ranks.checkpoint()
    languages = max(ranks.select("lang").distinct().count(), 1)
    last = (
        ranks.where(F.col("n") <= max(MOST_WINDOWS // WINDOWS_PER_TEXT // languages, 1))
        .groupBy("lang")
        .agg(F.max("rank").alias("last"))
    )
    start = lambda i: F.pmod(F.xxhash64(F.col("rank"), F.lit(i)), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    picked = (
        usable.select(lang, rank, F.col(text_col).alias("text"))
        .join(F.broadcast(last), "lang")
        .where("rank <= last")
        .select("lang", "rank", F.explode(F.array(*[F.substring("text", start(i), WINDOW) for i in range(WINDOWS_PER_TEXT)])).alias("text"))
        .orderBy("rank", "lang", "text")
        .limit(max(MOST_WINDOWS, WINDOWS_PER_TEXT * languages))
        .collect()
    )
    return train([r["text"] for r in picked], [r["lang"] for r in picked]) if picked else None


def identify(net: Network | None, texts: Sequence[str | None]) -> tuple[list[str | None], list[float]]:
    """The likeliest language of each whole text and its probability."""
    names: list[str | None] = []
    scores: list[float] = []
    for text in texts:
        if text is None or not any(map(str.isalpha, text)):
            names.append(UNKNOWN)
            scores.append(0.0)
        elif net is None:
            names.append(None)
            scores.append(0.0)
        else:
            mean = probabilities(net, cut_windows(text)).mean(axis=1)
            names.append(net.languages[int(mean.argmax())])
            scores.append(float(min(mean.max(), 1)))
    return names, scores


def predict(docs: DataFrame, net: Network | None, keep: dict[str, Column], text_col: str = "text") -> DataFrame:
    """The columns `keep` of every document, with `lang_pred` and `score`."""
    rows = docs.select(*[c.alias(n) for n, c in keep.items()], F.col(text_col).alias("_text"))
    schema = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double")
    columns = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            names, scores = identify(net, batch.column("_text").to_pylist())
            found = [pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], names=columns)

    return rows.mapInArrow(run, schema)


def keep_identified(docs: DataFrame, net: Network | None, text_col: str = "text") -> DataFrame:
    """The documents in a language, unchanged: those without letters go."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            names, _ = identify(net, batch.column(batch.schema.names.index(text_col)).to_pylist())
            yield batch.filter(pa.array([n != UNKNOWN for n in names], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
