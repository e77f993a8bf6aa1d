"""The language of texts, told by a small convolutional network over their bytes.

Filters of several widths slide over windows of fixed length; the strongest
response of each filter in a window goes to a softmax over the languages.  The
windows of a text cover all of it, and their results are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import columns, id_and_text, pieces, record_batch

# Labelled texts used for training, the first in hash order, and the length of
# the excerpt taken from each at a place that depends on its id; both bound
# what the driver holds.
TRAINING_DOCS = 6_000
WINDOW = 256
UNKNOWN = "und"

_WIDTHS = (2, 3, 4)
_FILTERS = 16
_EPOCHS = 8
_BATCH = 64
# Windows whose responses are held at once.
_WINDOWS_AT_ONCE = 256

_LANGUAGES = columns("doc_id long, lang_pred string, score double")


@dataclass
class LanguageModel:
    """Filters as a table per width, place and byte; softmax weights; language names."""

    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    names: list[str]

    def __post_init__(self) -> None:
        # Responses to pairs of bytes, so that a filter of width 4 takes two lookups.
        self.pairs = [
            [(f[i][:, None] + f[i + 1][None, :]).reshape(-1, _FILTERS) for i in range(0, len(f) - 1, 2)] for f in self.filters
        ]

    def features(self, windows: np.ndarray) -> np.ndarray:
        """Strongest response of each filter in each window."""
        duo = windows[:, :-1].astype(np.int32) << 8 | windows[:, 1:]
        out = []
        for filters, pairs in zip(self.filters, self.pairs):
            width = len(filters)
            n = windows.shape[1] - width + 1
            total = pairs[0].take(duo[:, :n], axis=0)
            for i, table in enumerate(pairs[1:], 1):
                total += table.take(duo[:, 2 * i : 2 * i + n], axis=0)
            if width % 2:
                total += filters[-1].take(windows[:, width - 1 :], axis=0)
            out.append(total.max(axis=1))
        return np.maximum(np.concatenate(out, axis=1) + self.bias, 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        logits = np.pad(self.features(windows), ((0, 0), (0, 1)), constant_values=1) @ self.weights
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit(windows: np.ndarray, labels: np.ndarray, names: list[str]) -> LanguageModel:
    """Train on windows and the numbers of their languages, by Adam on the cross-entropy."""
    rng = np.random.default_rng(0)
    sizes = np.cumsum([0, *(w * 256 * _FILTERS for w in _WIDTHS), len(_WIDTHS) * _FILTERS, (len(_WIDTHS) * _FILTERS + 1) * len(names)])
    values = (0.1 * rng.normal(size=sizes[-1])).astype(np.float32)
    parts = np.split(values, sizes[1:-1])
    filters = [p.reshape(w, 256, _FILTERS) for p, w in zip(parts, _WIDTHS)]
    bias, weights = parts[-2], parts[-1].reshape(-1, len(names))
    share = np.bincount(labels, minlength=len(names)) / max(1, len(labels))
    first, second, step = np.zeros_like(values), np.zeros_like(values), 0
    for _ in range(_EPOCHS):
        for rows in np.array_split(rng.permutation(len(windows)), len(windows) // _BATCH + 1):
            x, y = windows[rows], labels[rows]
            peaks, at = [], []
            for f in filters:
                n = x.shape[1] - len(f) + 1
                response = sum(f[i].take(x[:, i : i + n], axis=0) for i in range(len(f)))
                at.append(response.argmax(axis=1))
                peaks.append(response.max(axis=1))
            hidden = np.maximum(np.concatenate(peaks, axis=1) + bias, 0)
            full = np.pad(hidden, ((0, 0), (0, 1)), constant_values=1)
            odds = np.exp(full @ weights)
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(y)), y] -= 1
            error /= (share[y] * len(names) * len(y))[:, None]  # every language weighs the same
            back = (error @ weights[:-1].T) * (hidden > 0)
            slope = np.zeros_like(values)
            slopes = np.split(slope, sizes[1:-1])
            for k, (f, place) in enumerate(zip(filters, at)):
                own = back[:, k * _FILTERS : (k + 1) * _FILTERS]
                into = slopes[k].reshape(f.shape)
                for i in range(len(f)):
                    np.add.at(into[i], (np.take_along_axis(x, place + i, axis=1), np.arange(_FILTERS)), own)
            slopes[-2][:] = back.sum(axis=0)
            slopes[-1][:] = (full.T @ error).ravel()
            step += 1
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            values -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return LanguageModel(filters, bias, weights, names)


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as rows of ``WINDOW`` bytes, the last of each text filled up with zeros, and rows per text."""
    sizes = np.array([len(t) for t in texts])
    counts = -(-sizes // WINDOW)
    out = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    starts = (np.cumsum(counts) - counts) * WINDOW
    for start, text in zip(starts.tolist(), texts):
        out[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return out.reshape(-1, WINDOW), counts


def train(
    docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel | None:
    """Fit a model on the rows for which ``learn_from``, over ``doc_id``, holds; None if there are none.

    Rows without text or language are left out.  At most ``TRAINING_DOCS`` rows
    are used, with one window from somewhere in each text.
    """
    data = F.col("text")
    room = F.greatest(F.length(data) - WINDOW, F.lit(0)) + 1
    rows = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"), F.col(lang_col).alias("lang"))
        .filter(F.col("lang").isNotNull() & (F.length(data) > 0))
        .filter(learn_from)
        .select(F.xxhash64("doc_id").alias("place"), F.substring(data, F.pmod(F.xxhash64("doc_id", F.lit(1)), room).cast("int") + 1, F.lit(WINDOW)).alias("text"), "lang")
        .orderBy("place", "text", "lang")
        .limit(TRAINING_DOCS)
        .toArrow()
    )
    if not rows.num_rows:
        return None
    names, labels = np.unique(rows["lang"].to_pylist(), return_inverse=True)
    return fit(windows_of(rows["text"].to_pylist())[0], labels, names.tolist())


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def _predict(batches: Iterable[pa.RecordBatch], model: LanguageModel | None) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        texts = piece.column(1).to_pylist()
        lettered = np.array([_has_letter(t) for t in texts])
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if model and lettered.any():
            windows, counts = windows_of([t for t, use in zip(texts, lettered) if use])
            blocks = np.array_split(windows, len(windows) // _WINDOWS_AT_ONCE + 1)
            found = np.concatenate([model.probabilities(b) for b in blocks])
            mean = np.add.reduceat(found, np.cumsum(counts) - counts, axis=0) / counts[:, None]
            names[lettered] = np.array(model.names, object)[mean.argmax(axis=1)]
            scores[lettered] = np.minimum(mean.max(axis=1), 1)
        yield record_batch(_LANGUAGES, piece.column(0), names, scores)


def predicted(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row; ``score`` is the probability of the language.

    Texts that are NULL or hold no letter get ``und`` with score 0, and so do
    all texts where there was nothing to learn from.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(partial(_predict, model=model), _LANGUAGES)
