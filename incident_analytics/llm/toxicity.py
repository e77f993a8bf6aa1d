"""Toxic words and documents, tagged by a linear-chain conditional random field.

Training starts from document labels only.  Each toxic document blames the word
stems that it shares with the most other toxic documents, among stems that
clean documents hardly have; words with a blamed stem are labelled toxic.  The field
has two states per word, features of the word's beginning, and weights for
neighbouring states.  Forward-backward passes give each word its marginal
probability; a logistic function fitted on other documents turns the words
tagged in a document into its score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import PIECE_BYTES, columns, id_and_text, pieces, record_batch
from .words import lower_words, split_words, stretch_hasher

# Labelled documents used for training, the first in hash order, and the
# longest text among them; both bound what the driver holds.
TRAINING_DOCS = 8_000
TRAINING_CHARS = 10_000
# A document counts as toxic from this score on.
THRESHOLD = 0.7
# Words in one chain; longer texts are tagged as several chains.
CHAIN = 64

# Features of a word: its first bytes, of these lengths, hashed to this many weights.
# The empty beginning, which all words share, speaks for words never met.
_PREFIXES = (0, 4, 5, 6, 64)
_WEIGHTS = 1 << 18
_STEM = 4
_EPOCHS = 40
# Stems that one toxic document can blame.
_BLAMED = 3

_SCORES = columns("doc_id long, score double, span_starts ints, span_ends ints")


def word_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Weight numbers of every word's features, its byte span, and words per text."""
    data, starts, ends, counts = split_words(texts)
    hashes = stretch_hasher(data)
    slots = [
        (hashes(starts, np.minimum(starts + n, ends)) + np.uint64(n)) % np.uint64(_WEIGHTS) for n in _PREFIXES
    ]
    return np.stack(slots).astype(np.int64) if len(starts) else np.zeros((len(_PREFIXES), 0), np.int64), starts, ends, counts


def _in_pieces(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, about ``PIECE_BYTES`` of them at a time."""
    piece: list[bytes] = []
    size = 0
    for text in texts:
        piece.append(text)
        size += len(text)
        if size >= PIECE_BYTES:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def chains(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's chain and place in it; chains end with their text or after ``CHAIN`` words."""
    place = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    fresh = place % CHAIN == 0
    return np.cumsum(fresh) - 1, place % CHAIN


def marginals(unary: np.ndarray, chain: np.ndarray, place: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic state per word, and of each pair of neighbouring states.

    ``unary`` is the log weight of the toxic state against the clean one and
    ``pairs[i, j]`` the log weight of state ``j`` after state ``i``.  The second
    result sums the probabilities of the four pairs over all chains.
    """
    n = int(chain[-1]) + 1 if len(chain) else 0
    grid, used = np.zeros((CHAIN, n)), np.zeros((CHAIN, n), bool)
    grid[place, chain], used[place, chain] = np.clip(unary, -30, 30), True
    local, step = np.stack((np.ones_like(grid), np.exp(grid))), np.exp(pairs)
    forward, backward = np.empty_like(local), np.empty_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=0)
    for t in range(1, CHAIN):
        now = local[:, t] * (step.T @ forward[:, t - 1])
        forward[:, t] = now / now.sum(axis=0)
    backward[:, -1] = 1
    for t in range(CHAIN - 2, -1, -1):
        now = step @ (local[:, t + 1] * backward[:, t + 1])
        backward[:, t] = np.where(used[t + 1], now / now.sum(axis=0), 1)
    both = forward * backward
    toxic = both[1] / both.sum(axis=0)
    joint = forward[:, None, :-1] * step[:, :, None, None] * (local * backward)[None, :, 1:]
    joint = joint / joint.sum(axis=(0, 1)) * used[1:]
    return toxic[place, chain], joint.sum(axis=(2, 3))


@dataclass
class ToxicityModel:
    """Feature weights, neighbour weights, and the logistic function for documents."""

    weights: np.ndarray
    pairs: np.ndarray
    document: np.ndarray

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Marginals and byte spans of all words, and words per text."""
        slots, starts, ends, counts = word_features(texts)
        chain, place = chains(counts)
        return marginals(self.weights[slots].sum(axis=0), chain, place, self.pairs)[0], starts, ends, counts

    def evidence(self, toxic: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Per text: a constant, the logarithm of its tagged words, and its highest marginal."""
        full = np.flatnonzero(counts)
        at = (np.cumsum(counts) - counts)[full]
        out = np.zeros((3, len(counts)))
        out[0] = 1
        if len(full):
            out[1, full] = np.log1p(np.add.reduceat((toxic >= 0.5).astype(float), at))
            out[2, full] = np.maximum.reduceat(toxic, at)
        return out

    def scores(self, toxic: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.document @ self.evidence(toxic, counts)))


def blamed_stems(texts: list[bytes], toxic: np.ndarray) -> set[bytes]:
    """Word stems that toxic documents have in common and clean ones lack."""
    known: dict[str, str] = {}  # one string for each stem, whatever the number of texts with it
    stems = [{known.setdefault(s, s) for s in (w.decode(errors="replace")[:_STEM] for w in lower_words(t))} for t in texts]
    there, clean = Counter(), Counter()
    for own, label in zip(stems, toxic):
        (there if label else clean).update(own)
    ratio = max(1, int((toxic == 0).sum())) / max(1, int(toxic.sum()))
    telling = {s: n for s, n in there.items() if n >= 2 and n * ratio >= 20 * (clean[s] + 0.5)}
    blamed = Counter(
        s
        for own, label in zip(stems, toxic)
        if label
        for s in sorted(own & telling.keys(), key=lambda s: (-telling[s], s))[:_BLAMED]
    )
    return {s for s, n in blamed.items() if n >= 2}


def fit(texts: list[bytes], toxic: np.ndarray) -> ToxicityModel:
    """Train on texts and their 0/1 labels: even places train the field, odd ones the scores."""
    own, labels = texts[::2], toxic[::2]
    model = ToxicityModel(np.zeros(_WEIGHTS), np.zeros((2, 2)), np.array([-5.0, 0, 0]))
    stems = blamed_stems(own, labels)
    if not stems:
        return model
    tags = np.fromiter(
        (label and w.decode(errors="replace")[:_STEM] in stems for t, label in zip(own, labels) for w in lower_words(t)), float
    )
    features = [(slots.astype(np.int32), counts) for slots, _, _, counts in map(word_features, _in_pieces(own))]
    slots, counts = (np.concatenate(parts, axis=-1) for parts in zip(*features))
    del features
    chain, place = chains(counts)
    # All chains with a toxic word, and as many others as four for each of them.
    has = np.bincount(chain, weights=tags) > 0
    others = np.flatnonzero(~has)
    has[others[:: max(1, len(others) // (4 * int(has.sum()) + 1))]] = True
    kept = has[chain]
    slots, tags, place = slots[:, kept], tags[kept], place[kept]
    chain = np.unique(chain[kept], return_inverse=True)[1]
    follows = np.flatnonzero(place[1:]) + 1
    seen = np.zeros((2, 2))
    np.add.at(seen, (tags[follows - 1].astype(int), tags[follows].astype(int)), 1)
    squares, pair_squares = np.zeros(_WEIGHTS), np.zeros((2, 2))
    for epoch in range(_EPOCHS):
        step = 0.5 / (1 + epoch / 10)
        found, joint = marginals(model.weights[slots].sum(axis=0), chain, place, model.pairs)
        slope = np.bincount(slots.ravel(), weights=np.tile(tags - found, len(slots)), minlength=_WEIGHTS) - 0.01 * model.weights
        squares = 0.8 * squares + 0.2 * slope**2
        model.weights += step * slope / np.sqrt(squares + 1e-6)
        slope = seen - joint - 0.01 * model.pairs
        pair_squares = 0.8 * pair_squares + 0.2 * slope**2
        model.pairs += step * slope / np.sqrt(pair_squares + 1e-6)
    judged = (model.words(piece) for piece in _in_pieces(texts[1::2]))
    x = np.concatenate([np.zeros((3, 0)), *(model.evidence(found, counts) for found, _, _, counts in judged)], axis=1)
    y = toxic[1::2]
    model.document = np.zeros(3)
    for _ in range(30):  # Newton steps, with a weak pull towards zero
        p = 1 / (1 + np.exp(-model.document @ x))
        slope = x @ (y - p) - 0.1 * model.document
        model.document = model.document + np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + 0.1 * np.eye(3), slope)
    return model


def train(
    docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text"
) -> ToxicityModel:
    """Fit a model on labelled documents for which ``learn_from``, over ``doc_id``, holds.

    At most ``TRAINING_DOCS`` of them are used, of at most ``TRAINING_CHARS``
    characters each.  Rows without text or label are left out; without toxic
    rows that have words in common every score is low.
    """
    chosen = (
        labels.select(F.col("doc_id"), F.col("toxic").alias("label"))
        .filter("label is not null")
        .filter(learn_from)
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(TRAINING_DOCS)
    )
    # At most TRAINING_DOCS rows: sent to the texts, which then need no shuffle.
    rows = (
        id_and_text(docs.filter(F.length(text_col) <= TRAINING_CHARS), id_col, text_col)
        .join(F.broadcast(chosen), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "text", "label")
        .limit(TRAINING_DOCS)
        .toArrow()
    )
    return fit(rows["text"].to_pylist(), np.asarray(rows["label"]).astype(int))


def _score_batches(batches: Iterable[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        texts = piece.column(1).to_pylist()
        toxic, starts, ends, counts = model.words(texts)
        tagged = np.flatnonzero(toxic >= 0.5)
        text = np.repeat(np.arange(len(texts)), counts)[tagged]
        # Offsets in characters: bytes that continue a character do not count.
        data = np.frombuffer(b" ".join(texts), np.uint8)
        chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        first = chars[np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])]
        offsets = pa.array(np.append(0, np.cumsum(np.bincount(text, minlength=len(texts)))), pa.int32())
        spans = [
            pa.ListArray.from_arrays(offsets, pa.array(chars[x[tagged]] - first[text], pa.int32())) for x in (starts, ends)
        ]
        yield record_batch(_SCORES, piece.column(0), model.scores(toxic, counts), *spans)


def scored(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score, span_starts, span_ends)`` for every row.

    ``score`` lies between 0 and 1; the spans are the character offsets of the
    words tagged toxic.  Texts without words get the lowest score and no spans.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(partial(_score_batches, model=model), _SCORES)
