"""Benchmark passages in training documents, found in a positional inverted index.

The index is written once and can be searched for any benchmark.  It is split
by documents: a row is a shard that holds, for a few megabytes of whole texts,
the sorted word hashes and for each of them its postings, the places at which
the word stands.  A benchmark text is cut into windows of consecutive words.  A
window starts from the postings of its rarest word, moved back by the word's
place in the window; the postings of its other words, moved likewise and taken
from rare to frequent, leave only the places where the whole phrase stands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import columns, id_and_text, pieces, record_batch, stored
from .words import word_hashes

WINDOW_WORDS = 10
# Words between which a phrase's rarest words may shift in a proximity match.
SLACK = 3
# Bytes of benchmark text searched at once; a larger benchmark is dealt to parts.
BENCHMARK_BYTES = 4_000_000
# Shards in a file of the index, which are written and read together.
FILE_SHARDS = 8
# Places followed up at once in a shard.
PLACES = 2_000_000

_SHARD = columns("doc_ids longs, doc_words longs, terms longs, posting_ends ints, postings ints")
_MATCHES = columns(
    "shard long, place long, doc_id long, n_words long, item_ids longs,"
    " hit_starts longs, hit_ends longs, any_starts longs, any_ends longs"
)


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        hashes, counts = word_hashes(piece.column(1).to_pylist())
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        last = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True)) if len(ordered) else np.zeros(0, np.int64)
        lists = (piece.column(0), counts, ordered[last].view(np.int64), last + 1, order)
        arrays = [
            pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x).cast(t))
            for x, t in zip(lists, (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()))
        ]
        yield record_batch(_SHARD, *arrays)


def positional_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all words of ``docs``, written to the shared folder."""
    shards = id_and_text(docs, id_col, text_col).mapInArrow(_shards, _SHARD)
    return stored(shards.select(F.monotonically_increasing_id().alias("shard"), "*"), "positional-index", FILE_SHARDS)


@dataclass
class Windows:
    """Windows of benchmark texts: word hashes by place, how many count, and the item's id."""

    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, bytes]], size: int) -> Windows:
        hashes, counts = word_hashes([text for _, text in items])
        starts = np.cumsum(counts) - counts
        per_item = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
        item = np.repeat(np.arange(len(items)), per_item)
        first = starts[item] + np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
        lengths = np.minimum(counts[item], size)
        words = np.append(hashes, np.zeros(size, np.uint64))[first[:, None] + np.arange(size)]
        return cls(words, lengths, np.array([i for i, _ in items], np.int64)[item])


class Shard:
    """One row of the index."""

    def __init__(self, doc_words: np.ndarray, terms: np.ndarray, posting_ends: np.ndarray, postings: np.ndarray):
        self.terms, self.postings = terms.view(np.uint64), postings
        self.ends, self.starts = posting_ends, np.append(0, posting_ends[:-1])
        self.doc_ends = np.cumsum(doc_words)
        # The posting list that each place belongs to.
        self.list_of = np.empty(len(postings), np.int64)
        self.list_of[postings] = np.repeat(np.arange(len(terms)), self.ends - self.starts)

    def search(self, windows: Windows, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(window, start, exact)`` of all phrase and proximity matches, a bounded number at a time."""
        if not len(self.terms):
            return
        place = np.arange(windows.words.shape[1])
        used = place < windows.lengths[:, None]
        lists = np.minimum(np.searchsorted(self.terms, windows.words), len(self.terms) - 1)
        there = self.terms[lists] == windows.words
        known = np.flatnonzero((there | ~used).all(axis=1))
        lists, used = lists[known], used[known]
        sizes = np.where(used, (self.ends - self.starts)[lists], len(self.postings) + 1)
        order = np.argsort(sizes, axis=1, kind="stable")  # rare to frequent, unused places last
        rarest = lists[np.arange(len(known)), order[:, 0]] if len(known) else np.zeros(0, np.int64)
        counts = (self.ends - self.starts)[rarest]
        block = np.cumsum(counts) // PLACES
        for rows in np.split(np.arange(len(known)), np.flatnonzero(np.diff(block)) + 1):
            n = counts[rows]
            row = np.repeat(rows, n)
            posting = np.repeat(self.starts[rarest[rows]] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
            start = self.postings[posting] - order[row, 0]
            length = windows.lengths[known[row]]
            fits = (start >= 0) & (start + length <= len(self.postings))
            row, start, length = row[fits], start[fits], length[fits]
            fits = np.searchsorted(self.doc_ends, start, side="right") == np.searchsorted(self.doc_ends, start + length - 1, side="right")
            row, start = row[fits], start[fits]
            near = np.ones(len(row), bool)
            for rank in (1, 2):  # the next two words, near where they belong
                if rank < order.shape[1]:
                    at = order[row, rank]
                    found = ~used[row, at]
                    for shift in range(-slack, slack + 1):
                        there = np.clip(start + at + shift, 0, len(self.postings) - 1)
                        found |= self.list_of[there] == lists[row, at]
                    near &= found
            row, start = row[near], start[near]
            exact = np.ones(len(row), bool)
            left = np.arange(len(row))
            for rank in range(1, order.shape[1]):
                at = order[row[left], rank]
                same = ~used[row[left], at]
                same[~same] = self.list_of[(start[left] + at)[~same]] == lists[row[left], at][~same]
                exact[left[~same]] = False
                left = left[same]
            yield known[row], start, exact


def _spans(size: int, edges: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of covered places, cut at the ends of texts; ``edges`` has the matches that begin less those that end."""
    inside = np.concatenate(([False], np.cumsum(edges[:size]) > 0, [False]))
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    cuts = text_ends[inside[text_ends] & inside[text_ends + 1]]
    first[cuts] = last[cuts] = True
    return np.flatnonzero(first), np.flatnonzero(last)


def _search(batches: Iterable[pa.RecordBatch], part: Broadcast, size: int, slack: int) -> Iterator[pa.RecordBatch]:
    """Matches of one part of the benchmark in each text of each shard, marked as they are found."""
    windows = Windows.of(part.value, size)
    for batch in batches:
        for i in range(batch.num_rows):
            shard_id, doc_ids, doc_words, *lists = (c[i] for c in batch.columns)
            counts = np.asarray(doc_words.values)
            ends, total = np.cumsum(counts), int(counts.sum())
            marks = np.zeros((2, total + 1), np.int32)
            pairs = [np.zeros((2, 0), np.int64)]
            for window, start, exact in Shard(counts, *(np.asarray(x.values) for x in lists)).search(windows, slack):
                lengths = windows.lengths[window]
                for edges, rows in zip(marks, (exact, slice(None))):
                    edges += np.bincount(start[rows], minlength=total + 1).astype(np.int32)
                    edges -= np.bincount((start + lengths)[rows], minlength=total + 1).astype(np.int32)
                text = np.searchsorted(ends, start[exact], side="right")
                pairs.append(np.unique(np.stack((text, windows.items[window[exact]])), axis=1))
            texts, ids = np.unique(np.concatenate(pairs, axis=1), axis=1)
            found = [_per_text(texts, ids, len(counts))]
            for edges in marks:
                first, last = _spans(total, edges, ends)
                text = np.searchsorted(ends, first, side="right")
                found += [_per_text(text, x, len(counts)) for x in (first, last)]
            yield record_batch(_MATCHES, np.full(len(counts), shard_id.as_py()), np.arange(len(counts)), doc_ids.values, counts, *found)


def _per_text(texts: np.ndarray, values: np.ndarray, n: int) -> pa.ListArray:
    """A list for each of ``n`` texts of the values that belong to it; ``texts`` ascends."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(texts, np.arange(n + 1)).astype(np.int32)), pa.array(values))


def _parts(items: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark's items in parts of about ``BENCHMARK_BYTES``, one at a time; at least one part."""
    part: list[tuple[int, bytes]] = []
    size = 0
    for row in items.toLocalIterator():
        if part and size + len(row.text) > BENCHMARK_BYTES:
            yield part
            part, size = [], 0
        part.append((row.doc_id, bytes(row.text)))
        size += len(row.text)
    yield part


def _n_covered(starts: Column, ends: Column) -> Column:
    """How many places lie in at least one of the stretches."""
    spans = F.array_sort(F.arrays_zip(starts.alias("start"), ends.alias("end")))
    none = F.lit(0).cast("long")
    return F.aggregate(
        spans,
        F.struct(none.alias("n"), none.alias("reached")),
        lambda done, x: F.struct(
            (done["n"] + F.greatest(none, x["end"] - F.greatest(x["start"], done["reached"]))).alias("n"),
            F.greatest(done["reached"], x["end"]).alias("reached"),
        ),
        lambda done: done["n"],
    )


def _all_matches(index: DataFrame, items: DataFrame, window_words: int, slack: int) -> DataFrame:
    """Matches per text.  Parts after the first are searched one by one, so that only one is ever in a task."""
    context, found = index.sparkSession.sparkContext, []
    parts = _parts(items)
    part = next(parts)
    while part is not None:
        sent, part = context.broadcast(part), next(parts, None)
        matches = index.mapInArrow(partial(_search, part=sent, size=window_words, slack=slack), _MATCHES)
        if part is None and not found:
            return matches
        found.append(stored(matches, "benchmark-matches"))
        sent.unpersist()
    every = [F.flatten(F.collect_list(c)).alias(c) for c in _MATCHES.names[4:]]
    return reduce(DataFrame.unionByName, found).groupBy("shard", "place", "doc_id", "n_words").agg(*every)


def benchmark_hits(
    index: DataFrame,
    benchmark: DataFrame,
    item_col: str = "item_id",
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    slack: int = SLACK,
) -> DataFrame:
    """One row per indexed document with the benchmark words it holds.

    ``n_words`` counts the document's words, ``n_hit`` those inside exact
    matches of a window and ``n_near`` further words where a window's three
    rarest words stand within ``slack`` words of their order; ``item_ids``
    lists the items matched exactly.  An item of fewer words than a window is
    one window; items without words or id match nothing.  A benchmark of more
    than ``BENCHMARK_BYTES`` is searched in parts, a pass over the index each.
    """
    items = id_and_text(benchmark, item_col, text_col).filter("doc_id is not null").distinct()
    n_hit = _n_covered(F.col("hit_starts"), F.col("hit_ends"))
    # Every exact match is a proximity match too.
    n_any = _n_covered(F.col("any_starts"), F.col("any_ends"))
    return (
        _all_matches(index, items, window_words, slack)
        .select("doc_id", "n_words", n_hit.alias("n_hit"), n_any.alias("n_any"), F.array_sort(F.array_distinct("item_ids")).alias("item_ids"))
        .select("doc_id", "n_words", "n_hit", (F.col("n_any") - F.col("n_hit")).alias("n_near"), "item_ids")
    )


def without_hits(docs: DataFrame, hits: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the documents in which a window of the benchmark stands."""
    hit = hits.filter("n_hit > 0").select(F.col("doc_id").alias("__doc_id")).distinct()
    return docs.join(hit, F.col(id_col).cast("long") == F.col("__doc_id"), "left_anti")
