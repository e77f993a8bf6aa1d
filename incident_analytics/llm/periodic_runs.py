"""Periodic runs: stretches of a text that repeat the same words over and over.

A run of period ``p`` repeats a Lyndon word of ``p`` words, under one of the two
orders of its alphabet: the smallest of its rotations.  The first phase of
suffix sorting by grouping finds, for every word of a text, the longest Lyndon
word that begins there.  Done under both orders, this gives the roots of all
runs; each root is then extended to both sides for as long as words equal those
one period away.

Only passages in which every stretch of eight words recurs can hold a run of
``LEAST_WORDS`` words or more, so ordinary text is passed over quickly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .batches import columns, id_and_text, pieces, record_batch
from .words import mix

# A run has at least this many words and this many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
# Words of a stretch that must recur: all that begin in a run do, one period before or after.
STRETCH = 8

_RUNS = T.StructType(
    [*columns("doc_id long, n_words long, starts ints, lengths ints, periods ints, collapsed string")]
)


def lyndon_lengths(symbols: np.ndarray, descending: bool = False) -> np.ndarray:
    """Length of the longest Lyndon word that begins at each place.

    Places are grouped by their symbol.  From the highest group down, each place
    hands its word to the nearest place before it that is in a lower group: that
    one's word goes on with it.  Places that got equally many words of the same
    kind leave their group for a new one just above it.  When a group's turn
    comes, its words are complete.
    """
    n = len(symbols)
    kinds = np.unique(-symbols if descending else symbols, return_inverse=True)[1]
    order = np.argsort(kinds, kind="stable")
    members = [m.tolist() for m in np.split(order, np.flatnonzero(np.diff(kinds[order])) + 1)]
    group = kinds.tolist()
    lengths = [1] * len(members)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    above[-1] = -1
    before = list(range(-1, n - 1))
    out = [0] * n
    top = len(members) - 1
    while top >= 0:
        length = lengths[top]
        places = [i for i in members[top] if group[i] == top]
        members[top] = None
        for i in places:
            group[i] = -1
            out[i] = length
        # Places that got words, in rising order, and how many each.
        takers: list[int] = []
        words: list[int] = []
        last = -1
        for i in places:
            j = before[i]
            while j >= 0 and group[j] < 0:
                j = before[j]
            before[i] = j
            if j < 0:
                continue
            if j == last:
                words[-1] += 1
            else:
                takers.append(j)
                words.append(1)
                last = j
        moved: dict[tuple[int, int], list[int]] = {}
        for j, got in zip(takers, words):
            moved.setdefault((-got, group[j]), []).append(j)
        for (got, old), own in sorted(moved.items()):
            new = len(members)
            for j in own:
                group[j] = new
            members.append(own)
            lengths.append(lengths[old] - got * length)
            higher = above[old]
            above.append(higher)
            below.append(old)
            above[old] = new
            below[higher] = new  # the group on turn is above all others
        top = below[top]
    return np.array(out, np.int64)


def _equal_words(symbols: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in the direction of ``step``, equal those one period later."""
    room = len(symbols) - period - at if step > 0 else at + 1
    done, size = 0, 64
    while done < room:
        size = min(size, room - done)
        first = at + step * done
        own = symbols[first : first + size] if step > 0 else symbols[first - size + 1 : first + 1][::-1]
        later = first + period
        other = symbols[later : later + size] if step > 0 else symbols[later - size + 1 : later + 1][::-1]
        differ = own != other
        if differ.any():
            return done + int(differ.argmax())
        done += size
        size *= 2
    return done


def runs(symbols: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of a passage, in order."""
    found = set()
    n = len(symbols)
    for descending in (False, True):
        period = lyndon_lengths(symbols, descending)
        place = np.arange(n)
        # After its first root a run has this many words that equal those one period later.
        equal = np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - 2 * period + 1
        fits = place + period + equal <= n
        place, period, equal = place[fits], period[fits], equal[fits]
        for share in (0, 1, 0.5, 0.25, 0.75):
            probe = place + ((equal - 1) * share).astype(np.int64)
            same = symbols[probe] == symbols[probe + period]
            place, period, equal = place[same], period[same], equal[same]
        # Roots repeat along a run: those inside the last one found need no look.
        reached: dict[int, int] = {}
        for i, p in zip(place.tolist(), period.tolist()):
            if i < reached.get(p, 0):
                continue
            right = _equal_words(symbols, i, p, 1)
            reached[p] = i + max(right, 1)
            left = _equal_words(symbols, i - 1, p, -1) if i else 0
            length = left + right + p
            if length >= max(LEAST_WORDS, LEAST_PERIODS * p):
                found.add((i - left, length, p))
    return sorted(found)


def recurring_passages(symbols: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """Longest passages ``[start, end)`` in which every stretch of ``STRETCH`` words recurs.

    ``text`` tells which text a word belongs to.  Passages are searched again by
    themselves, as their stretches may recur in other passages only.
    """
    least = LEAST_WORDS - STRETCH + 1
    n = len(symbols) - STRETCH + 1
    if n < least:
        return []
    hashes = np.zeros(n, np.uint64)
    for k in range(STRETCH):
        hashes = mix(hashes + symbols[k : k + n].astype(np.uint64) + np.uint64(1))
    part = np.where(text[:n] == text[STRETCH - 1 :], text[:n], -1)
    at = np.flatnonzero(part >= 0)
    while len(at):
        key = mix(hashes[at] ^ mix(part[at].astype(np.uint64) + np.uint64(7)))
        order = np.argsort(key)
        same = np.diff(key[order]) == 0
        recurs = np.zeros(len(at), bool)
        recurs[order] = np.append(same, False) | np.append(False, same)
        kept, its = at[recurs], part[at][recurs]
        if not len(kept):
            break
        # Neighbouring stretches of one part make a passage.
        fresh = np.append(True, (np.diff(kept) != 1) | (np.diff(its) != 0))
        passage = np.cumsum(fresh) - 1
        long = np.bincount(passage) >= least
        unchanged = len(kept) == len(at) and (np.diff(part[at]) != 0).sum() == fresh.sum() - 1 and long.all()
        at = kept[long[passage]]
        part[at] = passage[long[passage]]
        if unchanged:
            break
    if not len(at):
        return []
    edge = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(part[at]) != 0)))
    return [(int(at[a]), int(at[b - 1]) + STRETCH) for a, b in zip(edge, np.append(edge[1:], len(at)))]


def _text_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        split = [t.split() for t in piece.column(1).to_pylist()]  # ASCII white space
        counts = np.array([len(words) for words in split], np.int64)
        first = np.cumsum(counts) - counts
        numbers: dict[bytes, int] = {}
        fresh = count()
        symbols = np.fromiter((numbers.setdefault(w, next(fresh)) for words in split for w in words), np.int64, int(counts.sum()))
        found: list[list[tuple[int, int, int]]] = [[] for _ in split]
        text = np.repeat(np.arange(len(split)), counts)
        for start, end in recurring_passages(symbols, text):
            t = int(text[start])
            found[t] += [(s + start - int(first[t]), length, p) for s, length, p in runs(symbols[start:end])]
        collapsed = []
        for words, own in zip(split, found):
            own.sort()
            if own:
                dropped = np.zeros(len(words) + 1, np.int64)
                for s, length, p in own:
                    dropped[s + p] += 1
                    dropped[s + length] -= 1
                words = [w for w, d in zip(words, np.cumsum(dropped).tolist()) if not d]
            collapsed.append(b" ".join(words).decode("utf-8", "replace"))
        parts = [[[run[i] for run in own] for own in found] for i in range(3)]
        yield record_batch(_RUNS, piece.column(0), counts, *parts, collapsed)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, starts, lengths, periods, collapsed)`` for every row.

    Words are what ASCII white space separates, numbered from 0.  A run is a
    stretch of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods that
    no neighbouring word extends, listed by start, then period.  ``collapsed``
    keeps the first period of each run: a word goes if any run has it after
    that.  NULL and empty texts have no words and no runs.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(_text_runs, _RUNS)
