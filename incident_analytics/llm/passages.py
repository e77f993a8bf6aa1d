"""Near-duplicate passages between documents, found with compact windows.

A passage is a stretch of at least ``min_words`` words.  Passages are compared
by their sets of five-word shingles.

1. Two similar passages have a run of neighbouring shingles in common.  Some of
   the runs of each text are chosen by their hashes, the same ones in every text.
   Only texts that share a chosen run with another document go on, and of those
   only what stands near such a run.
2. For each of several hash functions, all stretches of a document that share
   a min-hash are described by a few compact windows ``(left, centre, right)``:
   any stretch inside the window that contains the centre has the centre's
   hash as its minimum.  The windows are the nodes of the Cartesian tree over
   the hashes; only nodes wide enough to hold a passage count.
3. Where windows overlap in a document, their min-hashes are combined: those of
   every two functions, and those of all of them.  An ordinary phrase may be the
   minimum of one function in many unrelated documents, but seldom of several.
4. Stretches of equal combination are matched with the first of them, within a
   task before anything is shuffled, so that a passage shared by a third of all
   documents sends a row per task and not one per document.  A shared passage
   is matched by very many combinations; those that overlap are merged where
   they are found.
5. Matches of two documents are joined as intervals; these are the candidates.
6. Candidates are verified on their shingles: every passage reported has the
   stated length and similarity.
7. The first document with a combination need not be similar to the others, which
   may then lack a link among themselves.  So parts of texts that share a chosen
   run with another group are compared once more, by the shingles themselves: a
   part counts only where most of its shingles also stand in other groups, and
   meets the parts that have enough of the rarest of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import columns, id_and_text, pieces, record_batch, stored
from .components import connected_components
from .words import mix, word_hashes, word_spans

SHINGLE_WORDS = 5
MIN_WORDS = 50
SIMILARITY = 0.8
# Hash functions, two of which must agree on a stretch before it is verified:
# of five, at least two agree for 99.3 % of the pairs at similarity 0.8.
HASH_FUNCTIONS = 5
# Windows combined at once in a task, in whole documents.
COMBINED_WINDOWS = 200_000
# Matches held in a task to be merged before they are handed on.
MERGED_MATCHES = 1_000_000
# Candidates on diagonals closer than this belong to one passage with edits.
DIAGONAL_GAP = 16
# Stretches sent to be verified start and end at multiples of this, so that the
# many partners of one document ask for few different stretches of it.
GRID = 32
# Shingles of such stretches held before they are handed on.
SLICE_ROOM = 500_000
# Stretches of one text ranked at once.
RANKED_STRETCHES = 50_000

_SIDE = "doc_id long, left int, centre int, right int"
_RUNS = columns("run long, salt int, doc_id long, shared boolean")
_PAIR = f"{_SIDE}, to_id long, to_left int, to_centre int, to_right int"
_MATCHES = columns(f"hash long, {_PAIR}")
_PAIRED = columns(_PAIR)
_CANDIDATES = columns("a long, a_from int, a_to int, b long, b_from int, b_to int")
_SLICES = columns("doc_id long, from int, to int, shingles ints")
_PASSAGES = columns(
    "kept_id long, kept_start int, kept_end int, doc_id long, start int, end int, similarity double"
)
_PARTS = columns("doc_id long, group long, from int, shingles ints")
_TELLING = columns("part_id long, group long, shingle int, rare int")


def shingle_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word shingles of all texts, and their number per text."""
    words, counts = word_hashes(texts)
    n = len(words) - SHINGLE_WORDS + 1
    per_text = np.maximum(counts - SHINGLE_WORDS + 1, 0)
    if n <= 0:
        return np.zeros(0, np.uint64), per_text
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        total = total * np.uint64(0x9FB21C651E98DF25) + words[k : k + n]
    text_of = np.repeat(np.arange(len(texts)), counts)
    return mix(total[text_of[:n] == text_of[SHINGLE_WORDS - 1 :]]), per_text


def _nearest_smaller(values: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest smaller value before and after each: the Cartesian tree's bounds."""
    before, after = [0] * len(values), [len(values)] * len(values)
    stack: list[int] = []
    for i, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            after[stack.pop()] = i
        before[i] = stack[-1] if stack else -1
        stack.append(i)
    return np.array(before), np.array(after)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    least, span = values, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    return np.minimum(least[: len(values) - width + 1], least[width - span :]) if width > span else least


def compact_windows(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """``(text, left, centre, right)`` of the windows at least ``width`` hashes wide.

    ``counts`` says how many of the hashes belong to each text; ``right`` is
    inclusive.  Equal hashes count as smaller the earlier they stand.
    """
    starts = np.cumsum(counts) - counts
    long = np.flatnonzero(counts >= width)
    if not len(long):
        return (np.zeros(0, np.int64),) * 4
    # Hash above, position below: all values differ and a minimum names its place.
    bits = np.uint64(int(len(hashes)).bit_length())
    values = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    least = _least(values, width)
    # A centre of a wide window is the minimum of some stretch of exactly `width`.
    text_of = np.repeat(np.arange(len(counts)), counts)
    whole = text_of[: len(least)] == text_of[width - 1 :]
    centres = (least[whole] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    centres = centres[np.concatenate(([True], centres[1:] != centres[:-1]))]
    # A value below all others before each text, and one at the end, keep texts apart.
    places = np.concatenate((starts[long], centres, [len(hashes)]))
    wall = np.arange(len(places)) < len(long)
    wall[-1] = True
    order = np.lexsort((~wall, places))
    places, wall = places[order], wall[order]
    tree = np.full(len(places), -1, dtype=object)
    tree[~wall] = values[places[~wall]].tolist()
    before, after = _nearest_smaller(tree.tolist())
    node = np.flatnonzero(~wall)
    text = text_of[places[node]]
    before, after = before[node], after[node]
    left = np.where(wall[before], starts[text], places[before] + 1)
    right = np.where(wall[after], starts[text] + counts[text], places[after]) - 1
    centre = places[node]
    return text, left - starts[text], centre - starts[text], right - starts[text]


def chosen_runs(shingles: np.ndarray, counts: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, place, hash)`` of half runs, at least one in any ``run`` neighbouring shingles.

    Half a run is hashed as a whole, and of the hashes in each run the smallest
    is chosen: texts that have a run in common have a chosen hash in common.
    Places count over all texts.
    """
    half = _half(run)
    if len(shingles) < run:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    total = np.zeros(len(shingles) - half + 1, np.uint64)
    for k in range(half):
        total = total * np.uint64(0x9FB21C651E98DF25) + shingles[k : k + len(total)]
    # All 64 bits are kept: with fewer, unrelated texts of a large table would seem to share runs.
    total = mix(total)
    bits = np.uint64(int(len(total)).bit_length())
    least = _least((total >> bits << bits) | np.arange(len(total), dtype=np.uint64), run - half + 1)
    text_of = np.repeat(np.arange(len(counts)), counts)
    least = least[text_of[: len(least)] == text_of[run - 1 :]]
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    place = place[np.diff(place, prepend=-1) != 0]
    return text_of[place], place, total[place].view(np.int64)


def _half(run: int) -> int:
    return max(run // 2, 1)


def _run_batches(batches: Iterable[pa.RecordBatch], width: int, run: int) -> Iterator[pa.RecordBatch]:
    """Chosen runs of each piece, and whether another document of the piece has the same."""
    for piece in pieces(batches):
        shingles, counts = shingle_hashes(piece.column(1).to_pylist())
        text, _, key = chosen_runs(shingles, counts, run)
        long = counts[text] >= width
        key, doc = key[long], np.asarray(piece.column(0))[text[long]]
        if not len(key):
            continue
        order = np.lexsort((doc, key))
        key, doc = key[order], doc[order]
        once = np.concatenate(([True], (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])))
        key, doc = key[once], doc[once]
        fresh = np.concatenate(([True], key[1:] != key[:-1]))
        shared = ~fresh | np.append(~fresh[1:], False)
        # Of documents known to share a run, one tells other pieces; the rest are spread.
        salt = np.where(fresh, 0, np.arange(1, len(key) + 1))
        yield record_batch(_RUNS, key, salt, doc, shared)


def _shared_places(
    piece: pa.RecordBatch, shingles: np.ndarray, counts: np.ndarray, run: int
) -> tuple[np.ndarray, np.ndarray]:
    """``(text, place)`` of the chosen runs that the last column lists."""
    text, place, key = chosen_runs(shingles, counts, run)
    shared = np.isin(key, np.asarray(piece.column(piece.num_columns - 1).flatten()))
    return text[shared], place[shared]


def _windows(
    batches: Iterable[pa.RecordBatch], width: int, run: int, functions: int
) -> Iterator[list[np.ndarray]]:
    """``hash, function, doc_id, left, centre, right`` of windows around shared runs, in whole documents."""
    for piece in pieces(batches):
        shingles, counts = shingle_hashes(piece.column(1).to_pylist())
        ids = np.asarray(piece.column(0))
        starts = np.cumsum(counts) - counts
        _, place = _shared_places(piece, shingles, counts, run)
        before = np.concatenate(([0], np.cumsum(np.bincount(place, minlength=len(shingles)))))
        out = []
        for function in range(functions):
            hashes = mix(shingles + np.uint64(function * 0xA24BAED4963EE407 % (1 << 64)))
            text, left, centre, right = compact_windows(hashes, counts, width)
            # A passage around the centre has a shared run, and some stretch of `width` holds both.
            first = starts[text] + np.maximum(left, centre - width + 1)
            last = starts[text] + np.minimum(right, centre + width - 1) - _half(run) + 1
            near = before[last + 1] > before[first]
            text, left, centre, right = (x[near] for x in (text, left, centre, right))
            key = hashes[starts[text] + centre].view(np.int64)
            out.append([text, key, np.full(len(key), function), ids[text], left, centre, right])
        text, *rows = (np.concatenate(c) for c in zip(*out))
        order = np.argsort(text, kind="stable")
        yield [c[order] for c in rows]


def _combined(rows: list[np.ndarray], width: int, functions: int) -> list[np.ndarray]:
    """``hash, doc_id, left, centre, right`` of stretches with the same min-hashes of several functions.

    ``rows`` are windows in whole documents.  Each stretch is the largest one
    in which the windows combined have their minima.
    """
    key, function, doc, left, centre, right = rows
    room = int(right.max()) + 1
    base = np.concatenate(([0], np.cumsum(doc[1:] != doc[:-1]))) * room
    # Where stretches of exactly `width` begin that have the window's minimum.
    low, high = base + np.maximum(left, centre - width + 1), base + np.minimum(centre, right - width + 1)
    of = [np.flatnonzero(function == f) for f in range(functions)]
    of = [x[np.argsort(low[x], kind="stable")] for x in of]
    out = [[np.zeros(0, np.int64)] * 5]
    for chosen in {*combinations(range(functions), 2), tuple(range(functions))}:
        if not all(len(of[f]) for f in chosen):
            continue
        begin = np.unique(np.concatenate([low[of[f]] for f in chosen]))
        picked = np.stack([of[f][np.searchsorted(low[of[f]], begin, side="right") - 1] for f in chosen])
        picked = picked[:, ((low[picked] <= begin) & (high[picked] >= begin)).all(axis=0)]
        total = np.zeros(picked.shape[1], np.uint64)
        for x in picked:
            total = mix(total + key[x].view(np.uint64))
        one = picked[0]
        out.append([total.view(np.int64), doc[one], left[picked].max(axis=0), centre[one], right[picked].min(axis=0)])
    return [np.concatenate(c) for c in zip(*out)]


def merged_matches(rows: list[np.ndarray]) -> list[np.ndarray]:
    """Matches of two documents joined where they overlap and shift words equally far.

    ``rows`` hold ``doc_id, left, centre, right`` of both sides.  The result
    covers the same words of both documents, with as few matches as that takes.
    """
    if not len(rows[0]):
        return rows
    doc, left, centre, right, to, to_left, to_centre, to_right = (c.astype(np.int64) for c in rows)
    start = centre - np.minimum(centre - left, to_centre - to_left)
    end = centre + np.minimum(right - centre, to_right - to_centre)
    shift = centre - to_centre
    order = np.lexsort((start, shift, to, doc))
    doc, to, shift, start, end = (c[order] for c in (doc, to, shift, start, end))
    other = np.append(True, (np.diff(doc) != 0) | (np.diff(to) != 0) | (np.diff(shift) != 0))
    base = np.cumsum(other) * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + base)
    at = np.flatnonzero(np.append(True, (start + base)[1:] > reach[:-1] + 1))
    doc, to, shift, start, end = doc[at], to[at], shift[at], start[at], np.maximum.reduceat(end, at)
    return [doc, start, start, end, to, start - shift, start - shift, end - shift]


def _combined_batches(
    batches: Iterable[pa.RecordBatch], width: int, run: int, functions: int
) -> Iterator[pa.RecordBatch]:
    """Combine the windows of each document, and match those of many documents at once."""
    held: list[list[np.ndarray]] = []
    size = 0

    def matched(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        rows = _combined(rows, width, functions)
        # The smallest document leads, so every other one is matched with a smaller one.
        order = np.lexsort((rows[3], rows[1], rows[0]))
        rows = [c[order] for c in rows]
        lead, linked, to = _links(rows[0], rows[1])
        yield record_batch(_MATCHES, *[c[lead] for c in rows], *[pa.nulls(int(lead.sum()))] * 4)
        # Matches travel on under keys of their own, not under the shared one.
        found = merged_matches([*[c[linked] for c in rows[1:]], *[c[to] for c in rows[1:]]])
        yield record_batch(_MATCHES, mix(np.arange(len(found[0]), dtype=np.uint64)).view(np.int64), *found)

    for windows in _windows(batches, width, run, functions):
        held.append(windows)
        size += len(windows[0])
        if size >= COMBINED_WINDOWS:
            yield from matched([np.concatenate(c) for c in zip(*held)])
            held, size = [], 0
    if size:
        yield from matched([np.concatenate(c) for c in zip(*held)])


def _links(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which rows are of the document that leads their key, which are linked, and with which rows.

    Rows come sorted by key and document.  Other documents are linked with the
    leader's first row, and the leader's further rows with the first of another
    document, so that every copy of a passage has a link.
    """
    place = np.arange(len(key))
    fresh = np.concatenate(([True], key[1:] != key[:-1]))[: len(key)]
    first = np.maximum.accumulate(np.where(fresh, place, 0))
    lead = doc == doc[first]
    # The leader's rows stand first in their run; the row behind them is another document's.
    run = np.cumsum(fresh) - 1
    second = np.flatnonzero(fresh)[run] + np.bincount(run, lead).astype(np.int64)[run]
    met = (second < len(key)) & (run[np.minimum(second, len(key) - 1)] == run) if len(key) else lead
    linked = np.flatnonzero(~lead | (met & ~fresh))
    return lead, linked, np.where(lead, second, first)[linked]


def _linked_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Match each stretch with the first of its run of equal hashes; rows come sorted by hash and document."""
    head = None
    for batch in batches:
        done = pc.is_valid(batch.column(5))
        yield [np.asarray(c) for c in batch.filter(done).columns[1:]]
        rows = [np.asarray(c) for c in batch.filter(pc.invert(done)).columns[:5]]
        if not len(rows[0]):
            continue
        if head is not None:  # the run may have begun in an earlier batch
            rows = [np.concatenate((h, c)) for h, c in zip(head, rows)]
        lead, linked, to = _links(rows[0], rows[1])
        # The leader's further rows wait for another document, which may come in a later batch.
        last = np.flatnonzero(rows[0] == rows[0][-1])
        head = [c[last if lead[-1] else last[:1]] for c in rows]
        yield [*[c[linked] for c in rows[1:]], *[c[to] for c in rows[1:]]]


def _matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All matches of a task, merged some at a time."""
    held: list[list[np.ndarray]] = []
    size = 0
    for rows in _linked_rows(batches):
        held.append(rows)
        size += len(rows[0])
        if size >= MERGED_MATCHES:
            yield record_batch(_PAIRED, *merged_matches([np.concatenate(c) for c in zip(*held)]))
            held, size = [], 0
    if size:
        yield record_batch(_PAIRED, *merged_matches([np.concatenate(c) for c in zip(*held)]))


def _joined_stretches(rows: list[np.ndarray]) -> pa.RecordBatch:
    """Matched stretches of document pairs, joined where they overlap."""
    a, al, ac, ar, b, bl, bc, br = rows
    before, after = np.minimum(ac - al, bc - bl), np.minimum(ar - ac, br - bc)
    diagonal = ac - bc
    order = np.lexsort((diagonal, b, a))
    apart = (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0) | (np.diff(diagonal[order]) > DIAGONAL_GAP)
    band = np.empty(len(a), np.int64)
    band[order] = np.concatenate(([0], np.cumsum(apart)))
    start, end = bc - before, bc + after + 1
    order = np.lexsort((start, band))
    room = int(end.max()) + 1
    reach = np.maximum.accumulate(end[order] + band[order] * room)
    fresh = np.concatenate(([True], (start[order] + band[order] * room)[1:] > reach[:-1]))
    at = np.flatnonzero(fresh)

    def low(x: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(x[order], at)

    def high(x: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(x[order], at)

    def on_grid(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return first // GRID * GRID, -(-last // GRID) * GRID

    return record_batch(
        _CANDIDATES,
        low(a),
        *on_grid(low(ac - before), high(ac + after + 1)),
        low(b),
        *on_grid(low(start), high(end)),
    )


def _candidate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the matches of each document pair; rows come sorted by pair."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        held.append([np.asarray(c).astype(np.int64) for c in batch.columns])
        rows = [np.concatenate(c) for c in zip(*held)]
        pair_goes_on = (rows[0] == rows[0][-1]) & (rows[4] == rows[4][-1])
        cut = len(rows[0]) - int(pair_goes_on.sum())
        held = [[c[cut:] for c in rows]]
        if cut:
            yield _joined_stretches([c[:cut] for c in rows])
    if held:
        yield _joined_stretches(held[0])


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle hashes of the stretches asked for in each document."""
    for batch in batches:
        for piece in pieces([batch]):
            shingles, counts = shingle_hashes(piece.column(1).to_pylist())
            ends = np.cumsum(counts)
            out: list[tuple] = []
            size = 0
            for i, (doc_id, spans) in enumerate(zip(piece.column(0).to_pylist(), piece.column(2).to_pylist())):
                # Half of each hash is enough to compare two documents.
                own = shingles[ends[i] - counts[i] : ends[i]].astype(np.uint32).view(np.int32)
                for span in spans:
                    out.append((doc_id, span["from"], span["to"], own[span["from"] : span["to"]]))
                    size += len(out[-1][3])
                    if size > SLICE_ROOM:
                        yield record_batch(_SLICES, *zip(*out))
                        out, size = [], 0
            if out:
                yield record_batch(_SLICES, *zip(*out))


def dense_stretches(matched: np.ndarray, penalty: float, width: int) -> list[tuple[int, int]]:
    """Stretches ``[start, end)`` of at least ``width`` places that are mostly matched.

    A stretch starts and ends with matched places and has at most one unmatched
    place for every ``penalty`` matched ones.  Of all stretches long enough, the
    one with the best balance is taken first, and grows over a gap where the run
    of matched places behind it is no shorter than the gap.
    """
    # So many places of a stretch are matched at least.
    if np.count_nonzero(matched) * (penalty + 1) < width * penalty:
        return []
    edges = np.flatnonzero(np.diff(np.concatenate(([False], matched, [False])).astype(np.int8)))
    lows, highs = edges[::2], edges[1::2]
    sizes = highs - lows
    gaps = np.append(lows[1:] - highs[:-1], 0)
    # The balance before each run and after it.
    after = np.cumsum(sizes - penalty * np.append(0, gaps[:-1])) if len(lows) else sizes
    before = after - sizes
    out, left = [], [(0, len(lows))]
    while left:
        begin, stop = left.pop()
        if begin == stop or highs[stop - 1] - lows[begin] < width:
            continue
        own, ends = before[begin:stop], highs[begin:stop]
        # The last run from which a stretch to each end is long enough, and the best one up to it.
        reach = np.searchsorted(lows[begin:stop], ends - width, side="right") - 1
        least = np.minimum.accumulate(own)
        balance = np.where(reach >= 0, after[begin:stop] - least[reach], -np.inf)
        last = int(np.argmax(balance))
        score = balance[last]
        if score < 0:
            continue
        first, last = begin + int(np.argmin(own[: reach[last] + 1])), begin + last
        grown = True
        while grown:
            grown = False
            for run, gap, inside in ((first - 1, first - 1, first > begin), (last + 1, last, last + 1 < stop)):
                if inside and sizes[run] >= gaps[gap] and score + sizes[run] >= penalty * gaps[gap]:
                    score += sizes[run] - penalty * gaps[gap]
                    first, last, grown = min(first, run), max(last, run), True
        out.append((int(lows[first]), int(highs[last])))
        left += [(begin, first), (last + 1, stop)]
    return sorted(out)


def _penalty(similarity: float, places: int) -> float:
    """Matched places that each unmatched one takes, in texts of so many places."""
    # Finite, so that balances can be compared; one gap then outweighs all matches.
    return 2 * similarity / (1 - similarity) if similarity < 1 else float(places + 1)


def may_share_passage(a: np.ndarray, b: np.ndarray, width: int, penalty: float) -> bool:
    """Whether some stretch of ``b`` could be dense in shingles of ``a``; quick, and never wrong in saying no."""
    if min(len(a), len(b)) < width:
        return False
    known = np.sort(a)
    matched = known[np.minimum(np.searchsorted(known, b), len(known) - 1)] == b
    balance = np.concatenate(([0], np.cumsum(np.where(matched, 1, -penalty))))
    # The best balance of a stretch up to each place; it takes more than a rounding error to be below -1.
    return (balance[width:] - np.minimum.accumulate(balance[: len(balance) - width])).max() >= -1


def common_passages(a: np.ndarray, b: np.ndarray, width: int, similarity: float) -> list[tuple]:
    """``(a_start, a_end, b_start, b_end, similarity)`` of the passages two stretches share.

    Ends are exclusive.  A passage spans at least ``width`` shingles on either
    side; its similarity is the Jaccard coefficient of the two shingle sets.
    """
    penalty = _penalty(similarity, len(a) + len(b))
    # Most candidates end here: they have many shingles in common, but too far apart.
    if not may_share_passage(a, b, width, penalty):
        return []
    # Shingles by number, and sets of them as tables of which numbers are in.
    numbers, coded = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = coded[: len(a)], coded[len(a) :]

    def table(stretch: np.ndarray) -> np.ndarray:
        out = np.zeros(len(numbers), bool)
        out[stretch] = True
        return out

    def jaccard(one: np.ndarray, other: np.ndarray) -> float:
        return np.count_nonzero(one & other) / np.count_nonzero(one | other)

    def similar_part(own: np.ndarray, whole: np.ndarray, other: np.ndarray) -> tuple[int, int, float] | None:
        """The whole stretch, or else what of it the other side has, if that is similar enough."""
        found = jaccard(whole, other)
        if found >= similarity:
            return 0, len(own), found
        if np.count_nonzero(whole & other) < similarity * np.count_nonzero(other) * (1 - 1e-9):
            return None  # no part has more of the other side than the whole has
        for first, last in dense_stretches(other[own], penalty, width):
            found = jaccard(table(own[first:last]), other)
            if found >= similarity:
                return first, last, found
        return None

    out = []
    # Repetitive texts have many equal stretches and sets: each is compared once.
    sides: dict[bytes, list[tuple[int, int, np.ndarray]]] = {}
    parts: dict[tuple[bytes, bytes], tuple[int, int, float] | None] = {}
    for start, end in dense_stretches(table(a)[b], penalty, width):
        own = b[start:end]
        whole, text = table(own), own.tobytes()
        key = whole.tobytes()
        if key not in sides:
            sides[key] = [(x, y, table(a[x:y])) for x, y in dense_stretches(whole[a], penalty, width)]
        for low, high, other in sides[key]:
            pair = text, other.tobytes()
            if pair not in parts:
                parts[pair] = similar_part(own, whole, other)
            if parts[pair]:
                first, last, found = parts[pair]
                out.append((low, high, start + first, start + last, found))
    return out


def _verified(batches: Iterable[pa.RecordBatch], width: int, similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, a_from, b, b_from = (batch.column(i).to_pylist() for i in range(4))
        left, right = batch.column(4), batch.column(5)
        out = []
        for i in range(batch.num_rows):
            x, y = (np.asarray(s[i].values) for s in (left, right))
            for low, high, start, end, found in common_passages(x, y, width, similarity):
                tail = SHINGLE_WORDS - 1
                out.append(
                    (a[i], a_from[i] + low, a_from[i] + high + tail, b[i], b_from[i] + start, b_from[i] + end + tail, found)
                )
        if out:
            yield record_batch(_PASSAGES, *zip(*out))


def _part_batches(batches: Iterable[pa.RecordBatch], width: int, run: int) -> Iterator[pa.RecordBatch]:
    """Shingles of the parts of each text where a stretch of ``width`` can hold a shared run."""
    for piece in pieces(batches):
        shingles, counts = shingle_hashes(piece.column(1).to_pylist())
        text, place = _shared_places(piece, shingles, counts, run)
        if not len(text):
            continue
        ends = np.cumsum(counts)
        starts = ends - counts
        low = np.maximum(place + _half(run) - width, starts[text])
        high = np.minimum(place + width, ends[text])
        # Places ascend, and so do both ends of the parts around them.
        at = np.flatnonzero(np.append(True, (low[1:] > high[:-1]) | (text[1:] != text[:-1])))
        text, low, high = text[at], low[at], np.maximum.reduceat(high, at)
        own = shingles.astype(np.uint32).view(np.int32)
        ids, groups = (np.asarray(piece.column(c))[text] for c in (0, 2))
        yield record_batch(_PARTS, ids, groups, low - starts[text], [own[x:y] for x, y in zip(low, high)])


def _in_batches(schema: T.StructType, rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Record batches of ``(part_id, group, shingles, ...)``, a row per shingle."""
    held: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        ids, groups, *own = zip(*held)
        sizes = [len(x) for x in own[0]]
        return record_batch(schema, np.repeat(ids, sizes), np.repeat(groups, sizes), *[np.concatenate(x) for x in own])

    for row in rows:
        held.append(row)
        size += len(row[2])
        if size >= SLICE_ROOM:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _rare_places(width: int, spare: int) -> int:
    return min(2 * spare + 1, width)


def telling_shingles(
    shingles: np.ndarray, shared: np.ndarray, texts: np.ndarray, width: int, spare: int
) -> tuple[np.ndarray, np.ndarray]:
    """Shared shingles in stretches of ``width`` that lack at most ``spare``, and their rare places.

    ``shared`` are the shingles that other texts have, ``texts`` says how many.
    The ``_rare_places`` rarest places of each stretch are rare: a text that has
    all but ``spare`` places of the stretch has all but ``spare`` of these.
    """
    rarest = _rare_places(width, spare)
    order = np.argsort(shared)
    shared, texts = shared[order], texts[order]
    at = np.minimum(np.searchsorted(shared, shingles), len(shared) - 1)
    known = shared[at] == shingles
    lacking = np.concatenate(([0], np.cumsum(~known)))
    begins = np.flatnonzero(lacking[width:] - lacking[:-width] <= spare)
    if not len(begins):
        return shingles[:0], np.zeros(0, np.int64)
    rank = np.empty(len(shingles), np.int64)
    rank[np.lexsort((shingles, np.where(known, texts[at], 0)))] = np.arange(len(shingles))
    stretches = np.lib.stride_tricks.sliding_window_view(rank, width)
    rare = np.zeros(len(shingles), bool)
    for i in range(0, len(begins), RANKED_STRETCHES):
        some = begins[i : i + RANKED_STRETCHES]
        rare[(np.argpartition(stretches[some], rarest - 1, axis=1)[:, :rarest] + some[:, None]).ravel()] = True
    edges = np.bincount(begins, minlength=len(shingles) + 1) - np.bincount(begins + width, minlength=len(shingles) + 1)
    inside = (np.cumsum(edges)[:-1] > 0) & known
    own, number = np.unique(shingles[inside], return_inverse=True)
    return own, np.bincount(number, rare[inside], len(own)).astype(np.int64)


def _telling_batches(batches: Iterable[pa.RecordBatch], width: int, spare: int) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            ids, groups = (batch.column(i).to_pylist() for i in range(2))
            for i in range(batch.num_rows):
                own = (np.asarray(batch.column(c)[i].values) for c in (2, 3, 4))
                yield ids[i], groups[i], *telling_shingles(*own, width, spare)

    return _in_batches(_TELLING, rows())


def _between_groups(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` stands in several groups, and in how many rows it does."""
    same = W.partitionBy(key)
    return (
        rows.withColumn("several", F.min("group").over(same) < F.max("group").over(same))
        .withColumn("texts", F.count("*").over(same).cast("int"))
        .filter("several")
        .drop("several")
    )


def _missing_links(texts: DataFrame, found: DataFrame, width: int, run: int, spare: int, similarity: float) -> DataFrame:
    """Passages shared by documents that those ``found`` leave in different groups."""
    groups = connected_components(found.select("kept_id", "doc_id")).toDF("doc_id", "group")
    runs = (
        texts.select("doc_id", "digest", "runs")
        .join(groups, "doc_id", "left")
        .select("doc_id", "digest", F.coalesce("group", "doc_id").alias("group"), F.explode("runs").alias("run"))
    )
    # Of equal texts in a group one is enough: the others share all of it already.
    near = (
        _between_groups(runs, "run")
        .groupBy("group", "digest")
        .agg(F.min("doc_id").alias("doc_id"), F.collect_set("run").alias("near"))
    )
    parts = stored(
        texts.select("doc_id", "text", "digest")
        .join(near, ["doc_id", "digest"])
        .select("doc_id", "text", "group", "near")
        .mapInArrow(partial(_part_batches, width=width, run=run), _PARTS)
        .withColumn("part_id", F.monotonically_increasing_id()),
        "passage-parts",
    )
    shared = (
        _between_groups(parts.select("part_id", "group", F.explode(F.array_distinct("shingles")).alias("shingle")), "shingle")
        .groupBy("part_id")
        .agg(F.collect_list(F.struct("shingle", "texts")).alias("shared"))
        .select("part_id", F.col("shared.shingle").alias("shared"), F.col("shared.texts").alias("texts"))
    )
    telling = stored(
        parts.join(shared, "part_id")
        .select("part_id", "group", "shingles", "shared", "texts")
        .mapInArrow(partial(_telling_batches, width=width, spare=spare), _TELLING),
        "telling-shingles",
    )
    # Of two parts of different groups, one at least is not of the shingle's largest group.
    largest = (
        telling.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(F.max_by("group", "count").alias("largest"), F.count("*").alias("groups"))
        .filter("groups > 1")
    )
    one = telling.join(largest, "shingle").filter("group <> largest")
    one = one.select("shingle", "largest", F.col("part_id").alias("x"), F.col("group").alias("x_group"), F.col("rare").alias("x_rare"))
    other = telling.select("shingle", F.col("part_id").alias("y"), F.col("group").alias("y_group"), F.col("rare").alias("y_rare"))
    first = F.col("x") < F.col("y")
    pairs = stored(
        one.join(other, "shingle")
        .filter("x_group <> y_group and x_rare + y_rare > 0 and (y_group = largest or x < y)")
        .select(
            F.least("x", "y").alias("x"),
            F.greatest("x", "y").alias("y"),
            F.when(first, F.col("x_rare")).otherwise(F.col("y_rare")).alias("x_rare"),
            F.when(first, F.col("y_rare")).otherwise(F.col("x_rare")).alias("y_rare"),
        )
        .groupBy("x", "y")
        .agg(F.least(F.sum("x_rare"), F.sum("y_rare")).alias("common"))
        .filter(F.col("common") >= _rare_places(width, spare) - spare)
        .select("x", "y"),
        "passage-pairs",
    )
    x, y = (
        parts.select(*[F.col(c).alias(f"{s}{name}") for c, name in (("part_id", ""), ("doc_id", "_id"), ("from", "_from"), ("shingles", "_shingles"))])
        for s in "xy"
    )
    earlier = F.col("x_id") < F.col("y_id")

    def side(first: str, second: str, name: str) -> Column:
        return F.when(earlier, F.col(first)).otherwise(F.col(second)).alias(name)

    return (
        pairs.join(x, "x")
        .join(y, "y")
        .select(
            side("x_id", "y_id", "a"),
            side("x_from", "y_from", "a_from"),
            side("y_id", "x_id", "b"),
            side("y_from", "x_from", "b_from"),
            side("x_shingles", "y_shingles", "a_shingles"),
            side("y_shingles", "x_shingles", "b_shingles"),
        )
        .mapInArrow(partial(_verified, width=width, similarity=similarity), _PASSAGES)
        .distinct()
    )


def repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = MIN_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Passages that a document shares with one of a smaller id.

    Columns: ``kept_id, kept_start, kept_end`` (the earlier document and its
    word span), ``doc_id, start, end`` and ``similarity``.  Word spans count
    from 0 and exclude their end.  A passage shared by many documents links
    each of them to one that has it too, not every two of them; in all
    documents but the smallest it appears as ``doc_id``.  Repeats within one
    document, rows without an id, and texts shorter than a passage give no
    rows.
    """
    width = min_words - SHINGLE_WORDS + 1
    texts = id_and_text(docs, id_col, text_col).filter("doc_id is not null")
    # A passage has a stretch of `width` in which at most `spare` places are unmatched.  A changed
    # word takes four shingles or more in a row, so some run of the others is `run` long.
    spare = int(2 * width / (_penalty(similarity, width * 2) + 1))
    run = max(1, (width - spare) // (spare // 4 + 1))
    same = W.partitionBy("run", "salt")
    # Stored by itself, so that the many runs that no other document has are gone from disk.
    runs = stored(
        texts.mapInArrow(partial(_run_batches, width=width, run=run), _RUNS)
        .withColumn("common", F.max("shared").over(same) | (F.min("doc_id").over(same) < F.max("doc_id").over(same)))
        .filter("common")
        .groupBy("doc_id")
        .agg(F.collect_set("run").alias("runs")),
        "shared-runs",
    )
    # Copies have the same smallest run.  Side by side they are matched within a task, and few rows
    # are left to shuffle; rebalancing splits a partition of very many copies.
    texts = stored(
        texts.join(runs, "doc_id")
        .select("doc_id", "text", F.xxhash64("text").alias("digest"), "runs", F.array_min("runs").alias("least_run"))
        .hint("rebalance", "least_run")
        .sortWithinPartitions("least_run")
        .drop("least_run"),
        "passage-texts",
    )
    matches = (
        texts.select("doc_id", "text", "runs")
        .mapInArrow(partial(_combined_batches, width=width, run=run, functions=HASH_FUNCTIONS), _MATCHES)
        .repartition("hash")
        .sortWithinPartitions("hash", "doc_id", "centre")
        .mapInArrow(_matches, _PAIRED)
    )
    own = [F.col(c) for c in ("doc_id", "left", "centre", "right")]
    other = [F.col(c) for c in ("to_id", "to_left", "to_centre", "to_right")]
    earlier = F.col("doc_id") < F.col("to_id")
    pairs = matches.select(
        *[F.when(earlier, x).otherwise(y).alias(f"a{i}") for i, (x, y) in enumerate(zip(own, other))],
        *[F.when(earlier, y).otherwise(x).alias(f"b{i}") for i, (x, y) in enumerate(zip(own, other))],
    )
    candidates = stored(
        pairs.repartition("a0", "b0")
        .sortWithinPartitions("a0", "b0")
        .mapInArrow(_candidate_batches, _CANDIDATES),
        "passage-candidates",
    )
    sides = [
        candidates.select(F.col(s).alias("doc_id"), F.struct(F.col(f"{s}_from").alias("from"), F.col(f"{s}_to").alias("to")).alias("span"))
        for s in ("a", "b")
    ]
    wanted = sides[0].union(sides[1]).groupBy("doc_id").agg(F.collect_set("span").alias("spans"))
    # Both sides read the slices, so texts are moved once.
    slices = stored(
        texts.join(wanted, "doc_id").select("doc_id", "text", "spans").mapInArrow(_slice_batches, _SLICES), "passage-slices"
    )
    a, b = (slices.toDF(s, f"{s}_from", f"{s}_to", f"{s}_shingles") for s in ("a", "b"))
    found = stored(
        candidates.join(a, ["a", "a_from", "a_to"])
        .join(b, ["b", "b_from", "b_to"])
        .select("a", "a_from", "b", "b_from", "a_shingles", "b_shingles")
        .mapInArrow(partial(_verified, width=width, similarity=similarity), _PASSAGES)
        .distinct(),
        "passages-by-leader",
    )
    return found.union(_missing_links(texts, found, width, run, spare, similarity))


def merged_spans(spans: DataFrame) -> DataFrame:
    """``(doc_id, start, end)`` with overlapping and touching spans of a document merged."""
    before = W.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(before.rowsBetween(W.unboundedPreceding, -1))
    return (
        spans.select("doc_id", "start", "end")
        .distinct()
        .withColumn("fresh", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
        .withColumn("island", F.sum("fresh").over(before.rowsBetween(W.unboundedPreceding, 0)))
        .groupBy("doc_id", "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("island")
    )


def documents_with_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document that shares a passage with another one.

    ``component_id`` is the smallest document reachable over shared passages,
    ``n_repeated`` the number of words in shared passages, ``n_removable``
    those that a document of smaller id keeps, and ``spans`` the shared word
    spans in order.  Documents without a shared passage have no row.
    """
    found = stored(repeated_passages(docs, id_col, text_col), "passages")
    later = found.select("doc_id", "start", "end")
    earlier = found.select(F.col("kept_id").alias("doc_id"), F.col("kept_start").alias("start"), F.col("kept_end").alias("end"))
    words = F.sum(F.col("end") - F.col("start")).cast("long")
    shared = (
        merged_spans(later.union(earlier))
        .groupBy("doc_id")
        .agg(words.alias("n_repeated"), F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    removable = merged_spans(later).groupBy("doc_id").agg(words.alias("n_removable"))
    components = connected_components(found.select("kept_id", "doc_id")).toDF("doc_id", "component_id")
    return (
        shared.join(removable, "doc_id", "left")
        .join(components, "doc_id")
        .select("doc_id", "component_id", "n_repeated", F.coalesce("n_removable", F.lit(0)).alias("n_removable"), "spans")
    )


def _cut(batches: Iterable[pa.RecordBatch], text_at: int) -> Iterator[pa.RecordBatch]:
    """Take word spans, the last column, out of the texts."""
    for batch in batches:
        texts = batch.column(text_at).to_pylist()
        for i, spans in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
            if not spans:
                continue
            text = texts[i].encode()
            starts = np.append(word_spans(text)[0], len(text)).tolist()
            kept, at = [], 0
            for span in spans:
                kept.append(text[at : starts[span["start"]]])
                at = starts[span["end"]]
            texts[i] = b"".join([*kept, text[at:]]).decode()
        columns = list(batch.columns)[:-1]
        columns[text_at] = pa.array(texts, type=batch.schema.field(text_at).type)
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated passage left only in the document of the smallest id.

    All rows and columns stay; only texts change.  A text that was one long
    repeat becomes what stood around it, at times nothing.
    """
    spans = (
        merged_spans(stored(repeated_passages(docs, id_col, text_col), "passages"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__spans"))
        .withColumnRenamed("doc_id", "__doc_id")
    )
    joined = docs.join(spans, F.col(id_col).cast("long") == F.col("__doc_id"), "left").select(
        *[docs[c] for c in docs.columns], "__spans"
    )
    return joined.mapInArrow(partial(_cut, text_at=docs.columns.index(text_col)), docs.schema)
