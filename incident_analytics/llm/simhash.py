"""Near-duplicate documents by SimHash fingerprints, looked up in BK-trees.

1. Every document gets a 64-bit fingerprint from its word shingles.
2. Distinct fingerprints are dealt to shards.  The 64 bits are cut into
   ``radius + 2`` blocks; two fingerprints that differ in at most ``radius``
   bits agree on two whole blocks at least, so they meet in the shard of those
   two blocks.
3. Each shard is a BK-tree: the children of a node are keyed by their Hamming
   distance to it, and a search follows only the edges whose key is within the
   radius of the distance between the query and the node.
4. The links found join fingerprints, and so their documents, into components.

A shard with very many members is cut into parts; every two parts meet in a
group of their own, so no group outgrows a task and no link is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import columns, id_and_text, pieces, record_batch, stored
from .components import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
# Bytes of a text cut into words at once, and hashes held before their bits are counted.
SLICE_BYTES = 1_000_000
HELD_HASHES = 200_000
# Members of a shard that meet in one group; larger shards are cut into parts.
SHARD_PART = 2_000
# Fingerprints whose trees are built and searched together in a task.
FOREST_ROWS = 100_000
# Pairs of query and node held at once during a search.
SEARCH_PAIRS = 500_000

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_FINGERPRINTS = columns("doc_id long, fingerprint long")
_LINKS = columns("a long, b long")


def _shingle_hashes(text: bytes, size: int) -> Iterator[list[int]]:
    """XXH64 of a text's shingles, those of about ``SLICE_BYTES`` at a time."""
    words: list[bytes] = []
    at, found = 0, False
    while at < len(text):
        space = _SPACE.search(text, at + SLICE_BYTES)
        end = space.start() if space else len(text)
        words += text[at:end].lower().split()  # bytes.lower changes A-Z only
        at = end
        if len(words) >= size:
            yield [xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*(words[k:] for k in range(size))))]
            found = True
            del words[: len(words) - size + 1]
    if words and not found:
        yield [xxhash.xxh64_intdigest(b" ".join(words), SEED)]


def simhash(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprints of texts: each bit is the majority over the shingles' XXH64 hashes.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  A text
    of fewer words than a shingle is one shingle; one without words gets 0.
    However long a text is, only the hashes of a slice of it are held.
    """
    counts, ones = np.zeros(len(texts), np.int64), np.zeros((len(texts), 64), np.int64)
    hashes: list[int] = []
    owners: list[int] = []
    starts: list[int] = []

    def add() -> None:
        if hashes:
            bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1)
            # A text stands once at most among the owners.
            ones[owners] += np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
            counts[owners] += np.diff(np.append(starts, len(hashes)))
        for held in (hashes, owners, starts):
            held.clear()

    for i, text in enumerate(texts):
        for found in _shingle_hashes(text, shingle_words):
            if len(hashes) >= HELD_HASHES or (owners and owners[-1] == i):
                add()
            owners.append(i)
            starts.append(len(hashes))
            hashes += found
    add()
    return np.packbits(ones * 2 > counts[:, None], axis=1).view(np.uint64).ravel()


def _fingerprint_batches(batches: Iterable[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        found = simhash(piece.column(1).to_pylist(), shingle_words)
        yield record_batch(_FINGERPRINTS, piece.column(0), found.view(np.int64))


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``(doc_id, fingerprint)`` for every document, the fingerprint as a signed 64-bit value."""
    return id_and_text(docs, id_col, text_col).mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words), _FINGERPRINTS
    )


class BKForest:
    """BK-trees over distinct 64-bit values, one tree for each group of values.

    Nodes are numbered as the values are.  ``edges`` holds, for every node but
    the roots, ``parent * 65 + distance to the parent``, sorted; ``child``
    names the node each edge leads to.
    """

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        """``groups`` numbers each value's group, in ascending order."""
        self.values = values
        _, first, inverse = np.unique(groups, return_index=True, return_inverse=True)
        self.roots = first[inverse]
        at = self.roots.copy()
        rest = np.flatnonzero(at != np.arange(len(values)))
        edges, child = [], []
        while len(rest):
            # Each value steps down one edge; the first to need an edge becomes its node.
            key = at[rest] * 65 + np.bitwise_count(values[rest] ^ values[at[rest]])
            new, first, inverse = np.unique(key, return_index=True, return_inverse=True)
            edges.append(new)
            child.append(rest[first])
            at[rest] = rest[first][inverse]
            rest = rest[at[rest] != rest]
        edges = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        child = np.concatenate(child) if child else np.zeros(0, np.int64)
        order = np.argsort(edges)
        self.edges, self.child = edges[order], child[order]

    def within(self, radius: int, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, node) of each query's own tree that differ in at most ``radius`` bits."""
        waiting = [(q, self.roots[q]) for q in np.array_split(queries, len(queries) // SEARCH_PAIRS + 1)]
        while waiting:
            query, node = waiting.pop()
            if len(query) > SEARCH_PAIRS:
                half = len(query) // 2
                waiting += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            near = (distance <= radius) & (query != node)
            if near.any():
                yield query[near], node[near]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
            count = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), side="right") - low
            if total := int(count.sum()):
                edge = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(total)
                waiting.append((np.repeat(query, count), self.child[edge]))


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking ``a`` to ``b``: the smallest label of each component."""
    while True:
        low = np.minimum(labels[a], labels[b])
        if (labels[a] == low).all() and (labels[b] == low).all():
            return labels
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _forest_links(values: np.ndarray, groups: np.ndarray, radius: int) -> pa.RecordBatch:
    """One link from each member to the first of its component within the group."""
    forest = BKForest(values, groups)
    labels = np.arange(len(values))
    for query, node in forest.within(radius, np.arange(len(values))):
        labels = _joined(labels, query, node)
    linked = labels != np.arange(len(values))
    return record_batch(_LINKS, values[linked].view(np.int64), values[labels[linked]].view(np.int64))


def _shard_links(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal shard keys; rows come sorted by shard."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def forest(last: bool) -> Iterator[pa.RecordBatch]:
        shards, values = (np.concatenate(x) for x in zip(*held))
        starts = np.concatenate(([0], np.flatnonzero((shards[1:] != shards[:-1]).any(axis=1)) + 1))
        groups = np.zeros(len(values), np.int64)
        groups[starts[1:]] = 1
        end = len(values) if last else starts[-1]  # the last shard may go on in the next batch
        held[:] = [(shards[end:], values[end:])] if end < len(values) else []
        if end:
            yield _forest_links(values[:end], np.cumsum(groups)[:end], radius)

    for batch in batches:
        at, bits, meeting, values = (np.asarray(c) for c in batch.columns)
        held.append((np.stack((at, bits, meeting), axis=1), values.view(np.uint64)))
        if sum(len(v) for _, v in held) >= FOREST_ROWS:
            yield from forest(last=False)
    if held:
        yield from forest(last=True)


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``radius`` bits apart.

    ``distinct`` has one column of distinct fingerprints.  Within a shard only
    the links that are needed to connect its members come back, not all pairs.
    """
    name = distinct.columns[0]
    edges = np.linspace(0, 64, radius + 3).astype(int)
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("at"), F.col(name).bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    dealt = distinct.select(F.col(name).alias("fp"), F.inline(keys))
    shared = dealt.groupBy("at", "bits").agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / SHARD_PART).cast("long")
    part = F.pmod(F.xxhash64("fp"), parts)
    # Numbers of the two parts that meet: (part, other) in ascending order.
    meetings = F.when(parts == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(
            F.array_remove(F.sequence(F.lit(0).cast("long"), parts - 1), part),
            lambda other: F.least(part, other) * parts + F.greatest(part, other),
        )
    )
    return (
        dealt.join(shared, ["at", "bits"])
        .select(F.col("at").cast("long").alias("at"), "bits", F.explode(meetings).alias("meeting"), "fp")
        .repartition("at", "bits", "meeting")
        .sortWithinPartitions("at", "bits", "meeting", "fp")
        .mapInArrow(partial(_shard_links, radius=radius), _LINKS)
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included.  Empty and NULL texts have fingerprint 0 and are
    linked like any other.  A repeated row comes back as often as it is given;
    a NULL id counts for no component, and gets one only from its copies.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(fingerprint_links(first.select("fingerprint"), radius))
    classes = first.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    class_of = classes.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(class_of, "fingerprint").select("doc_id", "fingerprint", "component_id")
