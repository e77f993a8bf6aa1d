"""Hard negatives: rows of another label that are nearly as close as a positive.

1. Vectors become whole numbers, are put in the order of a Hilbert curve, and
   are stored in blocks of neighbours.  Each block is a Parquet row group of its
   own and carries the smallest and largest value of every dimension.
2. Interval arithmetic on these gives the highest and lowest score that any row
   of a block can have with an anchor.  An anchor reads the blocks that may hold
   one of its nearest rows of the same label, its positives.
3. Each positive's score opens a window of scores for negatives, and the anchor
   reads the blocks that can reach into it and beat what was found before.

Anchors that are neighbours on the curve are searched together, starting from
the blocks around them.  Scores are exact integers, and no row is left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import fresh_path
from .batches import columns, record_batch

# Rows per block, and anchors searched together.
BLOCK_ROWS = 512
GROUP_ANCHORS = 512
# Vectors that set the grid of the curve: quartiles of every dimension.
SAMPLE = 4_096
# Whole numbers are held to this size, so that scores of up to 2,048 dimensions fit 64 bits.
LARGEST = 1 << 26

_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_ROWS = columns("vec_id long, label long, place binary, vector binary")
_BLOCKS = columns("place binary, low binary, high binary, ids binary, labels binary, vectors binary")
_MINED = columns("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid coordinates, as sortable bytes.

    Works through the bits from the highest to the lowest: a cell's half in each
    dimension tells how the part of the curve inside it is turned or mirrored.
    """
    axes = [c.copy() for c in cells.T.astype(np.int64)]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turn = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    turned = np.stack([axis ^ turn for axis in axes], axis=1)
    planes = [(turned >> bit) & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes, axis=1).astype(np.uint8), axis=1)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """List column as a matrix; shorter lists end in zeros."""
    lengths = np.asarray(pc.list_value_length(vectors))
    row = np.repeat(np.arange(len(vectors)), lengths)
    out = np.zeros((len(vectors), width))
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.asarray(vectors.flatten())
    return out


def _binaries(rows: np.ndarray) -> list[bytes]:
    return [r.tobytes() for r in rows]


def _placed(batches: Iterable[pa.RecordBatch], quartiles: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    """Whole-number vectors and their places on the curve."""
    for batch in batches:
        vectors = _matrix(batch.column(2), quartiles.shape[1])
        cells = (vectors[None] > quartiles[:, None]).sum(axis=0)
        whole = np.clip(np.floor(vectors * scale), -LARGEST, LARGEST).astype(np.int32)
        yield record_batch(_ROWS, batch.column(0), batch.column(1), _binaries(hilbert_places(cells, 2)), _binaries(whole))


def _whole(vectors: Sequence[bytes], rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.int32).reshape(rows, -1)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows packed into blocks, with the range of every dimension."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            whole = _whole(part.column(3).to_pylist(), part.num_rows)
            ids, labels = (np.asarray(part.column(i)).astype(np.int64).tobytes() for i in (0, 1))
            yield record_batch(
                _BLOCKS, [part.column(2)[0].as_py()], [whole.min(axis=0).tobytes()], [whole.max(axis=0).tobytes()], [ids], [labels], [whole.tobytes()]
            )


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two whole-number matrices."""
    largest = [int(np.abs(m).max(initial=0)) for m in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 1 << 53:  # doubles hold such sums exactly
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def score_range(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each anchor can have with a row of each block."""
    above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return _product(above, low) + _product(below, high), _product(above, high) + _product(below, low)


class BlockFiles:
    """The stored blocks: one file after another along the curve."""

    def __init__(self, paths: list[str], places: list[bytes]):
        self.paths, self.places = paths, places
        self.rows_read = 0

    def best(
        self, place: bytes, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, who: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first ``k`` rows for each window, as ``(window, score, vec_id)`` in order.

        A window belongs to the anchor numbered ``who`` and takes the scores from
        ``low`` to ``high`` of rows that have the anchor's label, or another one.
        """
        found = (np.zeros(0, np.int64),) * 3
        needed = low.copy()  # the least score that still changes a window's result
        home = max(0, sum(p <= place for p in self.places) - 1)
        for at in sorted(range(len(self.paths)), key=lambda i: abs(i - home)):
            store, name = fs.FileSystem.from_uri(self.paths[at])
            with store.open_input_file(name) as source:
                file = pq.ParquetFile(source)
                zones = file.read(columns=["low", "high"])
                least, most = score_range(anchors, *(_whole(zones.column(i).to_pylist(), zones.num_rows) for i in (0, 1)))
                for block in np.argsort(-most.max(axis=0), kind="stable"):
                    open_ = np.flatnonzero((most[who, block] >= needed) & (least[who, block] <= high))
                    if not len(open_):
                        continue
                    rows = file.read_row_group(int(block), columns=["ids", "labels", "vectors"])
                    row_ids, row_labels = (np.frombuffer(rows.column(i)[0].as_py(), np.int64) for i in (0, 1))
                    self.rows_read += len(row_ids)
                    own, windows = np.unique(who[open_], return_inverse=True)
                    scores = _product(anchors[own], _whole([rows.column(2)[0].as_py()], len(row_ids)))
                    fits = (labels[own, None] == row_labels) == same
                    fits &= ids[own, None] != row_ids
                    scores = scores[windows]
                    hit, row = np.nonzero(fits[windows] & (scores >= needed[open_, None]) & (scores <= high[open_, None]))
                    if len(hit):
                        new = (open_[hit], scores[hit, row], row_ids[row])
                        found = _first(k, *(np.concatenate(pair) for pair in zip(found, new)))
                        full = np.flatnonzero(np.bincount(found[0], minlength=len(who)) == k)
                        last = np.searchsorted(found[0], full, side="right") - 1
                        needed[full] = found[1][last]
        return found


def _first(k: int, window: np.ndarray, score: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each window, ties by the smaller id."""
    order = np.lexsort((ids, -score, window))
    window, score, ids = window[order], score[order], ids[order]
    kept = places_within(window) < k
    return window[kept], score[kept], ids[kept]


def places_within(window: np.ndarray) -> np.ndarray:
    """Place, from 0, of each entry among those of the same value; equal values stand together."""
    return np.arange(len(window)) - np.searchsorted(window, window)


def mined(
    batches: Iterable[pa.RecordBatch], files: BlockFiles, positives: int, negatives: int, low_pct: int, high_pct: int
) -> Iterator[pa.RecordBatch]:
    """Positives and hard negatives of batches of anchors."""
    for batch in batches:
        for start in range(0, batch.num_rows, GROUP_ANCHORS):
            part = batch.slice(start, GROUP_ANCHORS)
            n = part.num_rows
            ids, labels = (np.asarray(part.column(i)).astype(np.int64) for i in (0, 1))
            search = partial(files.best, part.column(2)[n // 2].as_py(), ids, labels, _whole(part.column(3).to_pylist(), n))
            who, score, positive = search(np.arange(n), np.full(n, _LOWEST), np.full(n, _HIGHEST), True, positives)
            low, high = -(-low_pct * score // 100), high_pct * score // 100
            window, reached, negative = search(who, low, high, False, negatives)
            yield record_batch(
                _MINED, ids[who[window]], positive[window], places_within(window) + 1, negative, score[window], reached
            )


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low_pct: int = 50,
    high_pct: int = 95,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Components become ``floor(scale * x)``, and a score is the inner product of
    two rows; higher ones come first, ties by the smaller id.  For each anchor
    (``is_anchor`` is a condition on ``vec_id``) the first ``positives`` other
    rows of its label are taken, and for each of these the first ``negatives``
    rows of another label that score ``low_pct`` to ``high_pct`` percent as high.
    There may be fewer, or none.

    Rows without an id, label or vector, and vectors with a NULL or non-finite
    component, take no part.  Shorter vectors count as ending in zeros.  A
    repeated row is another row to all others, but not to its own copies.
    """
    x = F.col("vector")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = (
        vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
        .dropna()
        .filter(usable)
    )
    spark = vectors.sparkSession
    width, anchors = rows.agg(F.max(F.size("vector")), F.count_if(is_anchor)).first()
    if not anchors:
        return spark.createDataFrame([], _MINED)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    quartiles = np.quantile(_matrix(sample, width), (0.25, 0.5, 0.75), axis=0)
    placed = partial(_placed, quartiles=quartiles, scale=scale)

    path = fresh_path(spark, "vector-blocks")
    along = rows.mapInArrow(placed, _ROWS).repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    along.mapInArrow(_blocks, _BLOCKS).write.option("parquet.block.row.count.limit", 1).parquet(path)
    # One row for each file of blocks.
    stored = spark.read.schema(_BLOCKS).parquet(path).groupBy(F.input_file_name().alias("path")).agg(F.min("place").alias("place"))
    files = sorted((bytes(r["place"]), r["path"]) for r in stored.collect())

    tasks = max(-(-anchors // GROUP_ANCHORS), min(2 * spark.sparkContext.defaultParallelism, -(-anchors // 32)))
    search = partial(
        mined,
        files=BlockFiles([f for _, f in files], [p for p, _ in files]),
        positives=positives,
        negatives=negatives,
        low_pct=low_pct,
        high_pct=high_pct,
    )
    return rows.filter(is_anchor).mapInArrow(placed, _ROWS).repartitionByRange(tasks, "place", "vec_id").mapInArrow(search, _MINED)
