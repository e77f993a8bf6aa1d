"""Nearest neighbours of vectors by cross-polytope hashing.

A table turns unit vectors by a pseudo-random rotation, random signs and a fast
Hadamard transform three times over, and files each under the signed axis
nearest to it.  A query looks into the buckets of its nearest axes in every
table, and all vectors found there are ranked by their exact distance.

Buckets know directions only.  A short vector can be near at an angle too wide
for them; a query compares itself exactly with all vectors of the lengths at
which that could still beat its last neighbour.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import columns, record_batch, stored

NEIGHBOURS = 10
# Rotations, and buckets that a query looks into in each.  With 12 of the 128
# buckets that 64 dimensions have, about 0.97 of the true neighbours are found
# even where they stand at an angle of 66 degrees.
TABLES = 8
PROBES = 12
# Cosine of that angle.
WIDE = 0.407
# Bands of vector length for each doubling.
BANDS = 4
# Vectors of a bucket compared in one group; larger buckets are cut into blocks.
BLOCK_ROWS = 20_000
SEED = 7

_FILED = T.StructType(
    [*columns("at int, bucket int, vec_id long"), T.StructField("vector", T.ArrayType(T.DoubleType()))]
)
_FOUND = columns("query_id long, vec_id long, score double")


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the row length is a power of two."""
    n, size = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(n, size // (2 * half), 2, half)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(n, size)
        half *= 2
    return x / np.sqrt(size)


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each vector after a table's rotation, nearest first.

    Axis ``i`` has number ``i``, its opposite ``i`` plus the padded dimension.
    """
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    rng = np.random.default_rng((SEED, table))
    for _ in range(3):
        turned = hadamard(turned * rng.choice((-1.0, 1.0), size))
    both = np.concatenate((turned, -turned), axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _by_dimension(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and a matrix of the vectors of each dimension that occurs."""
    sizes = np.asarray(vectors.value_lengths())
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield np.asarray(ids)[rows], np.asarray(vectors.take(pa.array(rows)).flatten()).reshape(len(rows), size)


def _file(batches: Iterable[pa.RecordBatch], tables: int, probes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, vectors in _by_dimension(*batch.columns):
            units = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            offsets = pa.array(np.arange(len(ids) + 1) * vectors.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(vectors.ravel()))
            for table in range(tables):
                for bucket in nearest_axes(units, table, probes).T:
                    yield record_batch(_FILED, np.full(len(ids), table), bucket, ids, lists)


def _nearest(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest candidates of every query, other than itself, by exact distance."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if queries.num_rows and candidates.num_rows:
        sides = [_by_dimension(*(t[c].combine_chunks() for c in ("vec_id", "vector"))) for t in (queries, candidates)]
        there = {x.shape[1]: (ids, x, (x**2).sum(axis=1)) for ids, x in sides[1]}
        for own, vectors in sides[0]:
            if vectors.shape[1] not in there:
                continue
            ids, x, squares = there[vectors.shape[1]]
            last = min(k, len(ids)) - 1
            for query, y in zip(own, vectors):
                rough = np.where(ids == query, np.inf, squares - 2 * (x @ y) + y @ y)
                # Rounding may swap near ties, so the exact distance decides among those too.
                limit = np.partition(rough, last)[last] + 1e-9 * (squares + y @ y)
                near = np.flatnonzero((rough <= limit) & (rough < np.inf))
                exact = np.sqrt(((x[near] - y) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], exact))[:k]
                found.append((np.full(len(best), query), ids[near[best]], exact[best]))
    return pa.Table.from_batches([record_batch(_FOUND, *map(np.concatenate, zip(*found)))])


def _in_blocks(queries: DataFrame, filed: DataFrame, k: int) -> DataFrame:
    """Compare queries with the vectors filed under the same table and bucket, block by block."""
    key = ["at", "bucket", "block"]
    # One row for each bucket of each table, however many vectors there are.  Without
    # the hint Spark may broadcast the queries instead, with a vector for every probe.
    sizes = filed.groupBy("at", "bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    both = [
        df.join(F.broadcast(sizes), ["at", "bucket"]).select(*[F.col(c).alias(c) for c in ("at", "bucket", "vec_id", "vector")], block.alias("block"))
        for df, block in (
            (queries, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))),
            (filed, F.pmod(F.hash("vec_id"), F.col("blocks"))),
        )
    ]
    asked, dealt = (df.groupBy(*key) for df in both)
    return asked.cogroup(dealt).applyInArrow(lambda q, c: _nearest(q, c, k), _FOUND)


def _length(vector: Column) -> Column:
    """Euclidean length, scaled so that squares stay finite."""

    def scaled(most: Column) -> Column:
        return most * F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + (x / most) * (x / most)))

    # As an element, the largest value is computed once and not for every other value.
    return F.transform(F.array(F.array_max(F.transform(vector, F.abs))), scaled)[0]


def _band(length: Column) -> Column:
    return F.floor(F.log2(length) * BANDS).cast("int")


def _at_wide_angles(queries: DataFrame, valid: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """Neighbours among the vectors that could be nearer than the ``k``-th found, at a wider angle than buckets cover.

    By the law of cosines these have lengths ``r`` with
    ``r^2 - 2 r l WIDE + l^2 < d^2``, for a query of length ``l`` and distance ``d``.
    """
    own, last = _length(F.col("vector")), F.col("score")
    middle = F.col("length") * WIDE
    spread = last * last - F.col("length") * F.col("length") * (1 - WIDE * WIDE)
    open_ones = (
        queries.join(found.filter(F.col("rank") == k).select("query_id", "score"), F.col("query_id") == F.col("vec_id"))
        .withColumn("length", own)
        .filter(spread >= 0)
        .withColumn("low", middle - F.sqrt(spread))
        .withColumn("high", middle + F.sqrt(spread))
        .select("vec_id", "vector", F.when(F.col("low") > 0, _band(F.col("low"))).alias("from"), _band(F.col("high")).alias("to"))
    )
    filed = valid.select(F.lit(0).alias("at"), _band(own).alias("bucket"), "vec_id", "vector")
    # A few rows, however many vectors there are.
    bands = filed.select("at", "bucket").distinct()
    inside = (F.col("from").isNull() | (F.col("bucket") >= F.col("from"))) & (F.col("bucket") <= F.col("to"))
    asked = open_ones.join(F.broadcast(bands), inside).select("at", "bucket", "vec_id", "vector")
    return _in_blocks(asked, filed, k)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = W.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = NEIGHBOURS,
    tables: int = TABLES,
    probes: int = PROBES,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each query.

    ``is_query`` is a condition over ``vec_id``; all other rows are candidates,
    and so are the other queries.  ``score`` is the Euclidean distance, ties go
    to the smaller id.  Rows whose id or vector is NULL, or whose vector is
    empty, zero or has NULL or non-finite values, take no part.  A query that
    finds fewer than ``k`` in its buckets is compared with all vectors.
    """
    value = F.col("vector")
    usable = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    valid = (
        vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .filter(F.col("vec_id").isNotNull() & usable & F.exists(value, lambda v: v != 0))
    )
    queries = valid.filter(is_query).dropDuplicates(["vec_id"])
    filed = stored(valid.mapInArrow(partial(_file, tables=tables, probes=1), _FILED), "vector-index")
    asked = queries.mapInArrow(partial(_file, tables=tables, probes=probes), _FILED)
    found = stored(_best(_in_blocks(asked, filed, k), k), "neighbours")
    short = queries.join(found.filter(F.col("rank") == k), F.col("query_id") == queries["vec_id"], "left_anti")
    found = _best(found.drop("rank").unionByName(_at_wide_angles(queries, valid, found, k)), k)
    if not short.isEmpty():
        # Everything as one bucket, in blocks.
        whole = [df.select(F.lit(0).alias("at"), F.lit(0).alias("bucket"), "vec_id", "vector") for df in (short, valid)]
        found = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(
            _best(_in_blocks(*whole, k), k)
        )
    return found.select("query_id", "rank", "vec_id", "score")
