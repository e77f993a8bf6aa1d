"""Moving document columns between Spark and numpy in bounded pieces."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..workspace import fresh_path

# Text bytes handled at once inside a task.  Only memory depends on it: a
# longer document makes a piece of its own, whole.
PIECE_BYTES = 2_000_000

_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, text)`` with the text as UTF-8 bytes, NULL text as empty.

    Every other column is left behind, so its name can clash with nothing.
    """
    return docs.select(
        F.col(id_col).cast(T.LongType()).alias("doc_id"),
        F.coalesce(F.col(text_col).cast(T.BinaryType()), F.lit(b"")).alias("text"),
    )


def pieces(batches: Iterable[pa.RecordBatch], text_column: int = 1) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each piece holds about ``PIECE_BYTES`` of text."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text_column)), 0))
        piece = np.cumsum(sizes, dtype=np.int64) // PIECE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


_TYPES = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "string": T.StringType(),
    "binary": T.BinaryType(),
    "longs": T.ArrayType(T.LongType()),
    "ints": T.ArrayType(T.IntegerType()),
}


def columns(spec: str) -> T.StructType:
    """A schema from ``"name type, name type"``, without needing a running session."""
    return T.StructType([T.StructField(n, _TYPES[t]) for n, t in (c.split() for c in spec.split(","))])


def record_batch(schema: T.StructType, *columns) -> pa.RecordBatch:
    """A record batch of ``columns`` typed and named by a Spark schema."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    arrays = [
        c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type)
        for c, f in zip(columns, arrow)
    ]
    return pa.RecordBatch.from_arrays(arrays, names=arrow.names)


def stored(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage: whatever is read several times is computed once, and a
    lost executor costs only a reread.  Shuffle files that led to the result
    are of no more use and go when it is written.

    Spark writes and reads thousands of rows of a file at once.  Tables whose
    rows take megabytes set ``rows_per_file``, so that few are in memory.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_path(spark, label)
    before = spark.conf.get(_CLEAN_SHUFFLES, "false")
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
