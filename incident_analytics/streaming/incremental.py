"""Keeping the monthly table and the area coverage current as files arrive.

Base count files land in a folder over time, late rows for old months
included.  A Structured Streaming query reads them with the declared schema
and, for each micro-batch, writes that batch's partial aggregate to a delta
table partitioned by batch id.  The current result is the aggregate over all
deltas, so late rows simply add to earlier cells and nothing is dropped for
being late.

Finished months of the monthly table are kept as results.  A batch recomputes
the months that it has rows for, from the deltas of those months, and replaces
them; all others stay as they are.  Reading the table is a plain scan.

Exactly once: the stream's checkpoint records which files each batch read,
and a batch that is replayed after a failure rewrites only its own
``batch_id`` partition (dynamic partition overwrite) with the same rows, then
its months.  A restart therefore neither loses nor double-counts rows, and the
result does not depend on how files were split into batches.

Deltas keep the (cell, area) grain, because an exact distinct area count
cannot be added up from per-batch counts; an area seen again in a later
batch is counted once when the deltas are combined.

:func:`compact_state` merges the deltas written so far into a snapshot at the
same grain; a later batch then combines the newest snapshot with only the deltas
after it (partition pruning on month and batch id), so that a month stays cheap
to recompute however long the stream runs.  Compaction never removes files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from ..operators.ordering import largest_first
from ..schema import BASE_TO_MONTHLY, INCIDENTS_SCHEMA, MONTHLY_COLUMNS, MONTHLY_KEYS, MONTHLY_SCHEMA

DEFAULT_FILE_GLOB = "crime_by_lsoa*.parquet"

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
# Bytes of files that a task reads to aggregate them.  A row takes a few bytes in
# a file and some hundred in memory, and nearly every row is a group of its own.
AGGREGATED_BYTES = 8 << 20

_MONTHLY_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("ano", T.LongType()),
        T.StructField("mes", T.LongType()),
        T.StructField("bairro", T.StringType()),
        T.StructField("categoria_principal", T.StringType()),
        T.StructField("subcategoria", T.StringType()),
        T.StructField("lsoa_code", T.StringType()),
        T.StructField("total_crimes", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("month", T.LongType()),
    ]
)
_RESULT_SCHEMA = T.StructType([*MONTHLY_SCHEMA.fields, T.StructField("month", T.LongType())])

_AREA_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("bairro", T.StringType()),
        T.StructField("lsoa_code", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _paths(state_dir: str) -> tuple[str, str]:
    return f"{state_dir}/checkpoint", f"{state_dir}/deltas"


def _results_dir(state_dir: str) -> str:
    return f"{state_dir}/months"


def _snapshot_dir(state_dir: str) -> str:
    return f"{state_dir}/snapshots"


def _snapshot_commits_dir(state_dir: str) -> str:
    return f"{state_dir}/snapshot_commits"


_COMMIT_SCHEMA = T.StructType([T.StructField("complete", T.BooleanType()), T.StructField("upto", T.LongType())])


def _newest_snapshot(spark: SparkSession, state_dir: str) -> DataFrame:
    """Batch ids of snapshots whose data was fully written (a marker follows the data)."""
    return _read_deltas(spark, _snapshot_commits_dir(state_dir), _COMMIT_SCHEMA)


def read_incident_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str = DEFAULT_FILE_GLOB,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Base count files arriving in ``source_dir``, read with the declared schema.

    ``file_glob`` names files of the folder, or folders with the parts of a table.
    """
    reader = spark.readStream.schema(INCIDENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir}/{file_glob}")


def _read_deltas(spark: SparkSession, deltas_dir: str, schema: T.StructType) -> DataFrame:
    """All deltas written so far; none yet (no folder) reads as no rows."""
    try:
        return spark.read.schema(schema).parquet(deltas_dir)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@contextmanager
def _small_splits(spark: SparkSession) -> Iterator[None]:
    """Actions inside read files in parts that a task can aggregate in little memory."""
    before = spark.conf.get(_SPLIT_BYTES)
    spark.conf.set(_SPLIT_BYTES, AGGREGATED_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_BYTES, before)


def _source_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that reads files in small parts.

    A stream reads its files by the settings of the session that it was defined
    in, for as long as it runs; those of ``spark`` stay as they are.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set(_SPLIT_BYTES, AGGREGATED_BYTES)
    return own


def _snapshot_schema(schema: T.StructType) -> T.StructType:
    fields = [f for f in schema.fields if f.name != "batch_id"]
    return T.StructType(fields + [T.StructField("upto", T.LongType())])


def _state_parts(
    spark: SparkSession,
    state_dir: str,
    schema: T.StructType,
    last_batch: int | None = None,
    months: list[int] | None = None,
) -> DataFrame:
    """Newest snapshot plus the deltas of later batches, each under its ``batch_id``.

    The snapshot stands under the id of the last batch in it.  The newest snapshot's batch id is a scalar subquery, so the choice is
    made inside the plan; without a snapshot every delta is read.  With
    ``last_batch`` only deltas up to that batch are read, and with ``months``
    only the folders of those months.
    """
    _, deltas_dir = _paths(state_dir)
    deltas = _read_deltas(spark, deltas_dir, schema)
    snapshots = _read_deltas(spark, _snapshot_dir(state_dir), _snapshot_schema(schema))
    newest = _newest_snapshot(spark, state_dir).agg(F.coalesce(F.max("upto"), F.lit(-1))).scalar()
    columns = [f.name for f in schema.fields if f.name != "batch_id"]
    later = deltas.filter(F.col("batch_id") > newest)
    if last_batch is not None:
        later = later.filter(F.col("batch_id") <= F.lit(last_batch))
    if months is not None:
        later, snapshots = (df.filter(F.col("month").isin(months)) for df in (later, snapshots))
    return (
        snapshots.filter(F.col("upto") == newest)
        .select(*columns, F.col("upto").alias("batch_id"))
        .unionByName(later.select(*columns, "batch_id"))
    )


def _current_state(spark: SparkSession, state_dir: str, schema: T.StructType, last_batch: int | None = None) -> DataFrame:
    """The newest snapshot and all later deltas together, at the delta grain."""
    return _state_parts(spark, state_dir, schema, last_batch).drop("batch_id")


def compact_state(spark: SparkSession, state_dir: str, kind: str = "monthly") -> int | None:
    """Merge every delta written so far into a new snapshot; returns its batch id.

    ``kind`` is ``"monthly"`` or ``"areas"``, after the stream that wrote the
    state.  Safe to run while the stream runs: only batches up to the newest
    one present are merged, and a batch replayed after a failure rewrites the
    same rows the snapshot already holds.  With no batch newer than the
    newest snapshot it writes nothing.
    """
    schema = _MONTHLY_DELTA_SCHEMA if kind == "monthly" else _AREA_DELTA_SCHEMA
    _, deltas_dir = _paths(state_dir)
    newest = _read_deltas(spark, deltas_dir, schema).agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    done = _newest_snapshot(spark, state_dir).agg(F.max("upto")).first()[0]
    if done is not None and done >= newest:
        # Nothing new since the last snapshot; it is never rewritten while read.
        return int(done)
    # Batches the stream writes from now on are left for the next snapshot.
    current = _current_state(spark, state_dir, schema, last_batch=int(newest))
    path = f"{_snapshot_dir(state_dir)}/upto={newest}"
    if kind == "monthly":
        merged = current.groupBy(*MONTHLY_KEYS, "lsoa_code", "month").agg(F.sum("total_crimes").alias("total_crimes"))
        with _small_splits(spark):
            merged.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(path)
    else:
        current.distinct().write.mode("overwrite").parquet(path)
    # Readers only use a snapshot once its marker exists, never a half-written one.
    marker = spark.range(1).select(F.lit(True).alias("complete"))
    marker.coalesce(1).write.mode("overwrite").parquet(f"{_snapshot_commits_dir(state_dir)}/upto={newest}")
    return int(newest)


def _replace_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    """Write ``df``, replacing only the partitions that it has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def _write_delta(delta: DataFrame, batch_id: int, deltas_dir: str, *partitions: str) -> None:
    _replace_partitions(delta.withColumn("batch_id", F.lit(batch_id).cast("bigint")), deltas_dir, "batch_id", *partitions)


def monthly_delta(batch: DataFrame) -> DataFrame:
    """One batch's positive rows summed per (cell, area): the mergeable partial."""
    return (
        batch.filter(F.col("value") > 0)
        .groupBy(*[F.col(src).alias(dst) for src, dst in BASE_TO_MONTHLY.items()], "lsoa_code")
        .agg(F.sum("value").alias("total_crimes"))
    )


def _combined(parts: DataFrame) -> DataFrame:
    """Monthly rows from partial aggregates of any number of batches.

    One part has a single row for each area of a cell.  In months that only one
    part has, areas are therefore counted as they come; the others need their
    areas told apart, for which every row is shuffled.
    """
    ranges = parts.groupBy("month").agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"))
    several = F.col("month").isin([r["month"] for r in ranges.filter("first < last").collect()])

    def cells(rows: DataFrame, areas: Column) -> DataFrame:
        return rows.groupBy("month", *MONTHLY_KEYS).agg(
            F.sum("total_crimes").alias("total_crimes"), areas.alias("qtd_regioes_lsoa")
        )

    return cells(parts.filter(several), F.count_distinct("lsoa_code")).unionByName(
        cells(parts.filter(~several), F.count("lsoa_code"))
    )


def write_monthly_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Add one batch to the deltas and replace the months that it has rows for.

    The months are read from the delta as written, so that a batch is computed
    once; their number is that of the history at most.
    """
    spark, (_, deltas) = batch.sparkSession, _paths(state_dir)
    month = 12 * F.col("ano") + F.col("mes") - 1
    _write_delta(monthly_delta(batch).withColumn("month", month).hint("rebalance", "month"), batch_id, deltas, "month")
    own = _read_deltas(spark, deltas, _MONTHLY_DELTA_SCHEMA).filter(F.col("batch_id") == F.lit(batch_id))
    touched = [r["month"] for r in own.select("month").distinct().collect()]
    if touched:
        changed = _combined(_state_parts(spark, state_dir, _MONTHLY_DELTA_SCHEMA, months=touched))
        with _small_splits(spark):
            _replace_partitions(changed.hint("rebalance", "month"), _results_dir(state_dir), "month")


def area_delta(batch: DataFrame) -> DataFrame:
    """One batch's distinct (borough, area) pairs, rows without a code left out."""
    return (
        batch.filter(F.col("lsoa_code").isNotNull())
        .select(F.col("borough").alias("bairro"), "lsoa_code")
        .distinct()
    )


def _new_areas(batch: DataFrame, batch_id: int, deltas_dir: str) -> DataFrame:
    """The batch's (borough, area) pairs that no earlier batch has, so state grows with areas only.

    Pairs of the batch's own id do not count as known: a replay writes them again.
    """
    known = _read_deltas(batch.sparkSession, deltas_dir, _AREA_DELTA_SCHEMA).filter(F.col("batch_id") < F.lit(batch_id))
    new, old = area_delta(batch).alias("new"), known.alias("old")
    same = F.col("new.bairro").eqNullSafe(F.col("old.bairro")) & (F.col("new.lsoa_code") == F.col("old.lsoa_code"))
    return new.join(old, same, "left_anti")


def _write_area_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    _, deltas = _paths(state_dir)
    _write_delta(_new_areas(batch, batch_id, deltas), batch_id, deltas)


def _start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int, str], None],
    state_dir: str,
    available_now: bool,
    processing_time: str | None,
) -> StreamingQuery:
    checkpoint, _ = _paths(state_dir)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(partial(write_batch, state_dir=state_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_monthly_rollup_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    file_glob: str = DEFAULT_FILE_GLOB,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start keeping the monthly table current; progress and deltas live in ``state_dir``.

    ``available_now`` processes the files present and stops; otherwise the
    query keeps running.  Restarting with the same ``state_dir`` resumes.  The
    query runs in a session of its own with the settings that ``spark`` has now.
    """
    stream = read_incident_stream(_source_session(spark), source_dir, file_glob, max_files_per_trigger).select(
        *BASE_TO_MONTHLY, "value", "lsoa_code"
    )
    return _start(stream, write_monthly_batch, state_dir, available_now, processing_time)


def read_streamed_monthly(spark: SparkSession, state_dir: str) -> DataFrame:
    """The monthly table as of the batches written so far: a scan of the kept months."""
    return _read_deltas(spark, _results_dir(state_dir), _RESULT_SCHEMA).select(*MONTHLY_COLUMNS)


def start_areas_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    file_glob: str = DEFAULT_FILE_GLOB,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start keeping the distinct-area count of every borough current."""
    stream = read_incident_stream(spark, source_dir, file_glob, max_files_per_trigger).select(
        "borough", "lsoa_code"
    )
    return _start(stream, _write_area_batch, state_dir, available_now, processing_time)


def read_streamed_areas(spark: SparkSession, state_dir: str) -> DataFrame:
    """Distinct areas per borough as of the deltas written so far, largest first."""
    frame = _current_state(spark, state_dir, _AREA_DELTA_SCHEMA)
    return (
        frame.groupBy("bairro")
        .agg(F.count_distinct("lsoa_code").alias("total_lsoas_unicos"))
        .orderBy(*largest_first("total_lsoas_unicos"))
    )
