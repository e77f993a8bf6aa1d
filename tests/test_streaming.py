"""Streaming rollups: late rows, restarts and batch splits change nothing."""

from __future__ import annotations

from incident_analytics.operators import reports, rollup
from incident_analytics.schema import INCIDENTS_SCHEMA
from incident_analytics.streaming import incremental

# Made-up base rows: repeats, late rows for an old month, NULL keys and codes.
FIRST = [
    ("Q1", "Crownmarket", "Drugs", "Other Drugs", 3, 2010, 1),
    ("Q1", "Crownmarket", "Drugs", "Other Drugs", 3, 2010, 1),
    ("Q2", "Crownmarket", "Drugs", "Other Drugs", 0, 2010, 1),
    ("Q3", None, "Robbery", "Personal Property", 2, 2010, 2),
]
SECOND = [
    ("Q2", "Crownmarket", "Drugs", "Other Drugs", 4, 2010, 1),
    (None, "Crownmarket", "Drugs", "Other Drugs", 5, 2010, 1),
    ("Q4", "Old Guildgate", None, None, 7, 2016, 12),
]
THIRD = [
    ("Q1", "Crownmarket", "Drugs", "Other Drugs", 1, 2010, 1),
    ("Q5", "St Aldric's Vale", "Drugs", "Other Drugs", -2, 2011, 5),
]


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, INCIDENTS_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _land_file(spark, source, name, rows, staging):
    """Write one Parquet file into ``source`` under ``name``.parquet."""
    import glob
    import os

    _land(spark, staging, name, rows)
    (part,) = glob.glob(f"{staging}/{name}/part-*.parquet")
    os.rename(part, f"{source}/crime_by_lsoa-{name}.parquet")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_restart_and_late_rows_match_batch(spark, tmp_path):
    source, staging, state = tmp_path / "in", tmp_path / "staging", str(tmp_path / "state")
    source.mkdir()
    _land_file(spark, source, "a", FIRST, staging)
    incremental.start_monthly_rollup_stream(spark, str(source), state, available_now=True).awaitTermination()
    _land_file(spark, source, "b", SECOND, staging)
    _land_file(spark, source, "c", THIRD, staging)
    # Restart on the same state folder: the first file must not count twice.
    incremental.start_monthly_rollup_stream(spark, str(source), state, available_now=True).awaitTermination()
    expected = rollup.monthly_rollup(spark.createDataFrame(FIRST + SECOND + THIRD, INCIDENTS_SCHEMA))
    assert _sorted(incremental.read_streamed_monthly(spark, state)) == _sorted(expected)


def test_batch_split_does_not_matter(spark, tmp_path):
    source, staging = tmp_path / "in", tmp_path / "staging"
    source.mkdir()
    for name, rows in (("a", FIRST), ("b", SECOND), ("c", THIRD)):
        _land_file(spark, source, name, rows, staging)
    one_by_one, all_at_once = str(tmp_path / "s1"), str(tmp_path / "s2")
    incremental.start_monthly_rollup_stream(spark, str(source), one_by_one, max_files_per_trigger=1, available_now=True).awaitTermination()
    incremental.start_monthly_rollup_stream(spark, str(source), all_at_once, available_now=True).awaitTermination()
    assert _sorted(incremental.read_streamed_monthly(spark, one_by_one)) == _sorted(
        incremental.read_streamed_monthly(spark, all_at_once)
    )


def test_replayed_batch_is_not_counted_twice(spark, tmp_path):
    state = str(tmp_path / "state")
    batch = spark.createDataFrame(FIRST, INCIDENTS_SCHEMA)
    incremental.write_monthly_batch(batch, 0, state)
    incremental.write_monthly_batch(batch, 0, state)
    expected = rollup.monthly_rollup(batch)
    assert _sorted(incremental.read_streamed_monthly(spark, state)) == _sorted(expected)


def test_areas_of_a_new_month_are_not_shuffled(spark, scratch, monkeypatch):
    plans, write = [], incremental._replace_partitions

    def watched(df, path, *partitions):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path, *partitions)

    monkeypatch.setattr(incremental, "_replace_partitions", watched)
    by_area = lambda plan: [line for line in plan.splitlines() if "Exchange" in line and "lsoa_code" in line]
    batches = [spark.createDataFrame(rows, INCIDENTS_SCHEMA) for rows in (FIRST, SECOND)]
    incremental.write_monthly_batch(batches[0], 0, scratch)
    assert not by_area(plans[-1])
    incremental.write_monthly_batch(batches[1], 1, scratch)
    assert by_area(plans[-1])  # January 2010 again: its areas have to be told apart
    # A replay of the older batch still sees the later one.
    incremental.write_monthly_batch(batches[0], 0, scratch)
    expected = rollup.monthly_rollup(batches[0].union(batches[1]))
    assert _sorted(incremental.read_streamed_monthly(spark, scratch)) == _sorted(expected)


def test_a_batch_replaces_only_its_own_months(spark, tmp_path):
    state = str(tmp_path / "state")
    files = lambda: {f for f in incremental.read_streamed_monthly(spark, state).inputFiles() if f.endswith(".parquet")}
    incremental.write_monthly_batch(spark.createDataFrame(FIRST, INCIDENTS_SCHEMA), 0, state)
    before = files()
    incremental.write_monthly_batch(spark.createDataFrame(SECOND, INCIDENTS_SCHEMA), 1, state)
    # January 2010 is written anew, February 2010 stays, December 2016 is added.
    assert len(before) == 2 and len(before & files()) == 1 and len(files()) == 3
    incremental.write_monthly_batch(spark.createDataFrame(THIRD[1:], INCIDENTS_SCHEMA), 2, state)
    assert len(files()) == 3  # a batch without incidents changes nothing


def test_reading_is_a_scan_of_the_kept_months(spark, tmp_path):
    state = str(tmp_path / "state")
    incremental.write_monthly_batch(spark.createDataFrame(FIRST, INCIDENTS_SCHEMA), 0, state)
    table = incremental.read_streamed_monthly(spark, state)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan
    assert all("/months/" in f for f in table.inputFiles())


def test_no_input_yet_reads_as_empty(spark, tmp_path):
    assert incremental.read_streamed_monthly(spark, str(tmp_path / "none")).count() == 0


def test_streamed_areas_match_batch(spark, tmp_path):
    source, staging, state = tmp_path / "in", tmp_path / "staging", str(tmp_path / "state")
    source.mkdir()
    _land_file(spark, source, "a", FIRST, staging)
    incremental.start_areas_stream(spark, str(source), state, available_now=True).awaitTermination()
    _land_file(spark, source, "b", SECOND + FIRST, staging)
    incremental.start_areas_stream(spark, str(source), state, available_now=True).awaitTermination()
    expected = reports.areas_per_borough(spark.createDataFrame(FIRST + SECOND + FIRST, INCIDENTS_SCHEMA))
    assert [tuple(r) for r in incremental.read_streamed_areas(spark, state).collect()] == [tuple(r) for r in expected.collect()]


def test_compaction_keeps_the_result(spark, tmp_path):
    source, staging, state = tmp_path / "in", tmp_path / "staging", str(tmp_path / "state")
    source.mkdir()
    _land_file(spark, source, "a", FIRST, staging)
    _land_file(spark, source, "b", SECOND, staging)
    incremental.start_monthly_rollup_stream(spark, str(source), state, max_files_per_trigger=1, available_now=True).awaitTermination()
    assert incremental.compact_state(spark, state) == 1
    _land_file(spark, source, "c", THIRD + FIRST, staging)
    incremental.start_monthly_rollup_stream(spark, str(source), state, available_now=True).awaitTermination()
    expected = rollup.monthly_rollup(spark.createDataFrame(FIRST + SECOND + THIRD + FIRST, INCIDENTS_SCHEMA))
    assert _sorted(incremental.read_streamed_monthly(spark, state)) == _sorted(expected)
    assert incremental.compact_state(spark, state) == 2
    assert incremental.compact_state(spark, state) == 2
    assert _sorted(incremental.read_streamed_monthly(spark, state)) == _sorted(expected)


def test_area_compaction_keeps_the_result(spark, tmp_path):
    source, staging, state = tmp_path / "in", tmp_path / "staging", str(tmp_path / "state")
    source.mkdir()
    _land_file(spark, source, "a", FIRST + SECOND, staging)
    incremental.start_areas_stream(spark, str(source), state, available_now=True).awaitTermination()
    incremental.compact_state(spark, state, kind="areas")
    _land_file(spark, source, "b", THIRD + FIRST, staging)
    incremental.start_areas_stream(spark, str(source), state, available_now=True).awaitTermination()
    expected = reports.areas_per_borough(spark.createDataFrame(FIRST + SECOND + THIRD + FIRST, INCIDENTS_SCHEMA))
    assert [tuple(r) for r in incremental.read_streamed_areas(spark, state).collect()] == [tuple(r) for r in expected.collect()]


def test_state_is_aggregated_in_small_splits(spark, scratch, monkeypatch):
    setting = "spark.sql.files.maxPartitionBytes"
    before, seen, write = spark.conf.get(setting), [], incremental._replace_partitions

    def watched(df, path, *partitions):
        seen.append(int(df.sparkSession.conf.get(setting).rstrip("b")))
        write(df, path, *partitions)

    monkeypatch.setattr(incremental, "_replace_partitions", watched)
    incremental.write_monthly_batch(spark.createDataFrame(SECOND[:1], INCIDENTS_SCHEMA), 0, scratch)
    assert len(seen) == 2 and seen[-1] <= 8 << 20
    assert spark.conf.get(setting) == before
    assert [r.total_crimes for r in incremental.read_streamed_monthly(spark, scratch).collect()] == [4]


def test_source_files_are_read_in_small_splits(spark):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    own = incremental._source_session(spark)
    assert int(own.conf.get(setting)) <= 8 << 20 and spark.conf.get(setting) == before
    # All else is as the caller set it.
    assert {k: v for k, v in own.conf.getAll.items() if k != setting} == {k: v for k, v in spark.conf.getAll.items() if k != setting}
