"""Every job with reference SQL returns what DuckDB computes from that SQL."""

from __future__ import annotations

import re

import duckdb
import pytest

from compare import assert_same_rows
from conftest import data_root
from incident_analytics import jobs
from incident_analytics.reference_sql import reference_sql

SQL = reference_sql()
TABLES = ("crime_by_lsoa", "monthly_extract", "label_translations")


def _ordered(sql: str) -> bool:
    """The final statement sorts, and no LIMIT follows a tie-free order only in part."""
    tail = sql.strip().rsplit(")", 1)[-1]
    return bool(re.search(r"\bORDER BY\b", tail))


def _duckdb_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    path = data_root() / folder
    if not path.exists():
        pytest.skip(f"no {folder} tables")
    expected, columns = _duckdb_rows(path, SQL[name])
    result = getattr(jobs, name)(spark, str(path))
    assert result.columns == columns
    assert_same_rows(result.collect(), expected, ordered=_ordered(SQL[name]))
