"""Generated inputs checked against plain-Python readings of the same rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from incident_analytics import jobs
from incident_analytics.functions.names import normalize_name
from incident_analytics.operators import rollup
from incident_analytics.sources.tables import read_incidents

digits = st.text(alphabet="0123456789", max_size=22)
numbers = st.builds(
    lambda pad, sign, i, point, f, exp: f"{pad}{sign}{i}{point}{f}{exp}{pad}",
    st.sampled_from(["", " ", "\t"]),
    st.sampled_from(["", "+", "-"]),
    digits,
    st.sampled_from(["", "."]),
    digits,
    st.one_of(st.just(""), st.builds(lambda e, n: f"{e}{n}", st.sampled_from(["e", "E", "e-", "e+"]), st.integers(0, 25))),
)
junk = st.text(alphabet="0123456789.,eE+- abcx#/", max_size=8)


@settings(max_examples=50, deadline=None)
@given(st.text(max_size=30))
def test_normalisation_is_idempotent(name):
    once = normalize_name(name)
    assert normalize_name(once) == once
    assert once == once.strip("_") and "__" not in once and once == once.lower()


def test_preview_rows_are_whole_distinct_monthly_rows(spark, tables_dir):
    preview = jobs.preview_rows(spark, tables_dir).collect()
    monthly = {tuple(r) for r in rollup.monthly_rollup(read_incidents(spark, tables_dir)).collect()}
    assert len(preview) == min(10, len(monthly))
    assert len({tuple(r) for r in preview}) == len(preview)
    assert all(tuple(r) in monthly for r in preview)


def test_deduplication_is_idempotent(spark, tables_dir):
    once = jobs.drop_duplicate_rows(spark, tables_dir)
    from incident_analytics.operators.cleaning import drop_duplicate_rows

    assert drop_duplicate_rows(once).count() == once.count()
