"""Core operators against plain-Python versions over generated base rows.

The rows are made up for the test: few boroughs and codes so that keys
repeat, with NULL keys, zero and negative values and exact repeats mixed in.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from incident_analytics.operators import reports, rollup
from python_rules import python_whole_number
from incident_analytics.schema import INCIDENTS_SCHEMA

BOROUGHS = ["Crownmarket", "CROWNMARKET", " Crownmarket", "St Aldric's Vale", "St Aldrics Vale", None]
CODES = ["Q1", "Q2", "Q2 ", "q3", None]
CATEGORIES = [("Drugs", "Other Drugs"), ("Robbery", "Personal Property"), (None, None), ("Drugs", None)]

rows = st.builds(
    lambda code, borough, cat, value, year, month: (code, borough, cat[0], cat[1], value, year, month),
    st.sampled_from(CODES),
    st.sampled_from(BOROUGHS),
    st.sampled_from(CATEGORIES),
    st.one_of(st.none(), st.integers(-3, 40)),
    st.integers(2014, 2016),
    st.integers(1, 3),
)
tables = st.lists(rows, min_size=0, max_size=60).map(lambda rs: rs + rs[: len(rs) // 5])


def python_rollup(base):
    cells = defaultdict(lambda: [0, set()])
    for code, borough, major, minor, value, year, month in base:
        if value is not None and value > 0:
            cell = cells[(year, month, borough, major, minor)]
            cell[0] += value
            if code is not None:
                cell[1].add(code)
    return sorted(((*k, v[0], len(v[1])) for k, v in cells.items()), key=str)


def python_areas(base):
    areas = defaultdict(set)
    for code, borough, *_ in base:
        if code is not None:
            areas[borough].add(code)
    return sorted(((b, len(c)) for b, c in areas.items()), key=lambda r: (-r[1], r[0] is not None, r[0] or ""))


def python_top(base, year, k):
    totals = defaultdict(int)
    for _, borough, _, _, value, y, _ in base:
        if value is not None and value > 0 and y == year:
            totals[borough] += value
    ranked = sorted(totals.items(), key=lambda r: (-r[1], r[0] is not None, r[0] or ""))
    return ranked[:k]


@settings(max_examples=4, deadline=None)
@given(tables)
def test_rollup_areas_and_rankings_match_python(spark, base):
    df = spark.createDataFrame(base, INCIDENTS_SCHEMA)
    assert sorted((tuple(r) for r in rollup.monthly_rollup(df).collect()), key=str) == python_rollup(base)
    assert [tuple(r) for r in reports.areas_per_borough(df).collect()] == python_areas(base)
    facts = rollup.incident_facts(df)
    top = python_top(base, 2016, 2)
    assert [tuple(r) for r in reports.top_boroughs(facts, 2016, 2).collect()] == top
    leader = reports.leading_borough(facts, 2016, "Westminster").collect()[0].bairro
    assert leader == (top[0][0] if top else "Westminster")


# Made-up landed extract cells: number spellings, label variants, NULLs.
YEARS = ["2016", "2016.0", " 2016 ", "2015", "abc", "", None]
COUNTS = ["12", "1e1", "03", "1,024", "n/a", "", None]
LABELS = ["Drugs", "drugs", "Drugs ", "Robbery", None]
SUBLABELS = ["Other Drugs", "Other Drugs ", None]
DICTIONARY = {
    "categoria_principal": {"Drugs": "Drogas", "Robbery": "Roubo"},
    "subcategoria": {"Other Drugs": "Outras_Drogas"},
}

extract_rows = st.builds(
    lambda y, c, cat, sub, note: (y, "3", "Crownmarket", cat, sub, c, c, note),
    st.sampled_from(YEARS),
    st.sampled_from(COUNTS),
    st.sampled_from(LABELS),
    st.sampled_from(SUBLABELS),
    st.sampled_from([None, None, None, ""]),
)
extracts = st.lists(
    st.one_of(extract_rows, st.just((None,) * 8)), min_size=0, max_size=40
).map(lambda rs: rs + rs[: len(rs) // 3])


def python_clean(rows):
    kept = {r for r in rows if any(v is not None for v in r)}
    names = ["ano", "mes", "bairro", "categoria_principal", "subcategoria", "total_crimes", "qtd_regioes_lsoa", "observacao"]
    empty = [i for i in range(8) if kept and all(r[i] is None for r in kept)]
    out = []
    for r in kept:
        row = []
        for i, name in enumerate(names):
            if i in empty:
                continue
            v = r[i]
            if name in ("ano", "mes", "total_crimes", "qtd_regioes_lsoa"):
                v = python_whole_number(v)
            elif name in DICTIONARY:
                v = DICTIONARY[name].get(v, v)
            row.append(v)
        out.append(tuple(row))
    return [n for i, n in enumerate(names) if i not in empty], sorted(out, key=str)


@settings(max_examples=4, deadline=None)
@given(extracts)
def test_cleaning_chain_matches_python(spark, rows):
    from incident_analytics.operators.cleaning import clean_table

    ddl = (
        "Ano string, Mes string, Bairro string, Categoria_Principal string, Subcategoria string, "
        "Total_Crimes string, Qtd_Regioes_LSOA string, Observacao string"
    )
    labels = spark.createDataFrame(
        [(i, kind, src, dst) for i, (kind, pairs) in enumerate(
            [(k, p) for k, d in DICTIONARY.items() for p in d.items()]) for src, dst in [pairs]],
        "label_id bigint, label_kind string, source_label string, target_label string",
    )
    out = clean_table(spark.createDataFrame(rows, ddl), labels)
    columns, expected = python_clean(rows)
    if rows and any(any(v is not None for v in r) for r in rows):
        assert out.columns == columns
    assert sorted((tuple(r) for r in out.collect()), key=str) == expected


# Made-up READY rows: NULL years, boroughs and totals, zero first years.
ready_rows = st.lists(
    st.tuples(
        st.sampled_from([2010, 2011, 2012, None]),
        st.sampled_from(["Crownmarket", "Old Guildgate", None]),
        st.sampled_from(["Violencia_Pessoa", "Drogas", None]),
        st.one_of(st.none(), st.integers(0, 30)),
    ),
    min_size=0,
    max_size=30,
)


def python_cards(rows):
    totals = [t for *_, t in rows if t is not None]
    total = sum(totals) if totals else None
    years = {}
    for ano, _, _, t in rows:
        if ano is not None:
            years.setdefault(ano, []).append(t)
    def year_sum(vs):
        vs = [v for v in vs if v is not None]
        return sum(vs) if vs else None
    change = None
    if years:
        first, last = year_sum(years[min(years)]), year_sum(years[max(years)])
        if first not in (None, 0) and last is not None:
            change = 100.0 * (last - first) / first
    violent = sum((t if c == "Violencia_Pessoa" else 0) for _, _, c, t in rows if t is not None) if rows else None
    share = None if not total else 100.0 * violent / total
    boroughs = {}
    for _, b, _, t in rows:
        boroughs.setdefault(b, []).append(t)
    ranked = sorted(
        ((b, year_sum(v)) for b, v in boroughs.items()),
        key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is not None, r[0] or ""),
    )
    critical = ranked[0] if ranked else (None, None)
    return total, change, share, critical[0], critical[1]


@settings(max_examples=5, deadline=None)
@given(ready_rows)
def test_headline_cards_match_python(spark, rows):
    from incident_analytics.operators.measures import kpi_cards

    df = spark.createDataFrame(rows, "ano bigint, bairro string, categoria_principal string, total_crimes bigint")
    got = tuple(kpi_cards(df, ("Violencia_Pessoa",)).collect()[0])
    want = python_cards(rows)
    assert got[0] == want[0] and got[3:] == want[3:]
    for g, w in zip(got[1:3], want[1:3]):
        assert (g is None and w is None) or abs(g - w) < 1e-9
