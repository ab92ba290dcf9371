"""Report-based chart tables against a row-by-row Python version of the same rules."""

from __future__ import annotations

import pytest

from tests import bruteforce as ref
from tidypanel import jobs
from tidypanel.sources.tables import read_table

FOLDERS = ["odd_dir", "mid_dir"]


def _editions(spark, folder):
    return ref.latest_editions(read_table(spark, folder, "report_files").collect())


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-9
            else:
                assert u == v


@pytest.mark.parametrize("folder", FOLDERS)
def test_coverage_mix_total(spark, request, folder):
    source = request.getfixturevalue(folder)
    editions = _editions(spark, source)
    order = {"Medicaid": 1, "Employer": 2, "Other": 3, "Uninsured": 4}
    expected = [
        (r["year"], s, r[s], order[s])
        for r in ref.coverage_rows(editions)
        if r["Location"] == "United States"
        for s in ("Employer", "Medicaid", "Uninsured", "Other")
    ]
    _close(_rows(jobs.coverage_mix_total(spark, source)), sorted(expected, key=repr))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("scope", ["row", "cell"])
def test_coverage_all_years(spark, request, folder, scope):
    source = request.getfixturevalue(folder)
    editions = _editions(spark, source)
    flags = {r[0]: r[1] for r in ref.expansion_rows(editions) if r[0] != "United States"}
    expected = [
        (r["Location"], r["Employer"], r["Medicaid"], r["Uninsured"], r["year"], r["Other"], flags[r["Location"]])
        for r in ref.coverage_rows(editions, scope)
        if r["Location"] != "United States" and r["Location"] in flags
    ]
    job = jobs.coverage_all_years if scope == "row" else jobs.coverage_cell_scope
    _close(_rows(job(spark, source)), sorted(expected, key=repr))


@pytest.mark.parametrize("folder", FOLDERS)
def test_expansion_lookup(spark, request, folder):
    source = request.getfixturevalue(folder)
    expected = [tuple(r) for r in ref.expansion_rows(_editions(spark, source)) if r[0] != "United States"]
    _close(_rows(jobs.expansion_lookup(spark, source)), sorted(expected, key=repr))


@pytest.mark.parametrize("folder", FOLDERS)
def test_eligibility_history(spark, request, folder):
    source = request.getfixturevalue(folder)
    header, body = _editions(spark, source)["reports/medicaid_parents_income_eligibility.csv"]
    expected = []
    for rec in body:
        loc = ref.bind(header, rec, "Location")
        for i, name in enumerate(header):
            if name in ("Location", "Footnotes") or i >= len(rec) or rec[i] is None:
                continue
            label = "January 2010" if name == "December 2009" else name
            year = int(label.split(" ")[1])
            if loc != "United States" and year >= 2008:
                expected.append((loc, float(rec[i]), year))
    _close(_rows(jobs.eligibility_history(spark, source)), sorted(expected, key=repr))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job,path,drop_total",
    [
        ("enrollment_share_by_age", "reports/medicaid_age_percent.csv", False),
        ("enrollment_count_by_age", "reports/medicaid_age_number.csv", True),
        ("uninsured_share_by_age", "reports/uninsured_by_age_2008_2019.csv", False),
    ],
)
def test_national_age_tables(spark, request, folder, job, path, drop_total):
    source = request.getfixturevalue(folder)
    header, body = _editions(spark, source)[path]
    groups = ("Adults 19-64", "Children 0-18", "Total")
    expected = []
    for rec in body:
        if ref.bind(header, rec, "Location") != "United States":
            continue
        years = []
        for name in header:
            if name != "Location":
                y = name.split("__")[0]
                if y not in years:
                    years.append(y)
        for y in years:
            vals = [ref.to_float(ref.bind(header, rec, f"{y}__{g}")) for g in groups]
            if all(v is None for v in vals):
                continue
            for g, v in zip(groups, vals):
                if drop_total and g == "Total":
                    continue
                row = (int(y), g, v) + ((None if v is None else v / 1_000_000,) if drop_total else ())
                expected.append(row)
    _close(_rows(getattr(jobs, job)(spark, source)), sorted(expected, key=repr))


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_revisions(spark, request, folder):
    source = request.getfixturevalue(folder)
    files = read_table(spark, source, "report_files").collect()
    by_path = {}
    for f in files:
        cells = {(loc, col, val) for _, _, loc, col, val in ref.parse_report(f.file_id, f.path, f.content)}
        if cells:
            by_path.setdefault(f.path, []).append(((f.downloaded_at, f.file_id), cells))
    expected = []
    for path, downloads in by_path.items():
        downloads.sort(key=lambda d: d[0])
        for (prev_key, prev), (key, cur) in zip(downloads, downloads[1:]):
            added, removed = len(cur - prev), len(prev - cur)
            if added or removed:
                expected.append((path, key[1], prev_key[1], added, removed))
    assert _rows(jobs.report_revisions(spark, source)) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_report_files(spark, request, folder):

    source = request.getfixturevalue(folder)
    names = {r.NAME for r in jobs.latest_state_estimates(spark, source).select("NAME").distinct().collect()}
    expected = []
    for f in read_table(spark, source, "report_files").collect():
        text = f.content[1:] if f.content.startswith("\ufeff") else f.content
        recs = ref.report_records(f.content)
        if text == "":
            reason = "empty"
        elif not recs or "Location" not in recs[0]:
            reason = "no_location"
        else:
            header, body = recs[0], recs[1:53]
            locs = [ref.bind(header, r, "Location") for r in body]
            if len(body) < 52:
                reason = "few_records"
            elif "United States" not in locs:
                reason = "missing_total"
            elif any(loc != "United States" and loc not in names for loc in locs):
                reason = "unknown_location"
            else:
                reason = None
        if reason:
            expected.append((f.file_id, f.path, reason))
    assert _rows(jobs.quarantine_report_files(spark, source)) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_invalid_numeric_cells_and_split(spark, request, folder):
    import re

    source = request.getfixturevalue(folder)
    pattern = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
    invalid, sides = [], {}
    for f in read_table(spark, source, "report_files").collect():
        recs = ref.report_records(f.content)
        if not recs or "Location" not in recs[0]:
            continue
        header = recs[0]
        for pos, rec in enumerate(recs[1:53]):
            loc = ref.bind(header, rec, "Location")
            side = "total" if loc == "United States" else "detail"
            sides[(f.file_id, side)] = sides.get((f.file_id, side), 0) + 1
            for i, name in enumerate(header):
                value = rec[i] if i < len(rec) else None
                if name in ("Location", "Footnotes") or value is None or value == "<.01":
                    continue
                if f.path == "reports/medicaid_expansion_enrollment.csv" and i == 1:
                    continue
                if not pattern.fullmatch(value):
                    invalid.append((f.file_id, pos, name, value))
    assert _rows(jobs.invalid_numeric_cells(spark, source)) == sorted(invalid, key=repr)
    expected_sides = sorted(((k[0], k[1], v) for k, v in sides.items()), key=repr)
    assert _rows(jobs.split_total_rows(spark, source)) == expected_sides


def _fips(spark, source):
    from tests.test_state import expected_estimates

    return {(e[5], e[1]) for e in expected_estimates(spark, source) if e[0] == "race" and e[4] == "All Races"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_income_bands(spark, request, folder):
    source = request.getfixturevalue(folder)
    editions = _editions(spark, source)
    header, body = editions["reports/uninsured_by_fpl_2018.csv"]
    bands = ("Under 100%", "100-199%", "200-399%", "400%+")
    flags = {r[0]: r[1] for r in ref.expansion_rows(editions) if r[0] != "United States"}
    codes = _fips(spark, source)
    detail, national = [], []
    for rec in body:
        loc = ref.bind(header, rec, "Location")
        for b in bands:
            v = ref.to_float(ref.bind(header, rec, b))
            if loc == "United States":
                national.append((b, v))
            elif loc in flags:
                detail += [(loc, b, v, flags[loc], code) for name, code in codes if name == loc]
    _close(_rows(jobs.rate_by_income_band(spark, source)), sorted(detail, key=repr))
    _close(_rows(jobs.income_band_national(spark, source)), sorted(national, key=repr))


@pytest.mark.parametrize("folder", FOLDERS)
def test_coverage_comparison(spark, request, folder):
    source = request.getfixturevalue(folder)
    editions = _editions(spark, source)
    flags = {r[0]: r[1] for r in ref.expansion_rows(editions) if r[0] != "United States"}
    codes = _fips(spark, source)
    expected = [
        (r["Location"], r["Employer"], r["Medicaid"], r["Uninsured"], r["year"], r["Other"], flags[r["Location"]], name, code)
        for r in ref.coverage_rows(editions)
        if r["Location"] != "United States" and r["Location"] in flags and r["year"] in (2008, 2018)
        for name, code in codes
        if name == r["Location"]
    ]
    _close(_rows(jobs.coverage_comparison(spark, source)), sorted(expected, key=repr))


@pytest.mark.parametrize("folder", FOLDERS)
def test_age_panel_by_location(spark, request, folder):
    source = request.getfixturevalue(folder)
    editions = _editions(spark, source)
    groups = ("Adults 19-64", "Children 0-18", "Total")
    expected = []
    for path in (
        "reports/medicaid_age_percent.csv",
        "reports/medicaid_age_number.csv",
        "reports/uninsured_by_age_2008_2019.csv",
    ):
        header, body = editions[path]
        years = list(dict.fromkeys(h.split("__")[0] for h in header if h != "Location"))
        for rec in body:
            loc = ref.bind(header, rec, "Location")
            if loc == "United States":
                continue
            for y in years:
                vals = [ref.to_float(ref.bind(header, rec, f"{y}__{g}")) for g in groups]
                if any(v is not None for v in vals):
                    expected.append((path[8:-4], loc, int(y), *vals))
    _close(_rows(jobs.age_panel_by_location(spark, source)), sorted(expected, key=repr))


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_report_editions(spark, request, folder):
    source = request.getfixturevalue(folder)
    files = read_table(spark, source, "report_files").collect()
    best, counts = {}, {}
    for f in files:
        counts[f.path] = counts.get(f.path, 0) + 1
        if ref.parse_report(f.file_id, f.path, f.content):
            key = (f.downloaded_at, f.file_id)
            best[f.path] = max(best.get(f.path, key), key)
    expected = []
    for path, (ts, fid) in best.items():
        name = path.rsplit("/", 1)[-1]
        period = int(name[18:22]) if name.startswith("coverage_by_state_") else None
        expected.append((path, fid, ts, counts[path], period))
    assert _rows(jobs.latest_report_editions(spark, source)) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", ["odd_dir"])
def test_coverage_editions_and_age_reports_long(spark, request, folder):
    source = request.getfixturevalue(folder)
    files = read_table(spark, source, "report_files").collect()
    cols = ("Employer", "Non-Group", "Medicaid", "Medicare", "Military", "Uninsured", "Total", "Footnotes")
    groups = ("Adults 19-64", "Children 0-18", "Total")
    age_paths = (
        "reports/medicaid_age_percent.csv",
        "reports/medicaid_age_number.csv",
        "reports/uninsured_by_age_2008_2019.csv",
    )
    editions, ages = [], []
    for f in files:
        recs = ref.report_records(f.content)
        if not ref.parse_report(f.file_id, f.path, f.content):
            continue
        header, body = recs[0], recs[1:53]
        if f.path.startswith("reports/coverage_by_state_"):
            year = int(f.path[-8:-4])
            for pos, rec in enumerate(body):
                editions.append(
                    (f.file_id, f.downloaded_at, year, pos, ref.bind(header, rec, "Location"))
                    + tuple(ref.bind(header, rec, c) for c in cols)
                )
        if f.path in age_paths:
            years = list(dict.fromkeys(h.split("__")[0] for h in header if h != "Location"))
            for pos, rec in enumerate(body):
                for y in years:
                    vals = [ref.to_float(ref.bind(header, rec, f"{y}__{g}")) for g in groups]
                    if any(v is not None for v in vals):
                        ages.append((f.file_id, pos, ref.bind(header, rec, "Location"), int(y), *vals))
    assert _rows(jobs.coverage_all_editions(spark, source)) == sorted(editions, key=repr)
    _close(_rows(jobs.age_reports_long(spark, source)), sorted(ages, key=repr))
