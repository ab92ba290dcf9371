"""Tables derived from others, against plain versions over downloads and tested tables."""

from __future__ import annotations

import pytest

from tests import bruteforce as ref
from tidypanel import jobs
from tidypanel.sources import reports
from tidypanel.sources.tables import read_table


@pytest.fixture(scope="module")
def files(spark, odd_dir):
    return read_table(spark, odd_dir, "report_files").collect()


@pytest.fixture(scope="module")
def editions(files):
    return ref.latest_editions(files)


def _same(df, expected) -> None:
    found = sorted(map(tuple, df.collect()), key=repr)
    expected = sorted(expected, key=repr)
    assert len(found) == len(expected) > 0
    for row, other in zip(found, expected):
        assert row == tuple(v if not isinstance(v, float) else pytest.approx(v, abs=1e-9) for v in other)


def _by(rows, *names):
    return {tuple(r[n] for n in names): r for r in rows}


def test_promote_header_of_small_files(spark):
    # Made-up downloads: records of other lengths than the header, a null name, notes, no record.
    bodies = ["Location,A,\nx,1,2,3\ny\n\nNotes\n", "B,C\n1,N/A\n", "Location,A\n", ""]
    df = spark.createDataFrame([(i, f"T\nF\n{b}") for i, b in enumerate(bodies)], "file_id bigint, content string")
    assert set(map(tuple, reports.promote_header(df).collect())) == {
        (0, 0, "Location", "x"), (0, 0, "A", "1"), (0, 0, None, "2"),
        (0, 1, "Location", "y"), (0, 1, "A", None), (0, 1, None, None),
        (0, 2, "Location", "Notes"), (0, 2, "A", None), (0, 2, None, None),
        (1, 0, "B", "1"), (1, 0, "C", None),
    }


def test_promote_header_of_all_downloads(spark, odd_dir, files):
    expected = []
    for f in files:
        header, *records = ref.report_records(f.content) or [[]]
        for pos, record in enumerate(records):
            expected += [(f.file_id, pos, name, ref.bind(header, record, name)) for name in header]
    _same(jobs.promote_header(spark, odd_dir), expected)


def test_scan_period_files(spark, odd_dir, editions):
    names = ("Employer", "Non-Group", "Medicaid", "Medicare", "Military", "Uninsured", "Total", "Footnotes")
    expected = {}
    for year in range(2008, 2020):
        header, body = editions[f"reports/coverage_by_state_{year}.csv"]
        for pos, record in enumerate(body):
            expected[year, pos] = [ref.bind(header, record, n) for n in ("Location", *names)]
    rows = jobs.scan_period_files(spark, odd_dir).collect()
    found = {(r.year, r.pos): [r[n.replace("-", "_")] for n in ("Location", *names) if n.replace("-", "_") in r] for r in rows}
    width = len(next(iter(found.values())))
    assert width >= 8 and found == {k: v[:width] for k, v in expected.items()}


def test_expansion_national(spark, odd_dir, editions):
    _same(jobs.expansion_national(spark, odd_dir), [r for r in ref.expansion_rows(editions) if r[0] == "United States"])


def test_coverage_by_source_and_change(spark, odd_dir):
    coverage = jobs.coverage_all_years(spark, odd_dir).collect()
    order = {"Medicaid": 1, "Employer": 2, "Other": 3, "Uninsured": 4}
    mix = {(r.Location, r.year, r.expanded_medicaid, r.source, r.percent, r.color_order) for r in jobs.coverage_mix_by_state(spark, odd_dir).collect()}
    assert mix == {(r.Location, r.year, r.expanded_medicaid, s, r[s], o) for r in coverage for s, o in order.items()}
    compared = _by(jobs.coverage_comparison(spark, odd_dir).collect(), "Location", "year")
    expected = []
    for (location, year), new in compared.items():
        old = compared.get((location, 2008))
        if year == 2018 and old:
            changes = [None if None in (new[c], old[c]) else new[c] - old[c] for c in ("Medicaid", "Employer", "Uninsured")]
            expected.append((location, new.state, new.expanded_medicaid, *changes))
    _same(jobs.coverage_change_2008_2018(spark, odd_dir), expected)


def test_eligibility_latest_and_change(spark, odd_dir):
    history = jobs.eligibility_history(spark, odd_dir).collect()
    latest, first = {}, {}
    for r in history:
        latest[r.Location] = max(latest.get(r.Location, (0, 0.0)), (r.Year, r.elig_limit))
        if r.Year == 2008:
            first[r.Location] = max(first.get(r.Location, 0.0), r.elig_limit)
    _same(jobs.eligibility_latest(spark, odd_dir), [(name, *value) for name, value in latest.items()])
    flags = {r.Location: r.expanded_medicaid for r in jobs.expansion_lookup(spark, odd_dir).collect()}
    expected = [
        (name, flags[name], limit, latest[name][0], latest[name][1], latest[name][1] - limit)
        for name, limit in first.items() if name in flags
    ]
    _same(jobs.eligibility_change_by_expansion(spark, odd_dir), expected)


def test_trend_with_reports(spark, odd_dir):
    trend = jobs.overall_trend(spark, odd_dir).collect()
    flags = {r.Location: r.expanded_medicaid for r in jobs.expansion_lookup(spark, odd_dir).collect()}
    _same(
        jobs.trend_by_expansion(spark, odd_dir),
        [(r.state, r.NAME, r.time, r.percent_uninsured, flags[r.NAME]) for r in trend if r.NAME in flags],
    )
    coverage = _by(jobs.coverage_all_years(spark, odd_dir).collect(), "Location", "year")
    expected = []
    for r in trend:
        if report := coverage.get((r.NAME, r.time)):
            pair = report.Uninsured, r.percent_uninsured
            expected.append((r.NAME, r.time, r.state, *pair, None if None in pair else pair[0] - pair[1]))
    _same(jobs.uninsured_source_comparison(spark, odd_dir), expected)


def test_report_download_summary(spark, odd_dir, files):
    parsed = {f.file_id for f in files if ref.parse_report(f.file_id, f.path, f.content)}
    flagged = {r.file_id for r in jobs.quarantine_report_files(spark, odd_dir).collect()}
    expected = []
    for path in {f.path for f in files}:
        own = [f for f in files if f.path == path]
        times = [f.downloaded_at for f in own]
        expected.append((path, len(own), *(sum(f.file_id in s for f in own) for s in (parsed, flagged)), min(times), max(times)))
    _same(jobs.report_download_summary(spark, odd_dir), expected)
