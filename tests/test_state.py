"""State-level estimates and their chart tables against a row-by-row Python version."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as ref
from tidypanel import jobs
from tidypanel.sources.tables import read_table

FIELDS = ("NAME", "STABREV", "NUI_PT", "PCTUI_PT", "RACECAT", "RACE_DESC", "AGECAT", "AGE_DESC", "time", "state")


def _num(v, kind):
    if v is None or v in ("N/A", ""):
        return None
    return int(v) if kind == "int" else float(v)


def expected_estimates(spark, source):
    best = {}
    responses = read_table(spark, source, "api_responses").dropDuplicates(["response_id"])
    for r in responses.collect():
        reason, doc = ref.decode_response(r.status, r.body)
        if reason is not None or not doc:
            continue
        header = doc[0]
        for pos, rec in enumerate(doc[1:]):
            c = dict(zip(header, rec))
            kind = "race" if c.get("RACECAT") is not None else ("age" if c.get("AGECAT") is not None else None)
            if kind is None or c.get("state") is None or c.get("time") is None:
                continue
            cat = c["RACECAT"] if kind == "race" else c["AGECAT"]
            desc = c.get("RACE_DESC") if kind == "race" else c.get("AGE_DESC")
            key = (kind, c["state"], int(c["time"]), cat)
            order = (r.fetched_at, r.response_id, pos)
            row = key + (desc, c.get("NAME"), c.get("STABREV"), _num(c.get("NUI_PT"), "int"), _num(c.get("PCTUI_PT"), "float"), r.fetched_at, r.response_id)
            if key not in best or order > best[key][0]:
                best[key] = (order, row)
    return sorted((v[1] for v in best.values()), key=repr)


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_latest_state_estimates(spark, request, folder):
    source = request.getfixturevalue(folder)
    expected = expected_estimates(spark, source)
    got = sorted((tuple(r) for r in jobs.latest_state_estimates(spark, source).collect()), key=repr)
    assert got == expected
    # Rerunning with nothing new landed leaves the persisted table unchanged.
    again = sorted((tuple(r) for r in jobs.latest_state_estimates(spark, source).collect()), key=repr)
    assert again == expected


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_race_snapshot_and_trend(spark, request, folder):
    source = request.getfixturevalue(folder)
    est = expected_estimates(spark, source)
    groups = ("White alone, not Hispanic", "Black alone, not Hispanic")
    snap = [
        (e[5], e[6], e[7], None if e[8] is None else e[8] / 100, e[3], e[4], e[2], e[1], e[4][:5])
        for e in est
        if e[0] == "race" and e[2] == 2018 and e[4] in groups
    ]
    got = sorted((tuple(r) for r in jobs.race_snapshot(spark, source).collect()), key=repr)
    assert got == sorted(snap, key=repr)
    marks = {"New Mexico": 1, "Massachusetts": 2}
    trend = [
        (e[5], e[6], e[7], None if e[8] is None else e[8] / 100, e[3], e[4], e[2], e[1], marks.get(e[5], 0))
        for e in est
        if e[0] == "race" and e[4] == "All Races"
    ]
    got = sorted((tuple(r) for r in jobs.overall_trend(spark, source).collect()), key=repr)
    assert got == sorted(trend, key=repr)


def test_decoded_table_is_incremental(spark, mid_dir):
    first = jobs.decode_api_responses(spark, mid_dir)
    n = first.count()
    assert first.select("response_id", "pos").distinct().count() == n
    assert jobs.decode_api_responses(spark, mid_dir).count() == n


def test_rate_change_extremes(spark, mid_dir):
    changes = jobs.rate_change_by_state(spark, mid_dir).where(F.col("change").isNotNull()).collect()
    low = min(changes, key=lambda r: (r.change, r.state))
    high = min(changes, key=lambda r: (-r.change, r.state))
    got = {r.role: r.state for r in jobs.rate_change_extremes(spark, mid_dir).collect()}
    assert got == {"largest_decrease": low.state, "smallest_decrease": high.state}


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_pending_requests(spark, request, folder):
    source = request.getfixturevalue(folder)
    responses = read_table(spark, source, "api_responses").collect()
    usable, attempts = set(), {}
    for r in responses:
        attempts.setdefault(r.request_id, set()).add(r.response_id)
        if ref.decode_response(r.status, r.body)[0] is None:
            usable.add(r.request_id)
    loaded = {r.request_id for r in read_table(spark, source, "county_estimates").select("request_id").distinct().collect()}
    expected = []
    for q in read_table(spark, source, "api_requests").collect():
        done = q.request_id in usable if q.geo_level == "state" else q.request_id in loaded
        if not done:
            n = len(attempts.get(q.request_id, ())) if q.geo_level == "state" else 0
            expected.append((q.request_id, q.request, q.geo_level, q.state, q.time_from, n))
    got = sorted((tuple(r) for r in jobs.pending_requests(spark, source).collect()), key=repr)
    assert got == sorted(expected, key=repr)


def test_location_name_audit(spark, odd_dir):
    import unicodedata

    from tidypanel.sources.reports import parse_report_files

    names = {r.NAME for r in jobs.fips_lookup(spark, odd_dir).collect() if r.NAME is not None}
    cells = parse_report_files(read_table(spark, odd_dir, "report_files")).select("file_id", "location").distinct().collect()
    files = {}
    for c in cells:
        if c.location is not None:
            files.setdefault(c.location, set()).add(c.file_id)

    def norm(s):
        return unicodedata.normalize("NFC", s).strip()

    expected = sorted(
        (loc, n, len(ids))
        for loc, ids in files.items()
        if loc not in names
        for n in names
        if norm(n) == norm(loc)
    )
    got = sorted(tuple(r) for r in jobs.location_name_audit(spark, odd_dir).collect())
    assert got == expected and got


def test_select_panel_levels(spark, mid_dir):
    county = jobs.select_panel(spark, mid_dir)
    assert county.agg(F.min("time"), F.max("time")).first() == (2010, 2015)
    assert county.select("geo", "time", "category").distinct().count() == county.count()
    states = jobs.select_panel(spark, mid_dir, level="state", start=2016, end=None)
    assert states.where("time < 2016").count() == 0 and states.count() > 0
    assert {r.geo_level for r in states.collect()} == {"state"}


@pytest.mark.parametrize(
    "name",
    [
        "latest_state_estimates",
        "race_snapshot",
        "overall_trend",
        "fips_lookup",
        "age_category_panel",
        "state_race_gap",
        "rate_change_by_state",
        "rate_change_extremes",
    ],
)
def test_state_jobs_match_reference_sql(spark, mid_dir, name):
    from tests.oracle import assert_same, duckdb_frame
    from tidypanel.plans import state

    sql = getattr(state, f"{name.upper()}_SQL")
    assert_same(getattr(jobs, name)(spark, mid_dir), duckdb_frame(mid_dir, sql))


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_request_audits_match_reference_sql(spark, request, folder):
    from tests.oracle import assert_same, duckdb_frame
    from tidypanel.plans import audits, county
    from tidypanel.sources import api as api_source

    source = request.getfixturevalue(folder)
    assert_same(jobs.pending_requests(spark, source), duckdb_frame(source, audits.PENDING_REQUESTS_SQL))
    outcomes = api_source.response_outcomes(read_table(spark, source, "api_responses"))
    assert_same(audits.fetch_status_daily(outcomes), duckdb_frame(source, audits.FETCH_STATUS_DAILY_SQL))
    assert_same(jobs.county_vs_state_rate(spark, source), duckdb_frame(source, county.COUNTY_VS_STATE_RATE_SQL))
