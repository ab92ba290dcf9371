"""County jobs against their reference SQL on DuckDB, plus the merge and sketch rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duckdb_frame
from tidypanel import jobs
from tidypanel.plans import county

CASES = [
    ("distinct_county_records", county.DISTINCT_COUNTY_RECORDS_SQL),
    ("latest_county_estimates", county.LATEST_COUNTY_ESTIMATES_SQL),
    ("county_snapshot", county.COUNTY_SNAPSHOT_SQL),
    ("county_rates_all_years", county.COUNTY_RATES_ALL_YEARS_SQL),
    ("county_rates_cell_scope", county.COUNTY_RATES_CELL_SCOPE_SQL),
    ("county_suppression_summary", county.COUNTY_SUPPRESSION_SUMMARY_SQL),
    ("rate_change_by_county", county.RATE_CHANGE_BY_COUNTY_SQL),
    ("county_top_rates", county.COUNTY_TOP_RATES_SQL),
    ("late_county_pages", county.LATE_COUNTY_PAGES_SQL),
    ("county_revisions", county.COUNTY_REVISIONS_SQL),
    ("county_name_parts", county.COUNTY_NAME_PARTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_county_job_matches_sql(spark, request, folder, name, sql):
    source = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, source), duckdb_frame(source, sql))


def test_latest_table_merges_increments_like_one_pass(spark, odd_dir, tmp_path):
    from tidypanel.sources import storage
    from tidypanel.sources.tables import read_table

    records = read_table(spark, odd_dir, "county_estimates")
    landed = F.unix_micros("loaded_at")
    cut = records.agg(F.percentile_approx(landed, 0.5)).first()[0]
    root = str(tmp_path / "latest")
    # The later half lands first: merging must still keep the latest fetch of every key.
    for part, token in ((records.where(landed > cut), "b"), (records.where(landed <= cut), "a")):
        storage.merge_keyed(
            spark, root, county.county_candidates(part), list(county.COUNTY_KEY),
            ["fetched_at", "fetch_id", "pos"], token, ["state", "time"],
        )
    merged = county.type_county_records(storage.read_committed(spark, root))
    once = county.latest_county_estimates(records)
    assert merged.exceptAll(once).count() == 0 and once.exceptAll(merged).count() == 0
    # Merging an increment again changes nothing.
    storage.merge_keyed(
        spark, root, county.county_candidates(records), list(county.COUNTY_KEY),
        ["fetched_at", "fetch_id", "pos"], "again", ["state", "time"],
    )
    again = county.type_county_records(storage.read_committed(spark, root))
    assert again.exceptAll(once).count() == 0 and once.exceptAll(again).count() == 0


def test_county_count_approx_is_exact_for_small_states(spark, mid_dir):
    got = {r.state: r.counties for r in jobs.county_count_approx(spark, mid_dir).collect()}
    exact = duckdb_frame(
        mid_dir, "SELECT state, count(DISTINCT GEOID) AS n FROM county_estimates GROUP BY state"
    )
    for state, n in zip(exact.state, exact.n):
        if n < 100:
            assert got[state] == n
        else:
            assert abs(got[state] - n) <= 0.05 * n


def test_quantiles_stay_within_rank_tolerance(spark, mid_dir):
    q = jobs.county_rate_quantiles(spark, mid_dir).toPandas()
    est = jobs.latest_county_estimates(spark, mid_dir).where("PCTUI_PT IS NOT NULL").toPandas()
    groups = est.groupby(["state", "time", "AGECAT"])["PCTUI_PT"].apply(sorted).to_dict()
    for r in q.itertuples(index=False):
        values = groups[(r.state, r.time, r.AGECAT)]
        n = len(values)
        assert r.counties == n
        target = r.decile / 10 * n
        tol = max(1.0, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert any(abs(k - target) <= tol + 1 for k in ranks)


def test_top_rates_salting_does_not_change_the_answer(spark, mid_dir):
    from tidypanel.operators.latest import top_k_per_group

    est = jobs.latest_county_estimates(spark, mid_dir).where("PCTUI_PT IS NOT NULL")
    order = [F.col("PCTUI_PT").desc(), F.col("GEOID").asc()]
    plain = top_k_per_group(est, ["state", "time", "AGECAT"], order, 10)
    salted = top_k_per_group(est, ["state", "time", "AGECAT"], order, 10, salt_on="GEOID", salts=7)
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0


def test_county_rate_map_bins(spark, mid_dir):
    bins = jobs.county_rate_map_bins(spark, mid_dir).toPandas()
    q = jobs.county_rate_quantiles(spark, mid_dir).toPandas()
    bounds = q.groupby(["state", "time", "AGECAT"])["value"].apply(sorted).to_dict()
    rated = jobs.latest_county_estimates(spark, mid_dir).where("PCTUI_PT IS NOT NULL").count()
    assert len(bins) == rated
    for r in bins.itertuples(index=False):
        b = bounds[(r.state, r.time, r.AGECAT)]
        assert r.bin == 1 + sum(1 for v in b if v <= r.PCTUI_PT)
        assert 1 <= r.bin <= 10


def test_county_vs_state_rate_and_name_parts(spark, mid_dir):
    from tests.test_state import expected_estimates

    est = expected_estimates(spark, mid_dir)
    state_pct = {(e[1], e[2], e[3]): e[8] for e in est if e[0] == "age"}
    names = {(e[1], e[5]) for e in est if e[0] == "race" and e[4] == "All Races"}
    county_rows = jobs.latest_county_estimates(spark, mid_dir).collect()
    expected_cmp, expected_parts = [], []
    for r in county_rows:
        key = (r.state, r.time, r.AGECAT)
        if key in state_pct:
            s = state_pct[key]
            diff = None if r.PCTUI_PT is None or s is None else r.PCTUI_PT - s
            expected_cmp.append((r.GEOID, r.AGECAT, r.time, r.state, r.PCTUI_PT, s, diff))
        if r.NAME is not None and ", " in r.NAME:
            area, state_name = r.NAME.rsplit(", ", 1)
        else:
            area, state_name = None, r.NAME
        expected_parts.append((r.GEOID, r.AGECAT, r.time, area, state_name, (r.state, state_name) in names))
    got_cmp = sorted((tuple(x) for x in jobs.county_vs_state_rate(spark, mid_dir).collect()), key=repr)
    assert len(got_cmp) == len(expected_cmp)
    for g, e in zip(got_cmp, sorted(expected_cmp, key=repr)):
        assert g[:5] == e[:5] and g[5] == e[5]
        assert (g[6] is None and e[6] is None) or abs(g[6] - e[6]) < 1e-9
    got_parts = sorted((tuple(x) for x in jobs.county_name_parts(spark, mid_dir).collect()), key=repr)
    assert got_parts == sorted(expected_parts, key=repr)
