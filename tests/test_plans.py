"""Plan checks: no Python in the jobs' plans (one audit aside) and no key shuffle in parsing."""

from __future__ import annotations

import re

import pytest

from tidypanel import jobs
from tidypanel.operators.latest import latest_by_key
from tidypanel.plans import county, filling, trends
from tidypanel.sources import reports
from tidypanel.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "race_snapshot",
        "coverage_comparison",
        "rate_by_income_band",
        "eligibility_history",
        "county_top_rates",
        "county_rate_quantiles",
        "quarantine_report_files",
        "report_revisions",
        "pending_requests",
    ],
)
def test_no_python_in_plans(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_parsing_does_not_shuffle_by_key(spark, small_dir):
    files = read_table(spark, small_dir, "report_files")
    plan = _plan(reports.parse_report_files(files))
    assert "hashpartitioning" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_county_snapshot_pushes_the_year_into_the_scan(spark, small_dir):
    plan = _plan(jobs.county_snapshot(spark, small_dir))
    assert "EqualTo(time,2018)" in plan


def test_county_panel_reads_only_the_wanted_years(spark, small_dir):
    def years(df):
        return {re.search(r"_p_time=(\d+)", file)[1] for file in df.inputFiles()}

    assert years(jobs.select_panel(spark, small_dir, start=2010, end=2012)) == {"2010", "2011", "2012"}
    assert years(jobs.rate_change_by_county(spark, small_dir)) == {"2008", "2018"}
    assert jobs.select_panel(spark, small_dir, start=1990, end=1991).count() == 0
    whole = jobs.latest_county_estimates(spark, small_dir).where("time between 2010 and 2012")
    assert jobs.select_panel(spark, small_dir, start=2010, end=2012).count() == whole.count() > 0


def test_report_revisions_compares_downloads_without_a_row_per_cell(spark, small_dir):
    assert "Generate" not in _plan(jobs.report_revisions(spark, small_dir))


def _read_side(df) -> str:
    """What a plan does before it deals rows out by key for the first time."""
    return _plan(df).rsplit("Exchange hashpartitioning", 1)[1]


def test_merging_county_records_deals_them_out_before_sorting(spark, small_dir):
    records = county.county_candidates(read_table(spark, small_dir, "county_estimates"))
    merged = latest_by_key(records, county.COUNTY_KEY, ["fetched_at", "fetch_id", "pos"], deal_by=["GEOID"])
    assert "Sort" not in _read_side(merged)
    plain = latest_by_key(records, county.COUNTY_KEY, ["fetched_at", "fetch_id", "pos"]).select(merged.columns)
    assert merged.exceptAll(plain).count() == plain.exceptAll(merged).count() == 0


def test_trend_breaks_deal_rates_out_before_gathering_them(spark, small_dir):
    latest = jobs.latest_county_estimates(spark, small_dir)
    assert "Aggregate" not in _read_side(trends.county_trend_breaks(latest))


def test_county_histories_deal_estimates_out_before_gathering_them(spark, small_dir):
    latest = jobs.latest_county_estimates(spark, small_dir)
    assert "Aggregate" not in _read_side(filling.county_histories(latest, [(2008, "0"), (2009, "0")]))


def test_county_histories_send_only_the_cells_to_all_tasks(spark, small_dir):
    latest = jobs.latest_county_estimates(spark, small_dir)
    plan = _plan(filling.county_histories(latest, [(2008, "0"), (2009, "0")]))
    assert "BuildRight" in plan and plan.count("hashpartitioning") == 1


def test_age_bands_are_summed_up_without_sorting_the_table(spark, small_dir):
    assert "Sort" not in _plan(trends.county_age_bands(jobs.latest_county_estimates(spark, small_dir)))


@pytest.mark.parametrize("scope", ["row", "cell"])
def test_county_rates_deal_records_out_before_sorting(spark, small_dir, scope):
    assert "Sort" not in _read_side(county.county_rates(read_table(spark, small_dir, "county_estimates"), scope))
