"""Response bodies, sums and delays on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidypanel import jobs
from tidypanel.plans import audits
from tidypanel.sources import api, storage
from tidypanel.sources.tables import read_table

BODY = '[["time","state"],["2018","01"]]'


@pytest.mark.parametrize(
    "body, reason",
    [
        (BODY, None),
        (f" {BODY}\n\t", None),
        (BODY + BODY, "malformed"),
        (BODY + "]", "malformed"),
        (f"{BODY},{BODY}", "malformed"),
        (BODY + " x", "malformed"),
        (BODY[:-1], "malformed"),
        ('[["a"],[1]]', "malformed"),
        ('{"a": 1}', "malformed"),
        (" \n", "empty"),
        (None, "empty"),
        ('[["a"],["x","y"]]', "shape"),
    ],
)
def test_reasons(spark, body, reason):
    df = spark.createDataFrame([(200, body)], "status int, body string")
    assert api.with_decoded(df).first().reason == reason


def test_nothing_new_writes_nothing(spark, odd_dir):
    for job, name in (
        (jobs.decode_api_responses, "response_log"),
        (jobs.quarantine_api_responses, "response_log"),
        (jobs.latest_county_estimates, "latest_county_estimates"),
        (jobs.parse_report_files, "report_cells"),
    ):
        first = job(spark, odd_dir).count()
        root = storage.table_root(spark, name, odd_dir)
        version = storage.last_commit(spark, root)["version"]
        assert job(spark, odd_dir).count() == first
        assert storage.last_commit(spark, root)["version"] == version


def test_bad_text_in_a_superseded_record(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, "county_estimates").where("state = '01' and time = '2018'")
    old = rows.withColumns({"PCTUI_PT": F.lit("12d"), "fetched_at": F.col("fetched_at") - F.expr("interval 1 year")})
    rows.unionByName(old).write.parquet(f"{tmp_path}/county_estimates.parquet")
    assert jobs.latest_county_estimates(spark, str(tmp_path)).where("PCTUI_PT > 0").count() > 0


def test_dependent_jobs_read_the_persisted_tables(spark, small_dir):
    for job in (jobs.overall_trend, jobs.coverage_comparison, jobs.county_top_rates):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "api_responses.parquet" not in plan and "county_estimates.parquet" not in plan


def test_coverage_total_check(spark):
    rows = [
        (1, "0.5", "0.1", "0.1", "0.1", "0.1", "0.1", "1.0"),  # exact
        (2, "0.5035", "0.1", "0.1", "0.1", "0.1", "0.1", "1.0"),  # at the limit
        (3, "0.504", "0.1", "0.1", "0.1", "0.1", "0.1", "1.0"),
        (4, "0.5", "0.1", "0.1", "0.1", "<.01", "0.192", "1.0"),  # 0.008 fits
        (5, "0.5", "0.1", "0.1", "0.1", "<.01", "0.1", "1.0"),
        (6, "0.5", "0.1", "0.1", "0.1", "<.01", "0.21", "1.0"),
        (7, None, "0.1", "0.1", "0.1", "0.1", "0.1", "1.0"),
        (8, "0.9", "0.1", "0.1", "0.1", "0.1", "0.1", "all"),
    ]
    names = ", ".join(f"{c} string" for c in (*audits.SHARES, "Total"))
    df = spark.createDataFrame(rows, f"pos int, {names}").selectExpr(
        "*", "1L as file_id", "2018 as year", "'X' as Location"
    )
    found = {r.pos: (r.share_sum, r.total, r.difference) for r in audits.coverage_total_check(df).collect()}
    assert found == {3: (1.004, 1.0, 0.004), 5: (0.91, 1.0, -0.09), 6: (1.01, 1.0, 0.01)}


def test_response_latency_daily(spark):
    day = lambda d, h: dt.datetime(2020, 5, d, h)
    requests = spark.createDataFrame(
        [(1, "state", day(1, 0)), (2, "county", day(1, 6)), (3, "state", day(1, 0)), (4, "state", day(3, 0))],
        "request_id long, geo_level string, created_at timestamp",
    )
    usable = spark.createDataFrame(
        [(1, day(1, 3)), (1, day(2, 0)), (2, day(1, 0)), (4, day(2, 23)), (9, day(1, 0))],
        "request_id long, fetched_at timestamp",
    )
    county = spark.createDataFrame([(2, day(1, 7)), (2, day(1, 7)), (3, day(1, 1))], usable.schema)
    found = sorted(tuple(r) for r in audits.response_latency_daily(requests, usable, county).collect())
    assert found == [(dt.date(2020, 5, 1), 2, 2.0, 3.0), (dt.date(2020, 5, 2), 1, -1.0, -1.0)]


def test_answered_requests_are_those_not_pending(spark, small_dir):
    answered = jobs.response_latency_daily(spark, small_dir).agg(F.sum("requests")).first()[0]
    pending = jobs.pending_requests(spark, small_dir).count()
    assert answered + pending == read_table(spark, small_dir, "api_requests").count()
