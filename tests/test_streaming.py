"""Streaming jobs: landing in two parts with a restart in between ends with the batch result,
and a rerun with nothing new changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidypanel.plans import audits, county
from tidypanel.sources import api, reports
from tidypanel.sources.tables import read_table
from tidypanel.streaming import jobs as streaming


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land(df, folder, name, part):
    df.write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def _two_parts(df, column):
    cut = df.agg(F.percentile_approx(F.unix_micros(column), 0.5)).first()[0]
    return df.where(F.unix_micros(column) > cut), df.where(F.unix_micros(column) <= cut)


def test_stream_latest_county_estimates(spark, odd_dir, tmp_path):
    records = read_table(spark, odd_dir, "county_estimates")
    landing = str(tmp_path / "landing")
    late, early = _two_parts(records, "loaded_at")
    _land(late, landing, "county_estimates", 1)
    streaming.stream_latest_county_estimates(spark, landing)
    _land(early, landing, "county_estimates", 2)
    once = county.latest_county_estimates(records)
    _same(streaming.stream_latest_county_estimates(spark, landing), once)
    _same(streaming.stream_latest_county_estimates(spark, landing), once)


def test_stream_decode_responses(spark, odd_dir, tmp_path):
    responses = read_table(spark, odd_dir, "api_responses")
    landing = str(tmp_path / "landing")
    first, second = _two_parts(responses, "fetched_at")
    # Copies of a response land again with the second part.
    _land(first, landing, "api_responses", 1)
    streaming.stream_decode_responses(spark, landing)
    _land(second.unionByName(first.limit(3)), landing, "api_responses", 2)
    got = streaming.stream_decode_responses(spark, landing)
    _same(got, api.decode_records(responses))
    _same(streaming.stream_quarantine(spark, landing), api.quarantine_responses(responses))
    _same(streaming.stream_decode_responses(spark, landing), api.decode_records(responses))


def test_fetch_status_daily(spark, odd_dir, tmp_path):
    responses = read_table(spark, odd_dir, "api_responses")
    landing = str(tmp_path / "landing")
    first, second = _two_parts(responses, "fetched_at")
    _land(first, landing, "api_responses", 1)
    streaming.fetch_status_daily(spark, landing)
    _land(second.unionByName(first), landing, "api_responses", 2)
    expected = audits.fetch_status_daily(api.response_outcomes(responses))
    _same(streaming.fetch_status_daily(spark, landing), expected)


def test_stream_parse_reports(spark, odd_dir, tmp_path):
    files = read_table(spark, odd_dir, "report_files")
    landing = str(tmp_path / "landing")
    first, second = _two_parts(files, "downloaded_at")
    _land(first, landing, "report_files", 1)
    streaming.stream_parse_reports(spark, landing)
    _land(second, landing, "report_files", 2)
    _same(streaming.stream_parse_reports(spark, landing), reports.parse_report_files(files))


def test_outages_with_late_responses_and_a_restart(spark, odd_dir, tmp_path):
    responses = read_table(spark, odd_dir, "api_responses")
    landing = str(tmp_path / "landing")
    late, early = _two_parts(responses, "fetched_at")
    _land(late, landing, "api_responses", 1)
    streaming.collector_outages(spark, landing)
    _land(early, landing, "api_responses", 2)
    found = streaming.collector_outages(spark, landing)
    outcomes = api.with_decoded(responses).select("response_id", "fetched_at", F.col("reason").isNotNull().alias("failed"))
    _same(found, audits.outage_periods(outcomes))
    assert found.agg(F.sum("failed")).first()[0] == api.quarantine_responses(responses).count()
    _same(streaming.collector_outages(spark, landing), found)
