"""Parsers of the landing tables checked against plain-Python parsing of the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as ref
from tidypanel.sources import api, reports
from tidypanel.sources.tables import read_table


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_parse_report_files_matches_csv_module(spark, request, folder):
    files = read_table(spark, request.getfixturevalue(folder), "report_files")
    got = {
        tuple(r)
        for r in reports.parse_report_files(files)
        .select("file_id", "pos", "location", "column", "value")
        .collect()
    }
    expected = set()
    for r in files.collect():
        expected.update(ref.parse_report(r.file_id, r.path, r.content))
    assert got == expected


def test_scan_report_csv_keeps_notes_and_applies_null_tokens(spark, odd_dir):
    files = read_table(spark, odd_dir, "report_files")
    got = {(r.file_id, r.rec): list(r.cells) for r in reports.scan_report_csv(files).collect()}
    expected = {}
    for r in files.collect():
        for i, rec in enumerate(ref.report_records(r.content)):
            expected[(r.file_id, i)] = rec
    assert got == expected


def test_inline_report_layouts(spark):
    # Made-up report text: CRLF, a byte-order mark, a quoted note over two lines.
    sample = (
        '"Title: coverage"\n"Timeframe: 2008"\n'
        '"Location","Employer","Military","Footnotes"\n'
        '"United States","0.55","0.02","1"\n'
        '"Northland","0.6","<.01",""\n'
        'Southland,N/A,"0.1","a ""q"", b"\n'
        '\n"Notes"\n"A note, with a comma,\nthat spans two lines."\n'
    )
    crlf = "\ufeff" + sample.replace("\n", "\r\n")
    df = spark.createDataFrame(
        [(1, "reports/x.csv", sample), (2, "reports/x.csv", crlf), (3, "reports/x.csv", "")],
        "file_id bigint, path string, content string",
    ).withColumn("downloaded_at", F.current_timestamp())
    rows = reports.parse_report_files(df, n=3).select("file_id", "pos", "location", "column", "value")
    got = {tuple(r) for r in rows.collect()}
    one = {
        (0, "United States", "Employer", "0.55"),
        (0, "United States", "Military", "0.02"),
        (0, "United States", "Footnotes", "1"),
        (1, "Northland", "Employer", "0.6"),
        (1, "Northland", "Military", "<.01"),
        (1, "Northland", "Footnotes", None),
        (2, "Southland", "Employer", None),
        (2, "Southland", "Military", "0.1"),
        (2, "Southland", "Footnotes", 'a "q", b'),
    }
    assert got == {(f, *r) for f in (1, 2) for r in one}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "mid_dir"])
def test_decode_and_quarantine_match_json_module(spark, request, folder):
    responses = read_table(spark, request.getfixturevalue(folder), "api_responses")
    expected_rows, expected_reasons = set(), {}
    for r in responses.dropDuplicates(["response_id"]).collect():
        reason, doc = ref.decode_response(r.status, r.body)
        if reason is not None:
            expected_reasons[r.response_id] = reason
            continue
        header = doc[0] if doc else []
        for pos, rec in enumerate(doc[1:]):
            cells = dict(zip(header, rec))
            expected_rows.add(
                (r.response_id, pos) + tuple(cells.get(f) for f in api.RECORD_FIELDS)
            )
    got_rows = {
        tuple(x)
        for x in api.decode_records(responses)
        .select("response_id", "pos", *api.RECORD_FIELDS)
        .collect()
    }
    got_reasons = {r.response_id: r.reason for r in api.quarantine_responses(responses).collect()}
    assert got_rows == expected_rows
    assert got_reasons == expected_reasons


def test_rejection_reasons_in_order(spark):
    # Made-up response bodies covering each rejection reason.
    bodies = [
        (1, 500, "<html>error</html>"),
        (2, 204, None),
        (3, 200, "   "),
        (4, 200, '[["a","b"],["1"'),
        (5, 200, '[["a","b"],["1",2]]'),
        (6, 200, '[["a","a"],["1","2"]]'),
        (7, 200, '[["a","b"],["1"]]'),
        (8, 200, '[["a","b"],["1",null]]'),
        (9, 200, '[["a","b"],null]'),
    ]
    df = spark.createDataFrame(
        [(i, 10 + i, "q", s, b) for i, s, b in bodies],
        "response_id bigint, request_id bigint, request string, status int, body string",
    ).withColumn("fetched_at", F.current_timestamp())
    got = {r.response_id: r.reason for r in api.quarantine_responses(df).collect()}
    assert got == {1: "status", 2: "status", 3: "empty", 4: "malformed", 5: "malformed", 6: "shape", 7: "shape", 9: "malformed"}
    rows = api.decode_records(df, fields=("a", "b", "c")).collect()
    assert [(r.response_id, r.pos, r.a, r.b, r.c) for r in rows] == [(8, 0, "1", None, None)]


def test_editions_skip_downloads_without_cells(spark):
    # Made-up downloads of one path: the newest has a header but no records after it.
    full = '"T"\n"F"\nLocation,A\nUnited States,1\n'
    header_only = '"T"\n"F"\nLocation,A\n\n'
    only_location = '"T"\n"F"\nLocation\nUnited States\n'
    df = spark.createDataFrame(
        [(1, "reports/r.csv", 1, full), (2, "reports/r.csv", 2, header_only), (3, "reports/r.csv", 3, only_location)],
        "file_id bigint, path string, t int, content string",
    ).withColumn("downloaded_at", F.timestamp_seconds("t")).drop("t")
    assert {r.file_id for r in reports.parse_report_files(df).collect()} == {1}
    got = reports.latest_report_editions(df).collect()
    assert [(r.file_id, r.downloads) for r in got] == [(1, 3)]


def test_editions_are_the_downloads_with_cells(spark):
    # Made-up downloads, each the only one of its path, with unusual headers and ends.
    bodies = [
        'Location,A "b" c\nUnited States,1\n', "Location,A\rb\nUnited States,1\n", "Location,A\n\rUnited States,1\n",
        '"Location","A\nb"\r\n\r\nUnited States,1', "\n\r\nLocation,A\n\n", "Location,A\n\r", "Location,A", "Location,A\n,",
        'Location,A\n""\n', "Location,\nx", "A,B\nx,1\n", "",
    ]
    df = spark.createDataFrame(
        [(i, f"reports/{i}.csv", f"T\nF\n{body}") for i, body in enumerate(bodies)], "file_id bigint, path string, content string"
    ).withColumn("downloaded_at", F.timestamp_seconds(F.lit(1)))
    parsed = {r.file_id for r in reports.parse_report_files(df).collect()}
    assert parsed == {r.file_id for r in reports.latest_report_editions(df).collect()}
    assert {0, 1, 2, 3} <= parsed


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_decode_matches_reference_sql(spark, request, folder):
    from tests.oracle import assert_same, duckdb_frame

    source = request.getfixturevalue(folder)
    responses = read_table(spark, source, "api_responses")
    assert_same(api.decode_records(responses), duckdb_frame(source, api.DECODE_RESPONSES_SQL))
    assert_same(api.quarantine_responses(responses), duckdb_frame(source, api.QUARANTINE_RESPONSES_SQL))


def test_scan_json_rows_matches_reference_sql(spark, odd_dir):
    from tests.oracle import assert_same, duckdb_frame

    responses = read_table(spark, odd_dir, "api_responses")
    assert_same(api.scan_json_rows(responses), duckdb_frame(odd_dir, api.SCAN_JSON_ROWS_SQL))
