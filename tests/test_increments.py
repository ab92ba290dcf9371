"""Incremental jobs, strict casts and CSV records on small rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidypanel import jobs
from tidypanel.functions import strict_number
from tidypanel.sources.reports import csv_records
from tidypanel.sources.tables import read_table


def both(spark, job, source, folder, name, first, rest):
    """Result after ``first`` and then all rows have landed, and that of one pass."""
    table = read_table(spark, source, name)
    one, two = str(folder / "steps"), str(folder / "whole")
    table.where(first).write.parquet(f"{one}/{name}.parquet")
    job(spark, one).count()
    table.where(rest).write.mode("append").parquet(f"{one}/{name}.parquet")
    table.write.parquet(f"{two}/{name}.parquet")
    return (sorted(map(repr, job(spark, folder_).collect())) for folder_ in (one, two))


def test_county_rows_that_land_at_the_same_time(spark, small_dir, tmp_path):
    top = read_table(spark, small_dir, "county_estimates").agg(F.expr("max_by(fetch_id, loaded_at)")).first()[0]
    steps, whole = both(spark, jobs.latest_county_estimates, small_dir, tmp_path, "county_estimates", f"not (fetch_id = {top} and pos % 2 = 0)", f"fetch_id = {top} and pos % 2 = 0")
    assert steps == whole


def test_responses_with_lower_ids_that_land_later(spark, small_dir, tmp_path):
    steps, whole = both(spark, jobs.latest_state_estimates, small_dir, tmp_path, "api_responses", "response_id % 3 > 0", "response_id % 3 = 0")
    assert steps == whole


@pytest.mark.parametrize("text", ["12d", "0x1p3", "Infinity", "NaN", " 12 "])
@pytest.mark.parametrize("kind", ["double", "bigint"])
def test_strict_numbers_reject(spark, text, kind):
    with pytest.raises(Exception, match="not a number"):
        spark.createDataFrame([(text,)], "t string").select(strict_number("t", kind)).collect()


def test_lone_returns_and_inner_quotes_stay(spark):
    body = 'a,b\r\nX,p\rq,c\r\nY,5" pipe,z\n"Q, ""r""\nnext",,\n'
    row = spark.createDataFrame([("1\n2\n" + body,)], "content string").select(csv_records("content")).first()
    records = [list(r) for r in row[0]]
    assert records[1:4] == [["X", "p\rq", "c"], ["Y", '5" pipe', "z"], ['Q, "r"\nnext', None, None]]
