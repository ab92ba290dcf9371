"""Operators on small made-up tables: null rules, sentinels, reshapes, casts and lookups."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidypanel.functions import is_decimal_text, map_codes, period_year, plain_decimal, rescale, strict_number
from tidypanel.operators import clean, columns, lookup, reshape, rows


@pytest.fixture()
def coverage(spark):
    return spark.createDataFrame(
        [
            ("United States", "0.55", "0.06", "0.02", "0.02"),
            ("Northland", "0.6", "0.05", "0.03", "<.01"),
            ("Southland", "0.5", "0.08", "0.02", None),
            (None, "0.4", "0.1", "0.1", "0.1"),
        ],
        "Location string, Employer string, NonGroup string, Medicare string, Military string",
    )


def test_zero_sentinel_row_scope_blanks_the_key(coverage):
    out = clean.zero_sentinel_rows(coverage, "Military", "<.01", scope="row")
    hit = out.where(F.col("Employer") == "0").collect()
    assert len(hit) == 1 and hit[0].Location == "0" and hit[0].Military == "0"
    cell = clean.zero_sentinel_rows(coverage, "Military", "<.01", scope="cell")
    assert cell.where(F.col("Location") == "Northland").first().Military == "0"


def test_null_sentinel_row_scope(spark):
    df = spark.createDataFrame([("a", "N/A", 1), ("b", "2.5", 2)], "NAME string, PCT string, n int")
    out = clean.null_sentinel_rows(df, "PCT", "N/A").collect()
    assert tuple(out[0]) == (None, None, None) and tuple(out[1]) == ("b", "2.5", 2)


def test_fill_missing_fills_text_too(spark):
    df = spark.createDataFrame([(None, None)], "flag string, n double")
    assert tuple(clean.fill_missing(df, 0).first()) == ("0", 0.0)


def test_split_total_rows_puts_null_keys_in_detail(coverage):
    total, detail = rows.split_total_rows(coverage, "Location")
    assert total.count() == 1 and detail.count() == 3
    assert total.count() + detail.count() == coverage.count()


def test_filter_not_equal_keeps_nulls(coverage):
    assert rows.filter_not_equal(coverage, "Location", "Northland").count() == 3


def test_sum_propagates_null_and_cast_is_strict(coverage):
    typed = coverage.where(~F.col("Military").eqNullSafe("<.01")).select(
        "Location",
        (
            strict_number("NonGroup") + strict_number("Medicare") + strict_number("Military")
        ).alias("Other"),
    )
    got = {r.Location: r.Other for r in typed.collect()}
    assert got["Southland"] is None
    with pytest.raises(PySparkException):
        coverage.select(strict_number("Military")).collect()


def test_strict_number_tokens(spark):
    df = spark.createDataFrame([("N/A",), ("",), (None,), ("12",)], "v string")
    assert [r[0] for r in df.select(strict_number("v", "bigint")).collect()] == [None, None, None, 12]
    bad = spark.createDataFrame([("12.0",)], "v string")
    with pytest.raises(PySparkException):
        bad.select(strict_number("v", "bigint")).collect()


def test_rescale_divides(spark):
    df = spark.createDataFrame([(18.1,)], "v double")
    assert df.select(rescale("v", 100)).first()[0] == 18.1 / 100


def test_map_codes_default_covers_null(spark):
    df = spark.createDataFrame([("New Mexico",), ("Massachusetts",), (None,), ("x",)], "NAME string")
    got = [r[0] for r in df.select(map_codes("NAME", {"New Mexico": 1, "Massachusetts": 2}, 0)).collect()]
    assert got == [1, 2, 0, 0]


def test_period_year_redates_december_2009(spark):
    df = spark.createDataFrame([("January 2009",), ("December 2009",)], "p string")
    assert [r[0] for r in df.select(period_year("p")).collect()] == [2009, 2010]


def test_melt_keeps_nulls_stack_drops_them(spark):
    df = spark.createDataFrame([("a", 1.0, None)], "k string, x double, y double")
    assert reshape.melt_columns(df, ["k"], ["x", "y"]).count() == 2
    assert reshape.stack_columns(df, ["k"]).count() == 1


def test_stack_compound_headers(spark):
    df = spark.createDataFrame(
        [("a", 1.0, None, None, None), ("b", None, 2.0, None, None)],
        "k string, `2008__A` double, `2008__B` double, `2009__A` double, `2009__B` double",
    )
    out = reshape.stack_compound_headers(df, ["k"], measures=["A", "B"])
    assert sorted(tuple(r) for r in out.collect()) == [("a", "2008", 1.0, None), ("b", "2008", None, 2.0)]
    with pytest.raises(ValueError):
        reshape.split_compound_names(["2008A"])


def test_stack_compound_records_errors_without_separator(spark):
    df = spark.createDataFrame([(["Location", "2008A"], ["x", "1"])], "header array<string>, cells array<string>")
    with pytest.raises(PySparkException):
        reshape.stack_compound_records(df.withColumn("k", F.lit(1)), ["k"], ["A"]).collect()


def test_rename_is_simultaneous_and_drop_is_strict(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert columns.rename_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a"]
    with pytest.raises(KeyError):
        columns.drop_columns(df, ["c"])
    with pytest.raises(ValueError):
        columns.rename_positional(df, ["x"])


def test_lookup_pairs_do_not_multiply_rows(spark):
    panel = spark.createDataFrame([("N", "01", 2008), ("N", "01", 2009)], "NAME string, state string, time int")
    pairs = lookup.distinct_lookup(panel, ["NAME", "state"])
    facts = spark.createDataFrame([("N", 0.1), ("M", 0.2)], "Location string, v double")
    joined = lookup.join_on_named_keys(facts, pairs, "Location", "NAME", keep_right_key=False)
    assert joined.count() == 1 and joined.columns == ["Location", "v", "state"]


def test_union_by_name_aligns_columns(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2)], "s string, n int")
    c = spark.createDataFrame([(3,)], "n int")
    got = sorted(tuple(r) for r in rows.union_by_name([a, b, c]).collect())
    assert got == [(1, "x"), (2, "y"), (3, None)]


def test_decimal_text_and_plain_decimal(spark):
    df = spark.createDataFrame([("1.5",), (" 1",), ("1e5",), ("abc",), ("-2",), ("1.",)], "v string")
    assert [r[0] for r in df.select(is_decimal_text("v")).collect()] == [True, False, True, False, True, False]
    nums = spark.createDataFrame([(0.0001,), (1.5e7,), (0.25,)], "d double")
    texts = [r[0] for r in nums.select(plain_decimal("d")).collect()]
    assert all("E" not in t for t in texts) and [float(t) for t in texts] == [0.0001, 1.5e7, 0.25]


def test_previous_in_time_matches_lag(spark):
    from pyspark.sql import Window

    from tidypanel.operators.sequence import previous_in_time

    # Made-up downloads of two paths spread over several hours, with tied times.
    data = [("a", i, f"2020-01-01 {h:02d}:{m:02d}:00") for i, (h, m) in enumerate(
        [(0, 5), (0, 5), (0, 50), (3, 1), (3, 2), (9, 0), (23, 59)])]
    data += [("b", 100 + i, f"2020-01-0{1 + i % 3} 01:00:00") for i in range(6)]
    df = spark.createDataFrame(data, "path string, file_id bigint, t string").select(
        "path", "file_id", F.to_timestamp("t").alias("ts")
    )
    got = previous_in_time(df, ["path"], "ts", "file_id", "prev").select("file_id", "prev")
    w = Window.partitionBy("path").orderBy("ts", "file_id")
    want = df.select("file_id", F.lag("file_id").over(w).alias("prev"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_split_to_columns_and_head_per_source(spark):
    from tidypanel.sources.reports import head_per_source, scan_report_csv

    df = spark.createDataFrame([("January 2009",), ("2010",)], "p string")
    got = [tuple(r) for r in columns.split_to_columns(df, "p", " ", ["month", "year"]).collect()]
    assert got == [("January 2009", "January", "2009"), ("2010", "2010", None)]
    # Made-up report with two body records and a note.
    files = spark.createDataFrame(
        [(1, "T\nF\nLocation,A\nX,1\nY,2\n\nNote\n")], "file_id bigint, content string"
    )
    kept = head_per_source(scan_report_csv(files), 2)
    assert [r.rec for r in kept.orderBy("rec").collect()] == [0, 1, 2]
