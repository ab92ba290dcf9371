"""CSV output round trip and all-or-nothing publishing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidypanel import jobs
from tidypanel.plans import publish
from tidypanel.sources.csv_sink import csv_ready, read_csv_text, write_csv


def test_csv_round_trip(spark, tmp_path):
    # Made-up labels with commas, quotes and a percent sign; a code with a leading zero.
    df = spark.createDataFrame(
        [("Under 100%", 'A "quoted", label', 0.0001, "01"), ("x", None, None, "02"), ("z", "y", 1.5e7, "10")],
        "income_level string, Location string, percent double, state string",
    )
    path = str(tmp_path / "out")
    write_csv(df, path)
    with pytest.raises(Exception):
        write_csv(df, path)
    back = read_csv_text(spark, path, df.columns)
    expected = csv_ready(df)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    assert {float(r.percent) for r in back.where("percent IS NOT NULL").collect()} == {0.0001, 1.5e7}


def test_write_csv_job_reads_back_unchanged(spark, small_dir):
    back = jobs.write_csv(spark, small_dir)
    original = csv_ready(jobs.rate_by_income_band(spark, small_dir))
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    assert jobs.write_csv(spark, small_dir).count() == original.count()  # replaces the first result


def test_publish_is_all_or_nothing(spark, tmp_path):
    root = str(tmp_path / "charts")
    good = spark.createDataFrame([("a", 1)], "k string, n int")
    bad = good.select(F.raise_error(F.lit("boom")).alias("k"))
    with pytest.raises(Exception):
        publish.publish_tables(spark, root, [("one", lambda: good), ("two", lambda: bad)])
    assert publish.published_run(spark, root) is None
    out = publish.publish_tables(spark, root, [("one", lambda: good), ("two", lambda: good)])
    assert sorted(tuple(r) for r in out.collect()) == [("one", 1), ("two", 1)]
    run = publish.published_run(spark, root)
    assert sorted(os.listdir(run)) == ["one", "two"]


def test_publish_chart_tables_counts(spark, small_dir):
    out = {r.output: r.rows for r in jobs.publish_chart_tables(spark, small_dir).collect()}
    assert list(out) == list(publish.CHART_OUTPUTS)
    assert out["df_county_viz_2018"] == jobs.race_snapshot(spark, small_dir).count()
    assert out["df_county"] == jobs.county_snapshot(spark, small_dir).count()
