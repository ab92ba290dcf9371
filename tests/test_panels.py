"""Joined panels, filled rates, histories and table changes."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duckdb_frame
from tidypanel import jobs
from tidypanel.plans import county, filling, history, panels
from tidypanel.sources.tables import read_table

KEY = ["GEOID", "AGECAT", "time"]


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_county_counts_match_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    found = jobs.county_count_reconciliation(spark, source)
    assert_same(found, duckdb_frame(source, panels.COUNTY_COUNT_RECONCILIATION_SQL))
    assert found.agg(F.sum("counties")).first()[0] == jobs.latest_county_estimates(spark, source).count()


def test_county_counts_keep_both_sides(spark):
    counties = spark.createDataFrame(
        [("01", 2018, "0", 5), ("01", 2018, "0", None), ("1", 2018, "0", 7), ("02", 2018, "1", None)],
        "state string, time int, AGECAT string, NUI_PT bigint",
    )
    states = spark.createDataFrame(
        [("age", "01", 2018, "0", 9), ("race", "02", 2018, "1", 4), ("age", "03", 2018, "0", 2)],
        "kind string, state string, time int, category string, NUI_PT bigint",
    )
    assert set(map(tuple, panels.county_count_reconciliation(counties, states).collect())) == {
        ("01", 2018, "0", 2, 1, 5, 9, 4),
        ("1", 2018, "0", 1, 1, 7, None, None),
        ("02", 2018, "1", 1, 0, None, None, None),
        ("03", 2018, "0", 0, 0, None, 2, None),
    }


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_state_year_panel_matches_plain_lookups(spark, request, folder):
    source = request.getfixturevalue(folder)

    def norm(name):
        return unicodedata.normalize("NFC", name or "").strip()

    def greatest(job, year, column, cast=lambda v: v, only=lambda r: True):
        found: dict = {}
        for row in getattr(jobs, job)(spark, source).collect():
            value = row[column]
            if row.Location is None or value in (None, "N/A", "") or not only(row):
                continue
            key = norm(row.Location), row[year] if year else None
            found[key] = max(found.get(key, cast(value)), cast(value))
        return found

    def age(r):
        return r.report == "uninsured_by_age_2008_2019"
    lookups = [
        greatest("expansion_lookup", None, "expanded_medicaid"),
        greatest("eligibility_history", "Year", "elig_limit"),
        greatest("scan_period_files", "year", "Employer", float),
        greatest("scan_period_files", "year", "Medicaid", float),
        greatest("age_panel_by_location", "Year", "Adults_19_64", only=age),
        greatest("age_panel_by_location", "Year", "Children_0_18", only=age),
    ]
    expected = Counter()
    for r in jobs.overall_trend(spark, source).collect():
        name = norm(r.NAME) if r.NAME is not None else None
        values = [found.get((name, None if i == 0 else r.time)) for i, found in enumerate(lookups)]
        expected[(r.state, r.time, r.NAME, r.percent_uninsured, *values)] += 1
    found = jobs.state_year_panel(spark, source)
    assert _rows(found) == expected
    assert found.where("elig_limit is not null and employer_share is not null").count() > 0


def test_state_year_panel_matches_other_forms_of_a_name(spark):
    name = "Montaña"
    trend = spark.createDataFrame(
        [("01", 2018, name, 0.1), ("02", 2018, None, 0.2), ("03", 2018, "montaña", 0.3)],
        "state string, time int, NAME string, percent_uninsured double",
    )
    report = [(" Montaña ", 2018, "0.5"), (name, 2018, "0.4"), (name, 2017, "0.9"), (None, 2018, "0.7")]
    coverage = spark.createDataFrame([(*r, "N/A") for r in report], "Location string, year int, Employer string, Medicaid string")
    expansion = spark.createDataFrame([(name, "Yes"), (None, "No")], "Location string, expanded_medicaid string")
    limits = spark.createDataFrame([(name, 2018, 1.5), (name, 2018, 0.5)], "Location string, Year int, elig_limit double")
    ages = spark.createDataFrame(
        [("medicaid_age_percent", name, 2018, 0.8, 0.8)],
        "report string, Location string, Year int, Adults_19_64 double, Children_0_18 double",
    )
    found = {r.state: tuple(r)[4:] for r in panels.state_year_panel(trend, expansion, limits, coverage, ages).collect()}
    nothing = (None,) * 6
    assert found == {"01": ("Yes", 1.5, 0.5, None, None, None), "02": nothing, "03": nothing}


def test_filled_rates_are_close_to_withheld_ones(spark, mid_dir):
    latest = jobs.latest_county_estimates(spark, mid_dir)
    withheld = (F.xxhash64(*KEY) % 10 == 0) & F.col("PCTUI_PT").isNotNull()
    rest = latest.withColumns({c: F.when(~withheld, F.col(c)) for c in ("PCTUI_PT", "NUI_PT")})
    filled = filling.county_rates_filled(rest).persist()
    mean = rest.groupBy("time", "AGECAT").agg(F.avg("PCTUI_PT").alias("mean"))
    judged = latest.where(withheld).select(*KEY, "PCTUI_PT").join(filled, KEY).join(mean, ["time", "AGECAT"])
    error, simple = judged.agg(
        F.avg(F.abs(F.col("filled_percent") * 100 - F.col("PCTUI_PT"))), F.avg(F.abs(F.col("mean") - F.col("PCTUI_PT")))
    ).first()
    assert error < 0.25 * simple
    assert filled.count() == latest.count()
    assert filled.where("filled_percent is null or filled_percent < 0 or filled_percent > 1").isEmpty()
    assert filled.where("percent_uninsured is not null and filled_percent <> percent_uninsured").isEmpty()
    # Another order of rows gives the very same numbers.
    again = filling.county_rates_filled(rest.repartition(5, F.rand(3)).sortWithinPartitions(F.rand(4)))
    assert filled.exceptAll(again).isEmpty()


def test_filled_rates_with_whole_gaps(spark):
    rows = [(c, "0", t, "01", 10.0 + i) for i, c in enumerate("ab") for t in (2010, 2011)]
    holes = [("a", "0", 2015, "01", None), ("c", "0", 2010, "02", None), ("c", "1", 2010, "02", None)]
    schema = "GEOID string, AGECAT string, time int, state string, PCTUI_PT double"
    found = {tuple(r)[:3]: r.filled_percent for r in filling.county_rates_filled(spark.createDataFrame(rows + holes, schema)).collect()}
    assert len(found) == 7 and all(0.09 < v < 0.12 for v in found.values())
    none = filling.county_rates_filled(spark.createDataFrame(holes, schema)).collect()
    assert [r.filled_percent for r in none] == [None] * 3
    assert filling.county_rates_filled(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_history_replays_what_was_known(spark, request, folder):
    source = request.getfixturevalue(folder)
    periods = jobs.estimates_as_known(spark, source).persist()
    records = read_table(spark, source, "county_estimates")
    times = records.agg(F.percentile_approx(F.unix_micros("loaded_at"), [0.02, 0.5, 0.9, 1.0])).first()[0]
    for micros in times:
        t = F.timestamp_micros(F.lit(micros))
        known = periods.where((F.col("known_from") <= t) & (F.col("known_until").isNull() | (F.col("known_until") > t)))
        replay = county.latest_county_estimates(records.where(F.col("loaded_at") <= t))
        columns = [*KEY, *history.VALUES]
        assert _rows(known.select(columns)) == _rows(replay.select(columns))
    assert periods.where("known_until <= known_from").isEmpty()
    # Nothing new has landed, so nothing is written again.
    assert jobs.estimates_as_known(spark, source).inputFiles() == periods.inputFiles()


def test_history_grows_by_landings(spark, tmp_path):
    # Made-up pages: the second lands late with an older fetch, the third brings a new value,
    # the fourth the first value again.
    pages = [(1, 1, "5.0"), (0, 2, "4.0"), (3, 3, "6.0"), (4, 4, "5.0")]
    schema = "fetch_id bigint, pos int, request_id bigint, f int, l int, NAME string, GEOID string, STABREV string, NUI_PT string, PCTUI_PT string, AGECAT string, AGE_DESC string, time string, state string, county string"
    path = os.path.join(tmp_path, "county_estimates.parquet")

    def land(some):
        rows = [(f, 0, 1, f, l, "n", "g", "s", None, rate, "0", "d", "2018", "01", "1") for f, l, rate in some]
        df = spark.createDataFrame(rows, schema)
        df = df.withColumn("fetched_at", F.timestamp_seconds("f")).withColumn("loaded_at", F.timestamp_seconds("l"))
        df.drop("f", "l").write.mode("append").parquet(path)
        found = jobs.estimates_as_known(spark, str(tmp_path)).select("PCTUI_PT", F.unix_seconds("known_from"), F.unix_seconds("known_until"))
        return sorted(map(tuple, found.collect()), key=lambda r: r[1])

    assert land(pages[:2]) == [(5.0, 1, None)]
    assert land(pages[2:]) == [(5.0, 1, 3), (6.0, 3, 4), (5.0, 4, None)]


def test_changes_of_chart_tables(spark, odd_dir):
    since = datetime(2020, 9, 1, tzinfo=timezone.utc)
    found = {r.output: tuple(r)[1:] for r in jobs.chart_table_changes(spark, odd_dir).collect()}
    assert len(found) == 10
    assert all(now - before == added - removed for before, now, added, removed in found.values())
    records = read_table(spark, odd_dir, "county_estimates")
    now = _rows(county.county_snapshot(records))
    before = _rows(county.county_snapshot(records.where(F.col("loaded_at") < F.lit(since))))
    counts = before.total(), now.total(), (now - before).total(), (before - now).total()
    assert found["df_county"] == counts and counts[2] > 0
    late = jobs.chart_table_changes(spark, odd_dir, since="2030-01-01T00:00:00Z").collect()
    assert all(r.added == r.removed == 0 and r.rows_before == r.rows_now for r in late)
    published = {r.output: r.rows for r in jobs.publish_chart_tables(spark, odd_dir).collect()}
    assert published == {r.output: r.rows_now for r in late}
