"""Forecasts of county rates: quality on withheld years, and made-up short histories."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidypanel import jobs
from tidypanel.plans import forecasts

RATES = "GEOID string, AGECAT string, time int, state string, PCTUI_PT double"
PAIR = ["GEOID", "AGECAT"]


def test_withheld_years_are_forecast_better_than_by_the_last_rate(spark, small_dir):
    rates = jobs.latest_county_estimates(spark, small_dir).where("PCTUI_PT is not null").persist()
    before = rates.where("time <= 2016")
    found = forecasts.county_rate_forecast(before).persist()
    assert found.count() == 3 * before.select(PAIR).distinct().count()
    assert found.where("not (0 <= low_percent and low_percent <= forecast_percent and forecast_percent <= high_percent and high_percent <= 1)").isEmpty()
    last = before.withColumn("n", F.row_number().over(Window.partitionBy(*PAIR).orderBy(F.desc("time")))).where("n = 1")
    judged = rates.join(found, [*PAIR, "time"]).join(last.select(*PAIR, F.col("PCTUI_PT").alias("last")), PAIR)
    error, simple, inside = judged.agg(
        F.avg(F.abs(F.col("forecast_percent") * 100 - F.col("PCTUI_PT"))),
        F.avg(F.abs(F.col("last") - F.col("PCTUI_PT"))),
        F.avg((F.col("PCTUI_PT") / 100).between(F.col("low_percent"), F.col("high_percent")).cast("int")),
    ).first()
    assert error <= 0.8 * simple and 0.7 <= inside <= 0.9
    again = forecasts.county_rate_forecast(before.repartition(5, F.rand(1)))
    assert found.exceptAll(again).isEmpty()


def test_short_histories(spark):
    # One county rises, one has a single old rate, one has none.
    rows = [("up", "0", t, "01", 10.0 + t - 2010) for t in range(2010, 2018)]
    rows += [("old", "1", 2010, "01", 30.0), ("none", "0", 2017, "01", None)]
    found = {tuple(r)[:3]: r.forecast_percent for r in forecasts.county_rate_forecast(spark.createDataFrame(rows, RATES), years=2).collect()}
    assert set(found) == {(g, a, t) for g, a in (("up", "0"), ("old", "1")) for t in (2018, 2019)}
    assert found["old", "1", 2018] == found["old", "1", 2019] == 0.3
    assert 0.16 < found["up", "0", 2018] < found["up", "0", 2019] < 0.2
    single = forecasts.county_rate_forecast(spark.createDataFrame(rows[:1], RATES), years=1).collect()
    assert [tuple(r) for r in single] == [("up", "0", 2011, 0.1, 0.1, 0.1)]
    assert forecasts.county_rate_forecast(spark.createDataFrame(rows[-1:], RATES)).count() == 0
