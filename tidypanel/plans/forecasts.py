"""Forecasts of county uninsured rates for the years after the last published one.

A forecast goes on from the last few years: from the recent level of the county's age group, with
a slope that all its age groups share. How far such forecasts are off is measured on the years
that are known: for each number of years ahead, the last year is forecast from the rates before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidypanel.plans.filling import county_histories, unfold

FORECAST_SCHEMA = "GEOID string, AGECAT string, time int, forecast_percent double, low_percent double, high_percent double"
#: Draws slopes that rest on few rates towards zero.
RIDGE = 5.0


def project(owner: np.ndarray, pair: np.ndarray, year: np.ndarray, rate: np.ndarray, county_of: np.ndarray, origin: int, recent: int):
    """Level and slope of each pair of a county and an age group at the year ``origin``, from rates
    up to then, in order of years. Without a rate in the ``recent`` years the last one is the
    level; NaN if there is none at all. ``county_of`` names each pair's county."""
    past = year <= origin
    latest = np.full(len(county_of), np.nan)
    latest[pair[past]] = rate[past]
    used = past & (year > origin - recent)
    owner, pair, t, y = owner[used], pair[used], (year[used] - origin).astype(float), rate[used]
    count = np.bincount(pair, minlength=len(county_of))
    size = np.maximum(count, 1)
    mean_t, mean_y = (np.bincount(pair, v, len(county_of)) / size for v in (t, y))
    t, y = t - mean_t[pair], y - mean_y[pair]
    counties = county_of.max(initial=-1) + 1
    slope = (np.bincount(owner, t * y, counties) / (np.bincount(owner, t * t, counties) + RIDGE))[county_of]
    return np.where(count > 0, mean_y - slope * mean_t, latest), slope


def county_rate_forecast(latest: DataFrame, years: int = 3, recent: int = 4, within: float = 0.8) -> DataFrame:
    """Rates of every county and age group for the ``years`` years after the last published one.

    ``forecast_percent`` lies between ``low_percent`` and ``high_percent``, a range that held the
    share ``within`` of the known rates when they were forecast in the same way; with too short a
    history to try that, the range is the forecast alone. All are fractions of 1. Pairs without a
    published rate have no rows. The order of rows changes nothing.
    """
    rated = latest.where(F.col("PCTUI_PT").isNotNull())
    cells = sorted((r.time, r.AGECAT) for r in rated.select("time", "AGECAT").distinct().collect())
    if not cells:
        return latest.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    last = cells[-1][0]
    ages = sorted({age for _, age in cells})
    year_of = np.array([time for time, _ in cells])
    age_of = np.array([ages.index(age) for _, age in cells])
    histories = county_histories(rated, cells).persist()

    def pairs(history: pa.Array) -> tuple:
        owner, cell, rate, _ = unfold(history)
        county_of = np.repeat(np.arange(len(history)), len(ages))
        return owner, owner * len(ages) + age_of[cell], year_of[cell], rate, county_of

    def misses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How far off forecasts of the last year are, in tenths of a percentage point."""
        for batch in batches:
            known = pairs(batch.column(0))
            now = known[2] == last
            for ahead in range(1, years + 1):
                level, slope = project(*known, last - ahead, recent)
                miss = np.abs(np.clip(level + ahead * slope, 0, 100)[known[1][now]] - known[3][now])
                miss = np.ceil(miss[~np.isnan(miss)] * 10).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(miss), ahead)), pa.array(miss)], ["ahead", "miss"])

    # There are at most a thousand tenths for each number of years ahead.
    counts = histories.select("history").mapInArrow(misses, "ahead long, miss long").groupBy("ahead", "miss").count().toPandas()
    reach = np.zeros(years + 1)
    for ahead, found in counts.sort_values("miss").groupby("ahead"):
        share = found["count"].cumsum() / found["count"].sum()
        reach[ahead] = found["miss"][share >= within].iloc[0] / 10
    reach = np.maximum.accumulate(reach)  # further years are no more certain

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = pairs(batch.column("history"))
            level, slope = project(*known, last, recent)
            there = np.flatnonzero(~np.isnan(level))
            county = batch.column("GEOID").take(pa.array(known[4][there]))
            age = pa.array(ages, pa.string()).take(pa.array(there % len(ages)))
            for ahead in range(1, years + 1):
                rate = np.clip(level + ahead * slope, 0, 100)[there]
                bounds = [np.clip(rate + side * reach[ahead], 0, 100) for side in (0, -1, 1)]
                year = pa.array(np.full(len(there), last + ahead, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [county, age, year, *(pa.array(b / 100) for b in bounds)],
                    ["GEOID", "AGECAT", "time", "forecast_percent", "low_percent", "high_percent"],
                )

    return histories.mapInArrow(forecast, FORECAST_SCHEMA)
