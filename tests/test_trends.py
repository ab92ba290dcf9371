"""Trend breaks, the expansion's effect, age bands and outages against plain versions.

All rates and responses are made up for the tests.
"""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidypanel.plans import audits, trends

RATES = "GEOID string, AGECAT string, time int, state string, PCTUI_PT double, NUI_PT bigint"


def best_periods(rates: dict, penalty: float) -> list[tuple]:
    """Every way to cut the years, the best one by the stated order."""
    years = sorted({t for _, t in rates})

    def error(period):
        total = 0.0
        for age in {a for a, _ in rates}:
            points = [(t, rates[age, t]) for t in period if (age, t) in rates]
            if len(points) > 1:
                t, y = np.array(points).T
                t = t - t.mean()
                total += ((y - y.mean() - t * (t @ y) / (t @ t)) ** 2).sum()
        return total

    ways = []
    for n in range(len(years) // 3 or 1):
        for cuts in itertools.combinations(range(3, len(years) - 2), n):
            periods = [years[a:b] for a, b in zip((0, *cuts), (*cuts, len(years)))]
            if n == 0 or min(map(len, periods)) >= 3:
                ways.append((sum(map(error, periods)) + penalty * n, n, cuts, periods))
    lowest = min(ways)[0]
    return min((w for w in ways if w[0] <= lowest + 1e-6), key=lambda w: w[1:3])[3]


def test_trend_breaks_match_all_cuts(spark):
    pick = random.Random(2)
    counties = {}
    for c in range(40):
        years = pick.sample(range(2008, 2020), pick.choice([1, 2, 5, 6, 9, 12, 12]))
        turn, up, down = pick.choice(range(2009, 2019)), pick.uniform(-3, 3), pick.uniform(-3, 3)
        counties[f"c{c}"] = {
            (age, t): 50.0 if c < 3 else 50 + (up if t < turn else down) * (t - turn) + pick.gauss(0, 1)
            for t in years for age in "012" if pick.random() < 0.9
        }
    rows = [(g, a, t, "01", y, None) for g, rates in counties.items() for (a, t), y in rates.items()]
    rows.append(("empty", "0", 2010, "01", None, None))
    expected = {}
    for g, rates in counties.items():
        for period in best_periods(rates, 40.0) if rates else []:
            for age in "012":
                points = [(t, rates[age, t]) for t in period if (age, t) in rates]
                if points:
                    slope = np.polyfit(*np.array(points).T - [[2014], [0]], 1)[0] if len(points) > 1 else None
                    expected[g, age, period[0]] = period[-1], len(points), slope
    found = trends.county_trend_breaks(spark.createDataFrame(rows, RATES).repartition(3)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:5] for r in found} == {k: v[:2] for k, v in expected.items()}
    for r in found:
        slope = expected[r.GEOID, r.AGECAT, r.first_year][2]
        assert (r.slope is None) == (slope is None) and (slope is None or abs(r.slope - slope) < 1e-6)
    assert len(expected) > 100 and len({k[2] for k in expected}) > 5


def plain_effect(rows: list[tuple], decision: dict) -> float | None:
    """Least squares with a column for every county and year."""
    counties, years = sorted({r[0] for r in rows}), sorted({r[2] for r in rows})
    x = np.zeros((len(rows), 1 + len(counties) + len(years)))
    for i, (g, _, t, s, *_) in enumerate(rows):
        x[i, 0] = decision[s] == "Yes" and t >= 2014
        x[i, 1 + counties.index(g)] = x[i, 1 + len(counties) + years.index(t)] = 1
    if np.linalg.matrix_rank(x) == np.linalg.matrix_rank(x[:, 1:]):
        return None
    return np.linalg.lstsq(x, np.array([r[4] for r in rows]), rcond=None)[0][0]


def test_expansion_effect_matches_one_large_regression(spark):
    pick = random.Random(4)
    decision = {"01": "Yes", "02": "No", "03": "Yes", "04": "No", "05": "0"}
    rows = []
    for s, c, t, age in itertools.product(decision, range(6), range(2010, 2018), "01"):
        effect = -3.0 if decision[s] == "Yes" and t >= 2014 else 0.0
        if pick.random() < 0.8:
            rows.append((f"{s}{c}", age, t, s, 20 + c + 0.5 * (t - 2010) + effect + pick.gauss(0, 0.3), None))
    # Only one state of this group has expanded, so leaving it out leaves the effect open.
    rows += [(r[0], "2", *r[2:]) for r in rows if r[1] == "0" and r[3] in ("01", "02", "04")]
    rows += [("021", "3", 2012, "02", 5.0, None), ("029", "0", 2012, "02", None, None)]
    panel = spark.createDataFrame([(s, t, d) for s, d in decision.items() for t in range(2010, 2018)], "state string, time int, expanded_medicaid string")
    found = {r.AGECAT: r for r in trends.expansion_effect(spark.createDataFrame(rows, RATES).repartition(4), panel).collect()}
    assert set(found) == set("0123")
    for age, row in found.items():
        own = [r for r in rows if r[1] == age and r[3] != "05" and r[4] is not None]
        states = sorted({r[3] for r in own})
        assert (row.rates, row.counties, row.states) == (len(own), len({r[0] for r in own}), len(states))
        effect = plain_effect(own, decision)
        without = [plain_effect([r for r in own if r[3] != s], decision) if len(states) > 1 else None for s in states]
        assert row.effect == (None if effect is None else pytest.approx(effect, abs=1e-8))
        error = None if None in without else np.sqrt((len(states) - 1) * np.var(without))
        assert row.std_error == (None if error is None else pytest.approx(error, abs=1e-8))
    assert abs(found["0"].effect + 3) < 0.3 and found["2"].std_error is None and found["3"].effect is None


def test_age_bands_add_up(spark):
    groups = {"0": (100, 10.0), "1": (70, 14.0), "2": (40, 20.0), "3": (10, 0.0), "4": (5, 5.0)}
    rows = [("a", age, 2018, "01", rate, n) for age, (n, rate) in groups.items()] + [("b", "4", 2018, "01", 1.0, 1)]
    found = {(r.GEOID, r.band): tuple(r)[3:] for r in trends.county_age_bands(spark.createDataFrame(rows, RATES)).collect()}
    assert found["a", "0-17"] == (30, pytest.approx(500), pytest.approx(0.06))
    assert found["a", "18-39"] == (30, pytest.approx(300), pytest.approx(0.1))
    assert found["a", "40-49"] == (30, None, None) and found["a", "50-64"] == (10, None, None)
    assert sum(found["a", band][0] for band in ("0-17", "18-39", "40-49", "50-64")) == 100
    assert all(found["b", band] == (None, None, None) for band in ("0-17", "18-39", "40-49", "50-64"))


def test_outages_match_a_walk_through_all_responses(spark):
    pick = random.Random(6)
    rows = [(i, pick.randint(0, 40) * 900, pick.random() < 0.6) for i in range(300)]
    expected, run = {}, None
    for i, t, failed in sorted(rows, key=lambda r: (r[1], r[0])):
        if failed:
            run = run or [i, t, 0]
            run[2] += 1
        elif run:
            expected[run[0]] = run[1], run[2], t
            run = None
    if run:
        expected[run[0]] = run[1], run[2], None
    landed = spark.createDataFrame(rows + rows[:50], "response_id long, t long, failed boolean").repartition(5)
    found = audits.outage_periods(landed.withColumn("fetched_at", F.timestamp_seconds("t")).drop("t"))
    seconds = [F.unix_seconds(c) for c in ("started_at", "recovered_at")]
    got = {r[0]: (r[1], r[2], r[3]) for r in found.select("first_response_id", seconds[0], "failed", seconds[1]).collect()}
    assert got == expected and len(expected) > 20
    assert found.where("abs(hours - (unix_seconds(recovered_at) - unix_seconds(started_at)) / 3600) > 1e-9").isEmpty()
