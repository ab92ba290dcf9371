"""Peer groups of counties: groups planted in made-up rates, holes, and the quality on real ones."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tidypanel import jobs
from tidypanel.plans import peers

RATES = "GEOID string, AGECAT string, time int, state string, PCTUI_PT double"


def test_planted_groups_are_found_with_holes(spark):
    pick = random.Random(8)
    curves = [lambda t: 5, lambda t: 12 - t / 2, lambda t: 20 + t / 2]
    rows = [
        (f"c{c}", age, 2010 + t, "01", curves[c % 3](t) + pick.gauss(0, 0.3) if pick.random() < 0.7 else None)
        for c in range(90) for t in range(8) for age in "01"
    ]
    rows += [("empty", "0", 2010, "01", None)]
    table = spark.createDataFrame(rows, RATES)
    groups, curve_rows = peers.county_peer_groups(table, groups=3)
    found = {r.GEOID: r.peer_group for r in groups.collect()}
    assert found == {f"c{c}": c % 3 + 1 for c in range(90)} | {"empty": None}
    for r in curve_rows.collect():
        own = [v for g, age, t, _, v in rows if v is not None and found[g] == r.peer_group and (t, age) == (r.time, r.AGECAT)]
        assert len(own) == r.counties and abs(np.mean(own) - r.rate) < 1e-5
    again, _ = peers.county_peer_groups(table.repartition(7, F.rand(1)), groups=3)
    assert {r.GEOID: r.peer_group for r in again.collect()} == found


def test_few_counties_form_their_own_groups(spark):
    rows = [("b", "0", 2010, "01", 5.0), ("a", "0", 2010, "01", 7.0), ("c", "0", 2010, "01", None)]
    groups, _ = peers.county_peer_groups(spark.createDataFrame(rows, RATES))
    assert {r.GEOID: r.peer_group for r in groups.collect()} == {"b": 1, "a": 2, "c": None}
    groups, curves = peers.county_peer_groups(spark.createDataFrame([], RATES))
    assert groups.count() == curves.count() == 0


def test_groups_explain_most_of_the_spread(spark, small_dir):
    groups = jobs.county_peer_groups(spark, small_dir)
    rates = jobs.latest_county_estimates(spark, small_dir).where("PCTUI_PT is not null")
    curves = jobs.county_peer_curves(spark, small_dir)
    cell = ["time", "AGECAT"]
    near = rates.join(groups, "GEOID").join(curves, [*cell, "peer_group"]).agg(F.sum(F.pow(F.col("PCTUI_PT") - F.col("rate"), 2)))
    mean = rates.groupBy(*cell).agg(F.avg("PCTUI_PT").alias("mean"))
    whole = rates.join(mean, cell).agg(F.sum(F.pow(F.col("PCTUI_PT") - F.col("mean"), 2)))
    assert near.first()[0] <= 0.1 * whole.first()[0]
