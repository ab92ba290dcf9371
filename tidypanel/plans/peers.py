"""Groups of counties whose uninsured rates developed alike.

A group has a curve: the mean rate of its counties in each cell, a cell being a year and an age
group. Counties move to the nearest curve and curves to the mean of their counties, in turn,
until no county moves. Missing rates are left out of both steps, never filled in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidypanel.plans.filling import UNIT, county_histories, unfold

CURVES_SCHEMA = "peer_group int, time int, AGECAT string, rate double, counties bigint"


def _nearest(curves: np.ndarray, owner: np.ndarray, cell: np.ndarray, rate: np.ndarray, counties: int) -> np.ndarray:
    """The curve with the lowest mean squared difference from each county's rates, or -1 for a
    county without rates. Only cells that both have count."""
    distance = np.full((len(curves), counties), np.inf)
    for i, curve in enumerate(curves):
        gap = curve[cell] - rate
        both = ~np.isnan(gap)
        count = np.bincount(owner[both], minlength=counties)
        total = np.bincount(owner[both], gap[both] ** 2, counties)
        distance[i] = np.where(count > 0, total / np.maximum(count, 1), np.inf)
    rated = np.bincount(owner[~np.isnan(rate)], minlength=counties) > 0
    return np.where(rated, distance.argmin(0), -1)


def _group_sums(histories: DataFrame, groups: int, cells: int, assign) -> np.ndarray:
    """Sum (in UNIT) and number of rates by group and cell, for the groups that ``assign`` gives.
    Tasks add up their counties, so only these sums are shuffled and collected."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((groups, cells, 2), np.int64)
        for batch in batches:
            owner, cell, rate, _ = unfold(batch.column(0))
            known = ~np.isnan(rate)
            own = assign(owner, cell, rate, batch.num_rows)[owner[known]]
            np.add.at(total, (own, cell[known]), np.stack([np.rint(rate[known] * UNIT), np.ones(known.sum())], 1).astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    found = histories.select("history").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.zeros(groups * cells * 2, np.int64)
    rows = found.toArrow()
    total[rows["place"].to_numpy()] = rows["total"].to_numpy()
    return total.reshape(groups, cells, 2)


def _curves(sums: np.ndarray) -> np.ndarray:
    return np.where(sums[:, :, 1] > 0, sums[:, :, 0] / UNIT / np.maximum(sums[:, :, 1], 1), np.nan)


def _first_curves(histories: DataFrame, groups: int, cells: int) -> np.ndarray:
    """Curves of groups of equal size by the counties' mean rate; of each single county, if there
    are no more than ``groups``."""
    rates = F.filter(F.transform("history", lambda h: h["rate"]), lambda r: r.isNotNull())
    level = F.aggregate(rates, F.lit(0.0), lambda a, r: a + r) / F.size(rates)
    levels = histories.where(F.size(rates) > 0).select("GEOID", "history", level.alias("level"))
    few = levels.orderBy("level", "GEOID").limit(groups + 1).select("history").toArrow().column(0).combine_chunks()
    if len(few) <= groups:
        owner, cell, rate, _ = unfold(few)
        curves = np.full((len(few), cells), np.nan)
        curves[owner, cell] = rate
        return curves
    # Levels in tenths of a percentage point: at most some thousand counts.
    steps = levels.groupBy(F.round(F.col("level") * 10).cast("long").alias("step")).count().orderBy("step").toArrow()
    counts = steps["count"].to_numpy()
    place = (counts.cumsum() - counts / 2) / counts.sum()
    bounds = [steps["step"].to_numpy()[place >= i / groups].min(initial=10**6) for i in range(1, groups)]

    def by_level(owner: np.ndarray, cell: np.ndarray, rate: np.ndarray, counties: int) -> np.ndarray:
        known = ~np.isnan(rate)
        count = np.bincount(owner[known], minlength=counties)
        mean = np.bincount(owner[known], rate[known], counties) / np.maximum(count, 1)
        return np.searchsorted(bounds, np.rint(mean * 10), side="right")

    curves = _curves(_group_sums(histories, groups, cells, by_level))
    return curves[~np.isnan(curves).all(1)]


def county_peer_groups(latest: DataFrame, groups: int = 5, rounds: int = 50) -> tuple[DataFrame, DataFrame]:
    """Each county's group, and the groups' curves.

    The first table has ``GEOID`` and ``peer_group``, from 1 up by rising mean rate, null for a
    county without rates. The second has a row per group and cell with a rate: ``rate`` and the
    number of ``counties`` behind it. There are fewer groups where counties or different levels
    are fewer. The order of rows changes nothing.
    """
    cells = sorted((r.time, r.AGECAT) for r in latest.select("time", "AGECAT").distinct().collect())
    histories = county_histories(latest, cells).persist()
    curves, sums = _first_curves(histories, groups, len(cells)), None
    for _ in range(rounds if len(curves) else 0):
        now = curves
        found = _group_sums(histories, len(now), len(cells), lambda *rates: _nearest(now, *rates))
        if sums is not None and np.array_equal(found, sums):
            break
        sums, curves = found, _curves(found)
    if sums is None:
        sums = np.zeros((0, len(cells), 2), np.int64)
    used = np.flatnonzero(sums[:, :, 1].sum(1))
    means = sums[used, :, 0].sum(1) / sums[used, :, 1].sum(1)
    used = used[np.argsort(means, kind="stable")]
    curves, sums = curves[used], sums[used]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, cell, rate, _ = unfold(batch.column("history"))
            group = _nearest(curves, owner, cell, rate, batch.num_rows) if len(curves) else np.full(batch.num_rows, -1)
            column = pa.array((group + 1).astype(np.int32), mask=group < 0)
            yield pa.RecordBatch.from_arrays([batch.column("GEOID"), column], ["GEOID", "peer_group"])

    rows = [
        (g + 1, *cells[c], float(curves[g, c]), int(sums[g, c, 1])) for g, c in zip(*np.nonzero(sums[:, :, 1]))
    ]
    rows = [(int(g), *rest) for g, *rest in rows]
    spark = latest.sparkSession
    return histories.mapInArrow(assign, "GEOID string, peer_group int"), spark.createDataFrame(rows, CURVES_SCHEMA)
