"""Estimates for county rates that were withheld or are missing.

The published rates form a table of counties by cells, a cell being a year and an age group. A
county is described by two numbers, a cell by three: its typical rate and how strongly each of
the county's numbers shows in it. Given the cells, the best county numbers follow from the
county's own rates, and the other way round, so both are improved in turn (alternating least
squares). An estimate is what the two make together.

Counties are the long side: they stay on Spark. There are only as many cells as years times age
groups, whatever the number of counties, so their sums are gathered and solved in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILLED_SCHEMA = (
    "GEOID string, AGECAT string, time int, state string, percent_uninsured double, "
    "filled_percent double"
)
#: Products are summed as integers of this fraction, so that no order of rows changes a sum.
UNIT = 2.0**20


class RateModel:
    """Cells (``time``, ``AGECAT``), their typical rates and two weights each."""

    def __init__(self, cells: list[tuple[int, str]], ridge: float):
        self.cells = cells
        self.ridge = ridge
        self.typical = np.zeros(len(cells))
        self.rated = np.zeros(len(cells), bool)
        # To begin with, a county has a level and a trend.
        years = np.array([time for time, _ in cells], float)
        trend = (years - years.mean()) / max(years.std(), 1.0) if len(cells) else years
        self.weights = np.stack([np.ones(len(cells)), trend], 1)

    def county_numbers(self, owner: np.ndarray, cell: np.ndarray, rate: np.ndarray, counties: int):
        """The two numbers of each county, drawn towards zero, which stands for a typical one.
        ``owner``, ``cell`` and ``rate`` describe the rates; each is added in the order given."""
        w1, w2 = self.weights[cell].T
        rest = rate - self.typical[cell]

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(owner, values, counties)

        a, b, c = total(w1 * w1) + self.ridge, total(w1 * w2), total(w2 * w2) + self.ridge
        x, y = total(w1 * rest), total(w2 * rest)
        size = a * c - b * b
        return np.stack([(c * x - b * y) / size, (a * y - b * x) / size], 1)

    def improve(self, sums: np.ndarray) -> None:
        """Best cells for the counties' numbers, from each cell's sums of products."""
        sums = sums / UNIT
        self.rated = sums[:, 5] > 0
        if not self.rated.any():
            return
        average = sums[:, 3:5].sum(0) / sums[:, 5].sum()
        for i in np.flatnonzero(self.rated):
            p11, p12, p22, p1, p2, n, r1, r2, r = sums[i]
            left = np.array([[p11, p12, p1], [p12, p22, p2], [p1, p2, n]]) + 1e-3 * np.eye(3)
            w1, w2, typical = np.linalg.solve(left, [r1, r2, r])
            self.weights[i] = w1, w2
            self.typical[i] = typical + average @ (w1, w2)
        for i in np.flatnonzero(~self.rated):
            like = min(np.flatnonzero(self.rated), key=lambda j: self._distance(i, j))
            self.weights[i], self.typical[i] = self.weights[like], self.typical[like]

    def _distance(self, i: int, j: int) -> tuple:
        """How unlike two cells are: another age group counts more than any number of years."""
        (time, age), (other_time, other_age) = self.cells[i], self.cells[j]
        return age != other_age, abs(time - other_time), self.cells[j]


def unfold(histories: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.StructArray]:
    """County, cell and rate (NaN for none) of every entry of a batch's histories."""
    entries = histories.flatten()
    owner = np.repeat(np.arange(len(histories)), np.asarray(histories.value_lengths()))
    cell = entries.field("cell").to_numpy(zero_copy_only=False)
    rate = entries.field("rate").to_numpy(zero_copy_only=False).astype(float)
    return owner, cell, rate, entries


def county_histories(latest: DataFrame, cells: list[tuple[int, str]]) -> DataFrame:
    """One row per county: ``GEOID`` and its ``history``, all its estimates by number of the cell.
    The length of a history is bounded by the number of cells."""
    numbered = latest.sparkSession.createDataFrame(
        [(*cell, i) for i, cell in enumerate(cells)], "time int, AGECAT string, cell int"
    )
    entry = F.struct("cell", "state", F.col("PCTUI_PT").alias("rate"))
    return (
        latest.join(F.broadcast(numbered), ["time", "AGECAT"])  # else estimates are dealt out by cell first
        .select("GEOID", entry.alias("entry"))
        .repartition("GEOID")  # else each task sorts all it has read
        .groupBy("GEOID")
        .agg(F.array_sort(F.collect_list("entry")).alias("history"))
    )


def fit_rates(histories: DataFrame, model: RateModel, rounds: int = 6) -> RateModel:
    """Improve counties and cells in turn. Tasks sum up their counties per cell, so each round
    shuffles and collects nine numbers per cell and task."""

    def cell_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(model.cells), 9), np.int64)
        for batch in batches:
            owner, cell, rate, _ = unfold(batch.column(0))
            known = ~np.isnan(rate)
            owner, cell, rate = owner[known], cell[known], rate[known]
            f1, f2 = model.county_numbers(owner, cell, rate, batch.num_rows)[owner].T
            one = np.ones(len(rate))
            terms = [f1 * f1, f1 * f2, f2 * f2, f1, f2, one, f1 * rate, f2 * rate, rate]
            np.add.at(sums, cell, np.rint(np.stack(terms, 1) * UNIT).astype(np.int64))
        columns = [np.repeat(np.arange(len(sums)), 9), np.tile(np.arange(9), len(sums)), sums.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "term", "total"])

    for _ in range(rounds):
        partial = histories.select("history").mapInArrow(cell_sums, "cell long, term long, total long")
        found = partial.groupBy("cell", "term").agg(F.sum("total").alias("total")).toArrow()
        sums = np.zeros((len(model.cells), 9))
        sums[found["cell"].to_numpy(), found["term"].to_numpy()] = found["total"].to_numpy()
        model.improve(sums)
    return model


def county_rates_filled(latest: DataFrame, rounds: int = 6, ridge: float = 1.0) -> DataFrame:
    """Every latest county estimate with its published rate and a rate without holes.

    ``filled_percent`` is the published rate where there is one, else an estimate between 0 and
    1; both are fractions of 1. A county without any rate gets typical ones, and a year and age
    group without any those of the nearest year. Only a table without a single published rate
    leaves holes. The order of rows changes nothing.
    """
    cells = sorted((r.time, r.AGECAT) for r in latest.select("time", "AGECAT").distinct().collect())
    histories = county_histories(latest, cells).persist()
    model = fit_rates(histories, RateModel(cells, ridge), rounds)
    times = np.array([time for time, _ in cells], np.int32)
    ages = pa.array([age for _, age in cells], pa.string())

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, cell, rate, entries = unfold(batch.column("history"))
            known = ~np.isnan(rate)
            numbers = model.county_numbers(owner[known], cell[known], rate[known], batch.num_rows)
            estimate = model.typical[cell] + (model.weights[cell] * numbers[owner]).sum(1)
            filled = np.where(known, rate, np.clip(estimate, 0.0, 100.0)) / 100.0
            columns = [
                batch.column("GEOID").take(pa.array(owner)),
                ages.take(pa.array(cell)),
                pa.array(times[cell]),
                entries.field("state"),
                pa.array(rate / 100.0, mask=~known),
                pa.array(filled, mask=~known & ~model.rated.any()),
            ]
            names = ["GEOID", "AGECAT", "time", "state", "percent_uninsured", "filled_percent"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return histories.mapInArrow(fill, FILLED_SCHEMA)
