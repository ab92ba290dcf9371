"""Trends of county rates: where they change course, and what the Medicaid expansion did to them.

Both jobs gather a county's rates into one row. A county has at most one rate per year and age
group, so such a row stays short, however many counties there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BREAKS_SCHEMA = "GEOID string, AGECAT string, first_year int, last_year int, rates bigint, slope double"
#: Totals of squared errors within this distance count as equal.
TOLERANCE = 1e-6


class _Lines:
    """Straight lines through one county's rates, a line per age group, for any period."""

    def __init__(self, years: np.ndarray, ages: np.ndarray, rates: np.ndarray):
        self.years, place = np.unique(years, return_inverse=True)
        self.ages, row = np.unique(ages, return_inverse=True)
        t = years - self.years.mean()
        terms = np.zeros((6, len(self.ages), len(self.years) + 1))
        for i, values in enumerate((np.ones(len(t)), t, rates, t * t, t * rates, rates * rates)):
            terms[i, row, place + 1] = values
        self.sums = terms.cumsum(2)

    def fit(self, start, end) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of rates, slope (0 for a single rate) and squared error of each age group in
        the years from number ``start`` up to ``end``, which may be arrays."""
        n, t, y, tt, ty, yy = self.sums[:, :, end] - self.sums[:, :, start]
        size = np.maximum(n, 1)
        spread = tt - t * t / size
        shared = ty - t * y / size
        slope = np.where(n > 1, shared / np.where(n > 1, spread, 1), 0.0)
        return n, slope, np.maximum(yy - y * y / size - slope * shared, 0.0)

    def periods(self, penalty: float, shortest: int) -> list[tuple[int, int]]:
        """The periods with the lowest total of errors and penalties: of equals the fewest, then
        those with the earliest cuts."""
        count = len(self.years)
        starts, ends = np.triu_indices(count + 1, shortest)
        error = np.full((count + 1, count + 1), np.inf)
        error[starts, ends] = self.fit(starts, ends)[2].sum(0)
        if count < 2 * shortest:
            return [(0, count)]
        # rest[k][i]: lowest error of the years from i on with k cuts.
        rest = [error[:, count]]
        while len(rest) < count // shortest:
            rest.append((error + rest[-1]).min(1))
        totals = [r[0] + penalty * k for k, r in enumerate(rest)]
        allowed = min(totals) + TOLERANCE
        cuts = next(k for k, total in enumerate(totals) if total <= allowed)
        spent, start, periods = penalty * cuts, 0, []
        for left in range(cuts - 1, -1, -1):
            end = int(np.flatnonzero(spent + error[start] + rest[left] <= allowed)[0])
            spent += error[start, end]
            periods.append((start, end))
            start = end
        return [*periods, (start, count)]


def county_trend_breaks(latest: DataFrame, penalty: float = 40.0, shortest: int = 3) -> DataFrame:
    """Periods in which a county's rates follow straight lines, and the slopes of these lines.

    The years with rates are cut into periods of at least ``shortest`` years, alike for all age
    groups, so that the squared errors of all lines plus ``penalty`` per cut are lowest. One row
    per county, period and age group with a rate in it: ``first_year``, ``last_year``, ``rates``
    and ``slope`` in percentage points a year, null for a single rate.
    """
    rated = latest.where(F.col("PCTUI_PT").isNotNull())
    entry = F.struct("time", "AGECAT", F.col("PCTUI_PT").alias("rate"))
    entries = rated.select("GEOID", entry.alias("entry")).repartition("GEOID")  # else each task sorts all it has read
    histories = entries.groupBy("GEOID").agg(F.array_sort(F.collect_list("entry")).alias("history"))

    def breaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            history = batch.column("history")
            bounds = np.asarray(history.offsets) - history.offsets[0].as_py()
            entries = history.flatten()
            years, ages, rates = (entries.field(f).to_numpy(zero_copy_only=False) for f in ("time", "AGECAT", "rate"))
            for county, start, end in zip(batch.column("GEOID").to_pylist(), bounds, bounds[1:]):
                lines = _Lines(years[start:end], ages[start:end].astype(str), rates[start:end])
                for first, last in lines.periods(penalty, shortest):
                    count, slope, _ = lines.fit(first, last)
                    for age, n, s in zip(lines.ages, count, slope):
                        if n:
                            years_of = int(lines.years[first]), int(lines.years[last - 1])
                            rows.append((county, str(age), *years_of, int(n), float(s) if n > 1 else None))
            types = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.float64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, types)]
            yield pa.RecordBatch.from_arrays(columns, ["GEOID", "AGECAT", "first_year", "last_year", "rates", "slope"])

    return histories.mapInArrow(breaks, BREAKS_SCHEMA)


EFFECT_SCHEMA = "AGECAT string, effect double, std_error double, rates bigint, counties bigint, states bigint"
#: Places of the treatment, the rate and the counts in the sums of products; years are their own.
TREATED, RATE, ROWS, COUNTIES = -1, -2, -3, -4


def _county_products(rows: pd.DataFrame) -> Iterator[tuple[int, int, np.ndarray]]:
    """Products of all pairs of columns (years, treatment, rate) of each county after taking off
    the county's own averages, which takes off any amount of its own. One value per county."""
    years = np.unique(np.concatenate(rows["time"].to_list()))
    shape = len(rows), len(years)
    there, treated, rate = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    for i, (time, t, r) in enumerate(zip(rows["time"], rows["treated"], rows["rate"])):
        at = np.searchsorted(years, time)
        there[i, at], treated[i, at], rate[i, at] = 1.0, t, r
    count = there.sum(1)
    treated -= there * (treated.sum(1) / count)[:, None]
    rate -= there * (rate.sum(1) / count)[:, None]
    for i, year in enumerate(years):
        for j, other in enumerate(years):
            yield int(year), int(other), there[:, i] * ((i == j) - there[:, j] / count)
        yield int(year), TREATED, treated[:, i]
        yield int(year), RATE, rate[:, i]
    yield TREATED, TREATED, (treated**2).sum(1)
    yield TREATED, RATE, (treated * rate).sum(1)
    yield ROWS, ROWS, count
    yield COUNTIES, COUNTIES, np.ones(len(rows))


def _effect(products: np.ndarray) -> float | None:
    """Effect of the treatment beside amounts for all years, or None if the rates leave it open.
    The last two rows and columns belong to treatment and rate."""
    years, treated, rate = products[:-2, :-2], products[:-2, -2], products[:-2, -1]
    scale = products[-2, -2]
    if scale <= 0:
        return None
    explained = np.linalg.lstsq(years, treated, rcond=1e-10)[0]
    left = scale - explained @ treated
    if left <= 1e-9 * scale:
        return None
    return float((products[-2, -1] - explained @ rate) / left)


def _solve(sums: pd.DataFrame) -> pd.DataFrame:
    """Effect and its error for the sums of one age group."""
    states, state = np.unique(sums["state"], return_inverse=True)
    columns = [*sorted(y for y in set(sums["a"]) if y >= 0), TREATED, RATE, ROWS, COUNTIES]
    place = {column: i for i, column in enumerate(columns)}
    a, b = sums["a"].map(place).to_numpy(), sums["b"].map(place).to_numpy()
    parts = np.zeros((len(states), len(columns), len(columns)))
    parts[state, a, b] = parts[state, b, a] = sums["total"]
    rates, counties = (int(parts[:, i, i].sum()) for i in (-2, -1))
    parts = parts[:, :-2, :-2]
    whole = parts.sum(0)
    without = [_effect(np.delete(parts, i, 0).sum(0)) for i in range(len(states))]
    error = None
    if None not in without:
        n, found = len(without), np.array(without)
        error = float(np.sqrt((n - 1) / n * ((found - found.mean()) ** 2).sum()))
    row = sums["AGECAT"].iloc[0], _effect(whole), error, rates, counties, len(states)
    return pd.DataFrame([row], columns=["AGECAT", "effect", "std_error", "rates", "counties", "states"])


def expansion_effect(latest: DataFrame, panel: DataFrame, first_year: int = 2014) -> DataFrame:
    """How many percentage points the Medicaid expansion changed county uninsured rates by.

    Per age group, a rate is taken as an amount for its county, one for its year, and the effect
    if its state has expanded (``panel``, the state and year panel) and the year is ``first_year``
    or later. The least-squares effect compares how rates changed in expanding and other states.
    ``std_error`` comes from leaving out each state in turn. Both are null where the rates leave
    them open.

    Counties are summed up per state, so that leaving one out only takes off its sums; these grow
    with the number of states and years, not with the counties. A county belongs to one state.
    """
    decided = panel.where(F.col("expanded_medicaid").isin("Yes", "No")).groupBy("state", "time").agg(
        F.max("expanded_medicaid").alias("decision")
    )
    treated = ((F.col("decision") == "Yes") & (F.col("time") >= first_year)).cast("double")
    entries = F.array_sort(F.collect_list(F.struct("time", treated.alias("treated"), F.col("PCTUI_PT").alias("rate"))))
    counties = (
        latest.where(F.col("PCTUI_PT").isNotNull())
        .join(decided, ["state", "time"])
        .groupBy("AGECAT", "state", "GEOID")
        .agg(entries.alias("rows"))
        .select("AGECAT", "state", "rows.time", "rows.treated", "rows.rate")
    )

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            keys = [batch["AGECAT"].to_numpy(), batch["state"].to_numpy()]
            for a, b, values in _county_products(batch):
                total = pd.Series(values).groupby(keys).sum().rename_axis(["AGECAT", "state"]).rename("total")
                yield total.reset_index().assign(a=a, b=b)[["AGECAT", "state", "a", "b", "total"]]

    sums = (
        counties.mapInPandas(products, "AGECAT string, state string, a int, b int, total double")
        .groupBy("AGECAT", "state", "a", "b")
        .agg(F.sum("total").alias("total"))
    )
    return sums.groupBy("AGECAT").applyInPandas(_solve, EFFECT_SCHEMA)


def county_age_bands(latest: DataFrame) -> DataFrame:
    """Uninsured people and rates per county and year in age bands that don't overlap.

    The published groups '0' to '3' (0-64, 18-64, 40-64, 50-64) lie within each other, so each
    band is a group less the next one. ``people`` are those the rates refer to. Published values
    are rounded, so a result may be negative or above 1; it is left as it is.

    A group has one row per county and year. Its numbers are picked one by one, since Spark adds up
    plain numbers without sorting the table, as it would for structs.
    """
    people = F.when(F.col("PCTUI_PT") != 0, F.col("NUI_PT") / (F.col("PCTUI_PT") / 100))
    groups = latest.groupBy("GEOID", "time").agg(
        *[
            F.max(F.when(F.col("AGECAT") == str(g), value)).alias(f"{name}{g}")
            for g in range(4)
            for name, value in (("number", F.col("NUI_PT")), ("people", people))
        ]
    )

    def band(name: str, group: int, inner: int | None):
        values = [F.col(f"{v}{group}") - (F.col(f"{v}{inner}") if inner else F.lit(0)) for v in ("number", "people")]
        return F.struct(F.lit(name).alias("band"), values[0].alias("number_uninsured"), values[1].alias("people"))

    bands = [band("0-17", 0, 1), band("18-39", 1, 2), band("40-49", 2, 3), band("50-64", 3, None)]
    rate = F.when(F.col("people") > 0, F.col("number_uninsured") / F.col("people"))
    return groups.select("GEOID", "time", F.inline(F.array(*bands))).withColumn("percent_uninsured", rate)
