"""State-level estimates from decoded API responses and the chart tables built on them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidypanel.functions.expressions import map_codes, rescale, strict_number, string_prefix
from tidypanel.operators.latest import latest_by_key
from tidypanel.sources.api import DECODE_RESPONSES_SQL

RACE_GROUPS = ("White alone, not Hispanic", "Black alone, not Hispanic")
ALL_RACES = "All Races"
# States the trend chart highlights: the largest and the smallest decrease 2008-2018.
HIGHLIGHTS = {"New Mexico": 1, "Massachusetts": 2}

STATE_ESTIMATE_COLUMNS = (
    "kind",
    "state",
    "time",
    "category",
    "description",
    "NAME",
    "STABREV",
    "NUI_PT",
    "PCTUI_PT",
    "fetched_at",
    "response_id",
)


def state_estimate_candidates(decoded: DataFrame) -> DataFrame:
    """Decoded records with their estimate key: ``kind`` (``race`` when ``RACECAT`` is set,
    else ``age`` when ``AGECAT`` is), ``category``, ``description`` and the integer ``time``.
    Records without a kind, state or time are skipped."""
    race = F.col("RACECAT").isNotNull()
    kind = F.when(race, F.lit("race")).when(F.col("AGECAT").isNotNull(), F.lit("age"))
    return (
        decoded.withColumn("kind", kind)
        .where(F.col("kind").isNotNull() & F.col("state").isNotNull() & F.col("time").isNotNull())
        .select(
            "kind",
            "state",
            strict_number("time", "int", tokens=(), what="time").alias("time"),
            F.when(race, F.col("RACECAT")).otherwise(F.col("AGECAT")).alias("category"),
            F.when(race, F.col("RACE_DESC")).otherwise(F.col("AGE_DESC")).alias("description"),
            "NAME",
            "STABREV",
            "NUI_PT",
            "PCTUI_PT",
            "fetched_at",
            "response_id",
            "pos",
        )
    )


STATE_KEY = ("kind", "state", "time", "category")
STATE_ORDER = ("fetched_at", "response_id", "pos")


def type_state_estimates(latest: DataFrame) -> DataFrame:
    """Chosen records with typed measures: ``NUI_PT`` bigint and ``PCTUI_PT`` double (a
    percent, not rescaled); ``N/A``, empty and null give null, other text is an error."""
    return latest.select(*STATE_ESTIMATE_COLUMNS).withColumns(
        {
            "NUI_PT": strict_number("NUI_PT", "bigint", what="NUI_PT"),
            "PCTUI_PT": strict_number("PCTUI_PT", "double", what="PCTUI_PT"),
        }
    )


def latest_state_estimates(decoded: DataFrame) -> DataFrame:
    """Typed value of every state-level estimate from its most recently fetched record; ties
    go to the greater ``response_id`` (then record position)."""
    latest = latest_by_key(
        state_estimate_candidates(decoded),
        list(STATE_KEY),
        list(STATE_ORDER),
        ["description", "NAME", "STABREV", "NUI_PT", "PCTUI_PT"],
    )
    return type_state_estimates(latest)


def _race_rows(estimates: DataFrame) -> DataFrame:
    return estimates.where(F.col("kind") == "race").select(
        "NAME",
        "STABREV",
        F.col("NUI_PT").alias("number_uninsured"),
        rescale("PCTUI_PT", 100).alias("percent_uninsured"),
        F.col("category").alias("RACECAT"),
        F.col("description").alias("race_category"),
        "time",
        "state",
    )


def race_snapshot(
    estimates: DataFrame, groups: Sequence[str] = RACE_GROUPS, year: int = 2018
) -> DataFrame:
    """Uninsured count and rate per state for the listed race groups in one year, with the
    first five letters of the group as a short label."""
    rows = _race_rows(estimates.where(F.col("time") == year))
    return rows.where(F.col("race_category").isin(list(groups))).withColumn(
        "race_cat_short", string_prefix("race_category", 5)
    )


def overall_trend(
    estimates: DataFrame, group: str = ALL_RACES, highlights: Mapping[str, int] = HIGHLIGHTS
) -> DataFrame:
    """All-races count and rate per state and year; ``highlight`` flags the charted states."""
    rows = _race_rows(estimates).where(F.col("race_category") == group)
    return rows.withColumn("highlight", map_codes("NAME", highlights, 0).cast("int"))


def fips_lookup(trend: DataFrame) -> DataFrame:
    """Distinct (state name, two-digit code) pairs."""
    return trend.select("NAME", "state").distinct()


def age_category_panel(estimates: DataFrame) -> DataFrame:
    """Uninsured count and percent per state, year and age category; not renamed or rescaled."""
    return estimates.where(F.col("kind") == "age").select(
        "NAME",
        "STABREV",
        "NUI_PT",
        "PCTUI_PT",
        F.col("category").alias("AGECAT"),
        F.col("description").alias("AGE_DESC"),
        "time",
        "state",
    )


def state_race_gap(estimates: DataFrame, white: str = "1", black: str = "2") -> DataFrame:
    """Black minus white uninsured rate per state and year: one aggregate, no self-join."""
    race = estimates.where((F.col("kind") == "race") & F.col("category").isin(white, black))

    def pick(cat: str):
        rate = rescale("PCTUI_PT", 100).alias("rate")
        return F.max(F.when(F.col("category") == cat, F.struct("NAME", rate)))

    agg = race.groupBy("state", "time").agg(pick(white).alias("w"), pick(black).alias("b"))
    return agg.where(F.col("w").isNotNull() & F.col("b").isNotNull()).select(
        "state",
        F.col("w.NAME").alias("NAME"),
        "time",
        F.col("w.rate").alias("white_rate"),
        F.col("b.rate").alias("black_rate"),
        (F.col("b.rate") - F.col("w.rate")).alias("gap"),
    )


def rate_change_by_state(trend: DataFrame, start: int = 2008, end: int = 2018) -> DataFrame:
    """Change of each state's all-races rate between two years (negative is a decrease)."""

    def pick(year: int):
        return F.max(F.when(F.col("time") == year, F.struct("NAME", "percent_uninsured")))

    agg = trend.where(F.col("time").isin(start, end)).groupBy("state").agg(
        pick(start).alias("a"), pick(end).alias("b")
    )
    return agg.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select(
        "state",
        F.col("b.NAME").alias("NAME"),
        F.col("a.percent_uninsured").alias("rate_2008"),
        F.col("b.percent_uninsured").alias("rate_2018"),
        (F.col("b.percent_uninsured") - F.col("a.percent_uninsured")).alias("change"),
    )


def rate_change_extremes(changes: DataFrame) -> DataFrame:
    """The largest decrease (lowest change) and the smallest decrease (highest change); ties go
    to the smaller state code. Each is a distributed top-1."""
    known = changes.where(F.col("change").isNotNull()).select("state", "NAME", "change")
    lowest = known.orderBy(F.col("change").asc(), F.col("state").asc()).limit(1)
    highest = known.orderBy(F.col("change").desc(), F.col("state").asc()).limit(1)
    return lowest.select(F.lit("largest_decrease").alias("role"), "*").unionByName(
        highest.select(F.lit("smallest_decrease").alias("role"), "*")
    )


def trend_by_expansion(trend: DataFrame, expansion: DataFrame) -> DataFrame:
    """Yearly all-races rate with the state's expansion decision (one snapshot for all years)."""
    flags = expansion.select(F.col("Location").alias("NAME"), "expanded_medicaid")
    return trend.join(flags, "NAME", "inner").select(
        "state", "NAME", "time", "percent_uninsured", "expanded_medicaid"
    )


def uninsured_source_comparison(coverage: DataFrame, trend: DataFrame) -> DataFrame:
    """Reports' uninsured share next to the API's all-races rate per state and year."""
    api = trend.select(
        F.col("NAME").alias("Location"), F.col("time").alias("year"), "state", "percent_uninsured"
    )
    joined = coverage.join(api, ["Location", "year"], "inner")
    return joined.select(
        "Location",
        "year",
        "state",
        F.col("Uninsured").alias("report_share"),
        F.col("percent_uninsured").alias("api_rate"),
        (F.col("Uninsured") - F.col("percent_uninsured")).alias("gap"),
    )


# Reference SQL (DuckDB, over the landing table ``api_responses``) stating what the
# state-level jobs return; the tests run it and compare.
def _state_sql() -> str:
    return f"""
WITH d AS ({DECODE_RESPONSES_SQL}),
k AS (
  SELECT CASE WHEN RACECAT IS NOT NULL THEN 'race' WHEN AGECAT IS NOT NULL THEN 'age' END AS kind,
    state, CAST(time AS INTEGER) AS time,
    CASE WHEN RACECAT IS NOT NULL THEN RACECAT ELSE AGECAT END AS category,
    CASE WHEN RACECAT IS NOT NULL THEN RACE_DESC ELSE AGE_DESC END AS description,
    NAME, STABREV, NUI_PT, PCTUI_PT, fetched_at, response_id, pos
  FROM d
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY kind, state, time, category ORDER BY fetched_at DESC, response_id DESC, pos DESC
  ) AS rn
  FROM k WHERE kind IS NOT NULL AND state IS NOT NULL AND time IS NOT NULL
)
SELECT kind, state, time, category, description, NAME, STABREV,
  CAST(CASE WHEN NUI_PT IN ('N/A', '') THEN NULL ELSE NUI_PT END AS BIGINT) AS NUI_PT,
  CAST(CASE WHEN PCTUI_PT IN ('N/A', '') THEN NULL ELSE PCTUI_PT END AS DOUBLE) AS PCTUI_PT,
  fetched_at, response_id
FROM ranked WHERE rn = 1
"""


LATEST_STATE_ESTIMATES_SQL = _state_sql()

_RACE_ROWS_SQL = f"""
SELECT NAME, STABREV, NUI_PT AS number_uninsured, PCTUI_PT / 100 AS percent_uninsured,
  category AS RACECAT, description AS race_category, time, state
FROM ({LATEST_STATE_ESTIMATES_SQL}) WHERE kind = 'race'
"""

RACE_SNAPSHOT_SQL = f"""
SELECT *, substr(race_category, 1, 5) AS race_cat_short FROM ({_RACE_ROWS_SQL})
WHERE time = 2018
  AND race_category IN ('White alone, not Hispanic', 'Black alone, not Hispanic')
"""

OVERALL_TREND_SQL = f"""
SELECT *, CAST(CASE WHEN NAME = 'New Mexico' THEN 1 WHEN NAME = 'Massachusetts' THEN 2 ELSE 0 END
  AS INTEGER) AS highlight
FROM ({_RACE_ROWS_SQL}) WHERE race_category = 'All Races'
"""

FIPS_LOOKUP_SQL = f"SELECT DISTINCT NAME, state FROM ({OVERALL_TREND_SQL})"

AGE_CATEGORY_PANEL_SQL = f"""
SELECT NAME, STABREV, NUI_PT, PCTUI_PT, category AS AGECAT, description AS AGE_DESC, time, state
FROM ({LATEST_STATE_ESTIMATES_SQL}) WHERE kind = 'age'
"""

STATE_RACE_GAP_SQL = f"""
WITH e AS ({LATEST_STATE_ESTIMATES_SQL})
SELECT w.state, w.NAME, w.time, w.PCTUI_PT / 100 AS white_rate, b.PCTUI_PT / 100 AS black_rate,
  b.PCTUI_PT / 100 - w.PCTUI_PT / 100 AS gap
FROM e w JOIN e b ON w.state = b.state AND w.time = b.time
WHERE w.kind = 'race' AND b.kind = 'race' AND w.category = '1' AND b.category = '2'
"""

RATE_CHANGE_BY_STATE_SQL = f"""
WITH t AS ({OVERALL_TREND_SQL})
SELECT b.state, b.NAME, a.percent_uninsured AS rate_2008, b.percent_uninsured AS rate_2018,
  b.percent_uninsured - a.percent_uninsured AS change
FROM t a JOIN t b ON a.state = b.state WHERE a.time = 2008 AND b.time = 2018
"""

RATE_CHANGE_EXTREMES_SQL = f"""
WITH c AS (SELECT * FROM ({RATE_CHANGE_BY_STATE_SQL}) WHERE change IS NOT NULL)
(SELECT 'largest_decrease' AS role, state, NAME, change FROM c
 ORDER BY change ASC, state ASC LIMIT 1)
UNION ALL
(SELECT 'smallest_decrease' AS role, state, NAME, change FROM c
 ORDER BY change DESC, state ASC LIMIT 1)
"""
