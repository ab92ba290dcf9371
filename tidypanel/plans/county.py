"""County records: de-duplication, latest values, chart tables and quality audits.

County records are the largest input. Every job here is either map-only or keyed on a
fine-grained key (county, age group, year); per-state summaries use partially aggregated
sketches or salted ranking, so the state holding a tenth of all rows does not become one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidypanel.functions.expressions import strict_number
from tidypanel.operators.latest import latest_by_key, top_k_per_group
from tidypanel.plans.state import FIPS_LOOKUP_SQL, LATEST_STATE_ESTIMATES_SQL

COUNTY_KEY = ("GEOID", "AGECAT", "time")
COUNTY_TEXT = ("NAME", "STABREV", "AGE_DESC", "state", "county")
COUNTY_COLUMNS = (
    "GEOID",
    "AGECAT",
    "time",
    "NAME",
    "STABREV",
    "AGE_DESC",
    "state",
    "county",
    "NUI_PT",
    "PCTUI_PT",
    "suppressed",
    "fetched_at",
    "fetch_id",
)
RATE_COLUMNS = (
    "NAME",
    "GEOID",
    "STABREV",
    "percent_uninsured",
    "AGECAT",
    "AGE_DESC",
    "time",
    "state",
    "county",
)
SUPPRESSED = "N/A"


def distinct_county_records(county: DataFrame) -> DataFrame:
    """One row per (fetch_id, pos). Copies are identical in every column, so a hash distinct
    over all columns (combined map-side) removes them."""
    return county.distinct()


def county_candidates(county: DataFrame) -> DataFrame:
    """Every county record with a full key, as text: the rows a persisted table merges. Text is
    cast when the table is read, so a bad value in a superseded record does no harm."""
    return county.where(
        F.col("GEOID").isNotNull() & F.col("AGECAT").isNotNull() & F.col("time").isNotNull()
    ).select(*COUNTY_KEY, *COUNTY_TEXT, "NUI_PT", "PCTUI_PT", "fetched_at", "fetch_id", "pos")


def latest_county_records(county: DataFrame) -> DataFrame:
    """The latest fetched record of each (GEOID, AGECAT, time) as text, ``time`` kept as text;
    ties go to the greater fetch_id, then pos. Landing time plays no part, so a late page
    never replaces a later fetch. Copies collapse in the aggregate."""
    return latest_by_key(
        county_candidates(county),
        list(COUNTY_KEY),
        ["fetched_at", "fetch_id", "pos"],
        list(COUNTY_TEXT) + ["NUI_PT", "PCTUI_PT"],
        deal_by=["GEOID"],
    )


def type_county_records(latest: DataFrame) -> DataFrame:
    """Typed county estimates with the ``suppressed`` flag (``PCTUI_PT`` was ``N/A``)."""
    return latest.select(
        "GEOID",
        "AGECAT",
        strict_number("time", "int", tokens=(), what="time").alias("time"),
        *COUNTY_TEXT,
        strict_number("NUI_PT", "bigint", what="NUI_PT").alias("NUI_PT"),
        strict_number("PCTUI_PT", "double", what="PCTUI_PT").alias("PCTUI_PT"),
        F.col("PCTUI_PT").eqNullSafe(F.lit(SUPPRESSED)).alias("suppressed"),
        "fetched_at",
        "fetch_id",
    )


def latest_county_estimates(county: DataFrame) -> DataFrame:
    """Typed latest value of each county, age group and year."""
    return type_county_records(latest_county_records(county))


def _rates(latest: DataFrame, scope: str) -> DataFrame:
    pct = strict_number("PCTUI_PT", "double", what="PCTUI_PT")
    hit = F.col("PCTUI_PT").eqNullSafe(F.lit(SUPPRESSED))
    values = {
        "NAME": F.col("NAME"),
        "GEOID": F.col("GEOID"),
        "STABREV": F.col("STABREV"),
        "percent_uninsured": F.when(~hit, pct / F.lit(100.0)),
        "AGECAT": F.col("AGECAT"),
        "AGE_DESC": F.col("AGE_DESC"),
        "time": strict_number("time", "int", tokens=(), what="time"),
        "state": F.col("state"),
        "county": F.col("county"),
    }
    types = {"percent_uninsured": "double", "time": "int"}
    if scope == "row":
        cols = [
            F.when(hit, F.lit(None).cast(types.get(n, "string"))).otherwise(values[n]).alias(n)
            for n in RATE_COLUMNS
        ]
    else:
        cols = [values[n].alias(n) for n in RATE_COLUMNS]
    return latest.select(*cols)


def county_rates(county: DataFrame, scope: str = "row", year: str | None = None) -> DataFrame:
    """Uninsured rate (a fraction of 1) per county, age group and year.

    A suppressed record (``PCTUI_PT`` is ``N/A``) blanks its whole row with ``scope='row'``
    (the published chart table keeps such all-null rows) or only the rate with
    ``scope='cell'``. ``year`` restricts to one year's text value before anything else, so
    the filter reaches the Parquet scan.
    """
    if year is not None:
        county = county.where(F.col("time") == year)
    return _rates(latest_county_records(county), scope)


def county_snapshot(county: DataFrame, year: str = "2018") -> DataFrame:
    """County rates of one year with suppressed records as blank rows."""
    return county_rates(county, "row", year)


def county_revisions(county: DataFrame) -> DataFrame:
    """Fetches whose typed rate differs from the previous fetch of the same estimate."""
    fetches = county.where(
        F.col("GEOID").isNotNull() & F.col("AGECAT").isNotNull() & F.col("time").isNotNull()
    ).select(
        "GEOID",
        "AGECAT",
        strict_number("time", "int", tokens=(), what="time").alias("time"),
        "fetch_id",
        "fetched_at",
        strict_number("PCTUI_PT", "double", what="PCTUI_PT").alias("pct"),
    ).distinct()
    w = Window.partitionBy(*COUNTY_KEY).orderBy("fetched_at", "fetch_id")
    with_prev = fetches.withColumn("old_pct", F.lag("pct").over(w)).withColumn(
        "_n", F.row_number().over(w)
    )
    return with_prev.where(
        (F.col("_n") > 1) & ~F.col("pct").eqNullSafe(F.col("old_pct"))
    ).select(
        "GEOID", "AGECAT", "time", "fetch_id", "fetched_at", "old_pct", F.col("pct").alias("new_pct")
    )


def late_county_pages(county: DataFrame, delay_hours: float = 24.0) -> DataFrame:
    """Pages whose landing came more than ``delay_hours`` after their fetch."""
    micros = F.unix_micros("loaded_at") - F.unix_micros("fetched_at")
    late = county.where(micros > F.lit(int(delay_hours * 3_600_000_000)))
    pages = late.groupBy("fetch_id", "request_id", "fetched_at", "loaded_at").agg(
        F.count_distinct("pos").alias("records")
    )
    return pages.select(
        "fetch_id",
        "request_id",
        "fetched_at",
        "loaded_at",
        "records",
        ((F.unix_micros("loaded_at") - F.unix_micros("fetched_at")) / F.lit(3.6e9)).alias(
            "delay_hours"
        ),
    )


def county_vs_state_rate(county_latest: DataFrame, state_latest: DataFrame) -> DataFrame:
    """County rate next to its state's rate for the same year and age category."""
    states = state_latest.where(F.col("kind") == "age").select(
        "state", "time", F.col("category").alias("AGECAT"), F.col("PCTUI_PT").alias("state_pct")
    )
    joined = county_latest.select(
        "GEOID", "AGECAT", "time", "state", F.col("PCTUI_PT").alias("county_pct")
    ).join(states, ["state", "time", "AGECAT"], "inner")
    return joined.select(
        "GEOID",
        "AGECAT",
        "time",
        "state",
        "county_pct",
        "state_pct",
        (F.col("county_pct") - F.col("state_pct")).alias("difference"),
    )


def county_name_parts(county_latest: DataFrame, fips: DataFrame) -> DataFrame:
    """Split ``<area>, <state name>`` names and check the state name against the code."""
    has_sep = F.col("NAME").contains(", ")
    parts = county_latest.select(
        "GEOID",
        "AGECAT",
        "time",
        "state",
        F.when(has_sep, F.regexp_extract("NAME", r"^([\s\S]*), ", 1)).alias("area"),
        F.when(has_sep, F.substring_index("NAME", ", ", -1))
        .otherwise(F.col("NAME"))
        .alias("state_name"),
    )
    names = fips.select(
        F.col("state").alias("_code"), F.col("NAME").alias("_name")
    ).distinct()
    joined = parts.join(
        names,
        (parts["state"] == names["_code"]) & (parts["state_name"] == names["_name"]),
        "left",
    )
    return joined.select(
        "GEOID", "AGECAT", "time", "area", "state_name", F.col("_code").isNotNull().alias("consistent")
    )


def county_top_rates(county_latest: DataFrame, k: int = 10, salts: int | None = None) -> DataFrame:
    """The ``k`` highest rates per state, year and age group (ties: smaller GEOID first).

    Groups are first ranked in ``salts`` slices (default: the session's shuffle partition
    count, so even one group holding a third of the rows spreads over every task)."""
    if salts is None:
        spark = county_latest.sparkSession
        salts = max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rated = county_latest.where(F.col("PCTUI_PT").isNotNull()).select(
        "state", "time", "AGECAT", "GEOID", "NAME", "PCTUI_PT"
    )
    top = top_k_per_group(
        rated,
        ["state", "time", "AGECAT"],
        [F.col("PCTUI_PT").desc(), F.col("GEOID").asc()],
        k,
        salt_on="GEOID",
        salts=salts,
    )
    return top.select("state", "time", "AGECAT", "rank", "GEOID", "NAME", "PCTUI_PT")


def rate_change_by_county(county_latest: DataFrame, start: int = 2008, end: int = 2018) -> DataFrame:
    """Change of each county's rate between two years, per age group."""

    def pick(year: int):
        return F.max(F.when(F.col("time") == year, F.struct("state", "PCTUI_PT")))

    agg = county_latest.where(F.col("time").isin(start, end)).groupBy("GEOID", "AGECAT").agg(
        pick(start).alias("a"), pick(end).alias("b")
    )
    return agg.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select(
        "GEOID",
        "AGECAT",
        F.col("b.state").alias("state"),
        F.col("a.PCTUI_PT").alias("pct_2008"),
        F.col("b.PCTUI_PT").alias("pct_2018"),
        (F.col("b.PCTUI_PT") - F.col("a.PCTUI_PT")).alias("change"),
    )


def county_suppression_summary(county_latest: DataFrame) -> DataFrame:
    """Withheld and missing estimates per state and year."""
    agg = county_latest.groupBy("state", "time").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("suppressed")).alias("suppressed"),
        F.count_if(~F.col("suppressed") & F.col("PCTUI_PT").isNull()).alias("missing"),
    )
    return agg.withColumn("suppressed_share", F.col("suppressed") / F.col("records"))


def county_count_approx(county: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct counties per state from mergeable HLL sketches: partial sketches
    are built before the shuffle and merged after it. Null GEOIDs are ignored, so a state
    with only null codes reports 0; small counts stay exact (the sketch keeps a list of
    hashes until it fills)."""
    return county.groupBy("state").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("GEOID", lg_config_k)).alias("counties")
    )


def county_rate_quantiles(county_latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of county rates per state, year and age group, with the exact
    number of rated counties. ``percentile_approx`` merges partial sketches, so a large state
    is summarised by many tasks."""
    rated = county_latest.where(F.col("PCTUI_PT").isNotNull())
    levels = F.array(*[F.lit(d / 10.0) for d in range(1, 10)])
    agg = rated.groupBy("state", "time", "AGECAT").agg(
        F.percentile_approx("PCTUI_PT", levels, accuracy).alias("q"),
        F.count(F.lit(1)).alias("counties"),
    )
    return agg.select(
        "state",
        "time",
        "AGECAT",
        F.posexplode("q").alias("decile", "value"),
        "counties",
    ).select(
        "state", "time", "AGECAT", (F.col("decile") + 1).cast("int").alias("decile"), "value", "counties"
    )


# Reference SQL (standard SQL over the landing table ``county_estimates``) stating what the
# county jobs return; the tests run it on DuckDB and compare.
_LATEST_RECORDS_SQL = """
WITH keyed AS (
  SELECT * FROM county_estimates
  WHERE GEOID IS NOT NULL AND AGECAT IS NOT NULL AND time IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY GEOID, AGECAT, time ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn
  FROM keyed
)
SELECT * FROM ranked WHERE rn = 1
"""

DISTINCT_COUNTY_RECORDS_SQL = "SELECT DISTINCT * FROM county_estimates"

LATEST_COUNTY_ESTIMATES_SQL = f"""
WITH latest AS ({_LATEST_RECORDS_SQL})
SELECT GEOID, AGECAT, CAST(time AS INTEGER) AS time, NAME, STABREV, AGE_DESC, state, county,
  CAST(CASE WHEN NUI_PT IN ('N/A', '') THEN NULL ELSE NUI_PT END AS BIGINT) AS NUI_PT,
  CAST(CASE WHEN PCTUI_PT IN ('N/A', '') THEN NULL ELSE PCTUI_PT END AS DOUBLE) AS PCTUI_PT,
  PCTUI_PT IS NOT DISTINCT FROM 'N/A' AS suppressed, fetched_at, fetch_id
FROM latest
"""

_RATES_SQL = """
WITH latest AS ({latest})
SELECT
  CASE WHEN {blank} THEN NULL ELSE NAME END AS NAME,
  CASE WHEN {blank} THEN NULL ELSE GEOID END AS GEOID,
  CASE WHEN {blank} THEN NULL ELSE STABREV END AS STABREV,
  CASE WHEN PCTUI_PT IS NOT DISTINCT FROM 'N/A' OR PCTUI_PT = '' THEN NULL
       ELSE CAST(PCTUI_PT AS DOUBLE) / 100 END AS percent_uninsured,
  CASE WHEN {blank} THEN NULL ELSE AGECAT END AS AGECAT,
  CASE WHEN {blank} THEN NULL ELSE AGE_DESC END AS AGE_DESC,
  CASE WHEN {blank} THEN NULL ELSE CAST(time AS INTEGER) END AS time,
  CASE WHEN {blank} THEN NULL ELSE state END AS state,
  CASE WHEN {blank} THEN NULL ELSE county END AS county
FROM latest
"""

COUNTY_SNAPSHOT_SQL = _RATES_SQL.format(
    latest=_LATEST_RECORDS_SQL.replace(
        "WHERE GEOID IS NOT NULL", "WHERE time = '2018' AND GEOID IS NOT NULL"
    ),
    blank="PCTUI_PT IS NOT DISTINCT FROM 'N/A'",
)
COUNTY_RATES_ALL_YEARS_SQL = _RATES_SQL.format(
    latest=_LATEST_RECORDS_SQL, blank="PCTUI_PT IS NOT DISTINCT FROM 'N/A'"
)
COUNTY_RATES_CELL_SCOPE_SQL = _RATES_SQL.format(latest=_LATEST_RECORDS_SQL, blank="FALSE")

COUNTY_SUPPRESSION_SUMMARY_SQL = f"""
WITH est AS ({LATEST_COUNTY_ESTIMATES_SQL})
SELECT state, time, count(*) AS records,
  count(*) FILTER (WHERE suppressed) AS suppressed,
  count(*) FILTER (WHERE NOT suppressed AND PCTUI_PT IS NULL) AS missing,
  CAST(count(*) FILTER (WHERE suppressed) AS DOUBLE) / count(*) AS suppressed_share
FROM est GROUP BY state, time
"""

RATE_CHANGE_BY_COUNTY_SQL = f"""
WITH est AS ({LATEST_COUNTY_ESTIMATES_SQL})
SELECT a.GEOID, a.AGECAT, b.state, a.PCTUI_PT AS pct_2008, b.PCTUI_PT AS pct_2018,
  b.PCTUI_PT - a.PCTUI_PT AS change
FROM est a JOIN est b ON a.GEOID = b.GEOID AND a.AGECAT = b.AGECAT
WHERE a.time = 2008 AND b.time = 2018
"""

COUNTY_TOP_RATES_SQL = f"""
WITH est AS ({LATEST_COUNTY_ESTIMATES_SQL}), ranked AS (
  SELECT state, time, AGECAT, CAST(row_number() OVER (
      PARTITION BY state, time, AGECAT ORDER BY PCTUI_PT DESC, GEOID ASC) AS INTEGER) AS rank,
    GEOID, NAME, PCTUI_PT
  FROM est WHERE PCTUI_PT IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10
"""

LATE_COUNTY_PAGES_SQL = """
SELECT fetch_id, request_id, fetched_at, loaded_at, count(DISTINCT pos) AS records,
  (epoch_us(loaded_at) - epoch_us(fetched_at)) / 3.6e9 AS delay_hours
FROM county_estimates
WHERE loaded_at > fetched_at + INTERVAL 24 HOUR
GROUP BY fetch_id, request_id, fetched_at, loaded_at
"""

COUNTY_REVISIONS_SQL = """
WITH fetches AS (
  SELECT DISTINCT GEOID, AGECAT, CAST(time AS INTEGER) AS time, fetch_id, fetched_at,
    CAST(CASE WHEN PCTUI_PT IN ('N/A', '') THEN NULL ELSE PCTUI_PT END AS DOUBLE) AS pct
  FROM county_estimates
  WHERE GEOID IS NOT NULL AND AGECAT IS NOT NULL AND time IS NOT NULL
), ordered AS (
  SELECT *, lag(pct) OVER w AS old_pct, row_number() OVER w AS n
  FROM fetches WINDOW w AS (PARTITION BY GEOID, AGECAT, time ORDER BY fetched_at, fetch_id)
)
SELECT GEOID, AGECAT, time, fetch_id, fetched_at, old_pct, pct AS new_pct
FROM ordered WHERE n > 1 AND pct IS DISTINCT FROM old_pct
"""


def county_rate_map_bins(county_latest: DataFrame, deciles: DataFrame) -> DataFrame:
    """Colour bin 1-10 of every rated county on its state's map for a year and age group:
    1 plus the number of the group's decile boundaries at or below the county's rate.

    The nine boundaries of a group are gathered into one small array (bounded by nine values
    per group, whatever the group's size) and joined to the counties on the group key."""
    bounds = deciles.groupBy("state", "time", "AGECAT").agg(
        F.array_sort(F.collect_list("value")).alias("_bounds")
    )
    rated = county_latest.where(F.col("PCTUI_PT").isNotNull()).select(
        "GEOID", "AGECAT", "time", "state", "NAME", "PCTUI_PT"
    )
    joined = rated.join(bounds, ["state", "time", "AGECAT"], "inner")
    bin_ = F.size(F.filter("_bounds", lambda b: b <= F.col("PCTUI_PT"))) + F.lit(1)
    return joined.select(
        "GEOID", "AGECAT", "time", "state", "NAME", "PCTUI_PT", bin_.cast("int").alias("bin")
    )

COUNTY_VS_STATE_RATE_SQL = f"""
WITH c AS ({LATEST_COUNTY_ESTIMATES_SQL}), s AS ({LATEST_STATE_ESTIMATES_SQL})
SELECT c.GEOID, c.AGECAT, c.time, c.state, c.PCTUI_PT AS county_pct, s.PCTUI_PT AS state_pct,
  c.PCTUI_PT - s.PCTUI_PT AS difference
FROM c JOIN s ON s.kind = 'age' AND s.state = c.state AND s.time = c.time AND s.category = c.AGECAT
"""

COUNTY_NAME_PARTS_SQL = f"""
WITH c AS ({LATEST_COUNTY_ESTIMATES_SQL}), f AS ({FIPS_LOOKUP_SQL}),
p AS (
  SELECT GEOID, AGECAT, time, state,
    CASE WHEN contains(NAME, ', ')
      THEN left(NAME, length(NAME) - length(string_split(NAME, ', ')[-1]) - 2) END AS area,
    CASE WHEN contains(NAME, ', ') THEN string_split(NAME, ', ')[-1] ELSE NAME END AS state_name
  FROM c
)
SELECT GEOID, AGECAT, time, area, state_name,
  EXISTS (SELECT 1 FROM f WHERE f.state = p.state AND f.NAME = p.state_name) AS consistent
FROM p
"""
