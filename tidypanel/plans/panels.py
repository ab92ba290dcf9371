"""Tables that join several sources: the state and year panel, and county counts against states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidypanel.functions.expressions import strict_number
from tidypanel.plans.audits import nfc_trim
from tidypanel.plans.county import LATEST_COUNTY_ESTIMATES_SQL
from tidypanel.plans.state import LATEST_STATE_ESTIMATES_SQL

UNINSURED_AGE = "uninsured_by_age_2008_2019"


def state_year_panel(
    trend: DataFrame, expansion: DataFrame, eligibility: DataFrame, coverage: DataFrame, ages: DataFrame
) -> DataFrame:
    """One row per row of ``trend`` (``overall_trend``) with what the reports say about the state.

    The expansion decision holds for all years; eligibility limit, coverage shares and uninsured
    shares by age belong to a year. Reports are matched on the state's name, whatever its Unicode
    form and the white space around it. Without a match a column is null; of several matches it
    takes the greatest value. ``ages`` is the panel of all age reports.
    """

    def by_name(report: DataFrame, year: str | None, **columns: Column) -> DataFrame:
        # One edition of a report has a row per state and year at most: small enough for every task.
        keys = [nfc_trim("Location").alias("_name")] + ([F.col(year).alias("time")] if year else [])
        rows = report.select(*keys, *(column.alias(name) for name, column in columns.items()))
        greatest = [F.max(name).alias(name) for name in columns]
        return F.broadcast(rows.groupBy("_name", *(["time"] if year else [])).agg(*greatest))

    def share(name: str) -> Column:
        return strict_number(name, "double", what=name)

    by_year = ["_name", "time"]
    uninsured = ages.where(F.col("report") == UNINSURED_AGE)
    return (
        trend.select("state", "time", "NAME", "percent_uninsured", nfc_trim("NAME").alias("_name"))
        .join(by_name(expansion, None, expanded_medicaid=F.col("expanded_medicaid")), "_name", "left")
        .join(by_name(eligibility, "Year", elig_limit=F.col("elig_limit")), by_year, "left")
        .join(by_name(coverage, "year", employer_share=share("Employer"), medicaid_share=share("Medicaid")), by_year, "left")
        .join(by_name(uninsured, "Year", adults_uninsured=F.col("Adults_19_64"), children_uninsured=F.col("Children_0_18")), by_year, "left")
        .select(
            "state", "time", "NAME", "percent_uninsured", "expanded_medicaid", "elig_limit",
            "employer_share", "medicaid_share", "adults_uninsured", "children_uninsured",
        )
    )


def county_count_reconciliation(county_latest: DataFrame, state_latest: DataFrame) -> DataFrame:
    """County counts of uninsured people added up next to the state's own count.

    One row per state, year and age group that either side has: ``counties`` (rows), ``counted``
    (those with a count), ``county_sum``, ``state_count`` and ``difference``, the people that the
    counties leave out. Counties are added up before they are joined.
    """
    key = ["state", "time", "AGECAT"]
    sums = county_latest.groupBy(*key).agg(
        F.count(F.lit(1)).alias("counties"),
        F.count("NUI_PT").alias("counted"),
        F.sum("NUI_PT").alias("county_sum"),
    )
    states = state_latest.where(F.col("kind") == "age").select(
        "state", "time", F.col("category").alias("AGECAT"), F.col("NUI_PT").alias("state_count")
    )
    return sums.join(states, key, "full").select(
        *key,
        F.coalesce("counties", F.lit(0)).cast("long").alias("counties"),
        F.coalesce("counted", F.lit(0)).cast("long").alias("counted"),
        "county_sum",
        "state_count",
        (F.col("state_count") - F.col("county_sum")).alias("difference"),
    )


COUNTY_COUNT_RECONCILIATION_SQL = f"""
WITH c AS (
  SELECT state, time, AGECAT, count(*) AS counties, count(NUI_PT) AS counted,
    CAST(sum(NUI_PT) AS BIGINT) AS county_sum
  FROM ({LATEST_COUNTY_ESTIMATES_SQL}) GROUP BY state, time, AGECAT
), s AS (
  SELECT state, time, category AS AGECAT, NUI_PT AS state_count
  FROM ({LATEST_STATE_ESTIMATES_SQL}) WHERE kind = 'age'
)
SELECT state, time, AGECAT, coalesce(counties, 0) AS counties, coalesce(counted, 0) AS counted,
  county_sum, state_count, state_count - county_sum AS difference
FROM c FULL JOIN s USING (state, time, AGECAT)
"""
