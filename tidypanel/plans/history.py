"""What was known of county estimates at any time, and what changed between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidypanel.functions.expressions import strict_number
from tidypanel.plans.county import COUNTY_KEY, SUPPRESSED

VALUES = ("NUI_PT", "PCTUI_PT", "suppressed")
LANDING_KEY = (*COUNTY_KEY, "loaded_at")


def landing_records(county: DataFrame) -> DataFrame:
    """County records with a full key, as text, reduced to what a history needs."""
    return county.where(
        F.col("GEOID").isNotNull() & F.col("AGECAT").isNotNull() & F.col("time").isNotNull()
    ).select(*LANDING_KEY, "state", "NUI_PT", "PCTUI_PT", "fetched_at", "fetch_id", "pos")


def known_periods(landings: DataFrame) -> DataFrame:
    """Periods in which the known value of a county estimate stayed the same.

    ``landings`` holds county records as text with ``loaded_at``; a landing time may have several
    records of an estimate, and stored copies do no harm. At any time, the record with the latest
    fetch among those landed by then is the known one, so a late page with an older fetch changes
    nothing. One row per period: the key, ``NUI_PT``, ``PCTUI_PT``, ``suppressed``, ``known_from``
    and ``known_until`` (null while it lasts).
    """
    key = Window.partitionBy(*COUNTY_KEY)
    # Ordered by landing time alone, the frame takes in all records of the same time.
    record = F.struct("fetched_at", "fetch_id", "pos", "NUI_PT", "PCTUI_PT")
    typed = landings.withColumn("time", strict_number("time", "int", tokens=(), what="time"))
    known = typed.select(
        *COUNTY_KEY, "loaded_at", F.max(record).over(key.orderBy("loaded_at")).alias("known")
    ).select(
        *COUNTY_KEY,
        strict_number("known.NUI_PT", "bigint", what="NUI_PT").alias("NUI_PT"),
        strict_number("known.PCTUI_PT", "double", what="PCTUI_PT").alias("PCTUI_PT"),
        F.col("known.PCTUI_PT").eqNullSafe(F.lit(SUPPRESSED)).alias("suppressed"),
        F.col("loaded_at").alias("known_from"),
    )
    in_time = key.orderBy("known_from")
    value = F.struct(*VALUES)
    changed = known.withColumn("_before", F.lag(value).over(in_time)).where(~F.col("_before").eqNullSafe(value))
    return changed.drop("_before").withColumn("known_until", F.lead("known_from").over(in_time))


def row_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """All different rows of two states of a table, with how often each state has them:
    ``_before`` and ``_now``. Nulls are equal. Copies are counted, not carried along, so a row
    that makes up much of a table is no burden."""
    both = before.withColumn("_is_now", F.lit(False)).unionByName(now.withColumn("_is_now", F.lit(True)))
    return both.groupBy(*now.columns).agg(
        F.count_if(~F.col("_is_now")).alias("_before"), F.count_if("_is_now").alias("_now")
    )
