"""Audits of the landed data: unusable downloads, suspicious cells, revisions and the work
list of requests still to fetch."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tidypanel.functions.expressions import is_decimal_text
from tidypanel.operators.rows import is_total
from tidypanel.operators.sequence import previous_in_time
from tidypanel.plans.reports import SMALL_SHARE
from tidypanel.sources.api import RESPONSE_REASONS_SQL, with_decoded
from tidypanel.sources.reports import (
    BODY_RECORDS,
    KEY_COLUMN,
    body_records,
    gives_rows,
    is_empty_file,
    parse_report_files,
    with_records,
)

EXPANSION_REPORT = "reports/medicaid_expansion_enrollment.csv"
# Shares that add up to a coverage record's total.
SHARES = ("Employer", "Non_Group", "Medicaid", "Medicare", "Military", "Uninsured")


def split_total_rows(files: DataFrame) -> DataFrame:
    """Per download, the number of total and of detail body records."""
    side = F.when(is_total("location"), F.lit("total")).otherwise(F.lit("detail"))
    return body_records(files).groupBy("file_id", side.alias("side")).agg(
        F.count(F.lit(1)).alias("records")
    )


def invalid_numeric_cells(files: DataFrame, small_share: str = "<.01") -> DataFrame:
    """Body cells that a strict numeric cast would reject (text columns excluded: Footnotes,
    Location and the expansion report's flag column, the second one)."""
    recs = body_records(files)
    flag_column = F.when(F.col("path") == EXPANSION_REPORT, F.lit(1)).otherwise(F.lit(-1))
    cells = F.filter(
        F.transform(
            "header",
            lambda h, i: F.struct(
                h.alias("column"), F.get(F.col("cells"), i).alias("value"), i.alias("i")
            ),
        ),
        lambda s: ~s["column"].eqNullSafe(F.lit(KEY_COLUMN))
        & ~s["column"].eqNullSafe(F.lit("Footnotes"))
        & (s["i"] != flag_column)
        & s["value"].isNotNull()
        & (s["value"] != F.lit(small_share))
        & ~is_decimal_text(s["value"]),
    )
    return recs.select("file_id", "pos", F.inline(cells)).drop("i")


def _location(record):
    return F.get(record, F.array_position(F.col("header"), F.lit(KEY_COLUMN)).cast("int") - 1)


def is_total_cell(record):
    return _location(record) == F.lit("United States")


def quarantine_report_files(files: DataFrame, state_names: DataFrame) -> DataFrame:
    """Downloads failing a check, with the first reason: ``empty``, ``no_location``,
    ``few_records`` (under 52 body records), ``missing_total`` or ``unknown_location`` (a body
    location that is neither the total label nor an exact state name)."""
    recs = with_records(files).select(
        "file_id",
        "path",
        is_empty_file("content").alias("empty"),
        "parseable",
        F.size(F.slice("records", 2, BODY_RECORDS)).alias("n_body"),
        F.when(F.col("parseable"), F.slice("records", 2, BODY_RECORDS)).alias("body"),
        "header",
    )
    locations = recs.select("file_id", F.explode(F.transform("body", _location)).alias("location"))
    names = state_names.select(F.col("NAME").alias("location")).distinct()
    unknown = (
        locations.where(~is_total("location"))
        .join(names, "location", "left_anti")
        .select("file_id")
        .distinct()
        .withColumn("unknown", F.lit(True))
    )
    has_total = F.exists("body", lambda r: is_total_cell(r))
    checked = recs.withColumn("has_total", F.coalesce(has_total, F.lit(False))).join(
        unknown, "file_id", "left"
    )
    reason = (
        F.when(F.col("empty"), F.lit("empty"))
        .when(~F.col("parseable"), F.lit("no_location"))
        .when(F.col("n_body") < BODY_RECORDS, F.lit("few_records"))
        .when(~F.col("has_total"), F.lit("missing_total"))
        .when(F.coalesce(F.col("unknown"), F.lit(False)), F.lit("unknown_location"))
    )
    return checked.select("file_id", "path", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


@pandas_udf(StringType())
def nfc_trim(values: pd.Series) -> pd.Series:
    """Unicode NFC form with white space trimmed at both ends (null stays null)."""
    return values.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v).strip()
    )


def location_name_audit(files: DataFrame, fips: DataFrame) -> DataFrame:
    """Report locations that miss the state names only by Unicode form or surrounding white
    space. Normalisation runs on the distinct names only (a small set), not on every cell."""
    locs = (
        body_records(files)
        .where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count_distinct("file_id").alias("files"))
    )
    names = fips.select("NAME").where(F.col("NAME").isNotNull()).distinct()
    misses = locs.join(names, locs["location"] == names["NAME"], "left_anti")
    keyed_names = names.select(F.col("NAME").alias("matched_name"), nfc_trim("NAME").alias("_k"))
    keyed_locs = misses.withColumn("_k", nfc_trim("location"))
    return keyed_locs.join(keyed_names, "_k", "inner").select("location", "matched_name", "files")


def outage_periods(outcomes: DataFrame) -> DataFrame:
    """Unbroken runs of failed responses, in the order in which responses were fetched.

    ``outcomes`` has ``response_id, fetched_at, failed``; copies count once. Responses between
    two good ones that follow each other form a group, named by the earlier one. It is found
    within hours first and then across them, by one row per hour, so that no task orders all
    responses. Columns: ``first_response_id, started_at, failed, recovered_at, hours``.
    """
    moment = F.struct("fetched_at", "response_id")
    rows = outcomes.distinct().withColumn("_hour", F.date_trunc("hour", "fetched_at"))
    good = F.max(F.when(~F.col("failed"), moment))
    hours = rows.groupBy("_hour").agg(good.alias("_good"))
    earlier_hours = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("_hour", F.max("_good").over(earlier_hours).alias("_earlier"))
    earlier = Window.partitionBy("_hour").orderBy("fetched_at", "response_id").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        rows.withColumn("_last", good.over(earlier))
        .join(hours, "_hour")
        .groupBy(F.coalesce("_last", "_earlier").alias("_after"))
        .agg(
            F.min(F.when(F.col("failed"), moment)).alias("first"),
            F.count_if("failed").alias("failed"),
            F.min(F.when(~F.col("failed"), F.col("fetched_at"))).alias("recovered_at"),
        )
    )
    seconds = (F.unix_micros("recovered_at") - F.unix_micros("first.fetched_at")) / F.lit(1e6)
    return runs.where("failed > 0").select(
        F.col("first.response_id").alias("first_response_id"),
        F.col("first.fetched_at").alias("started_at"),
        "failed",
        "recovered_at",
        (seconds / 3600).alias("hours"),
    )


def report_revisions(files: DataFrame) -> DataFrame:
    """Downloads whose set of (location, column, value) cells differs from the previous
    download of the same path; layout-only changes give no row."""
    editions = files.select("file_id", "path", "downloaded_at", gives_rows("content").alias("ok")).where(
        "ok"
    )
    pairs = (
        previous_in_time(editions, ["path"], "downloaded_at", "file_id", "previous_file_id")
        .select("path", "file_id", "previous_file_id")
        .where(F.col("previous_file_id").isNotNull())
    )
    # Packed files are far larger once parsed than their size on disk suggests. Sort-merge joins keep
    # Spark from gathering them in one place because of that size.
    cells = report_cell_sets(files).hint("merge")
    now, before = F.col("now.cells"), F.col("before.cells")
    out = (
        pairs.alias("pair")
        .join(cells.alias("now"), F.col("pair.file_id") == F.col("now.file_id"))
        .join(cells.alias("before"), F.col("pair.previous_file_id") == F.col("before.file_id"))
        .select(
            "pair.*",
            F.size(F.array_except(now, before)).cast("bigint").alias("added"),
            F.size(F.array_except(before, now)).cast("bigint").alias("removed"),
        )
    )
    return out.where((F.col("added") > 0) | (F.col("removed") > 0))


def report_cell_sets(files: DataFrame) -> DataFrame:
    """``file_id`` and ``cells``, the distinct (location, column, value) cells of each parseable
    download as texts. A download has few cells, since only its first records count."""
    recs = with_records(files)

    def texts(record):
        def cell(name, i):
            return F.struct(_location(record).alias("location"), name.alias("column"), F.get(record, i).alias("value"))

        named = F.filter(F.transform("header", cell), lambda c: ~c["column"].eqNullSafe(F.lit(KEY_COLUMN)))
        return F.transform(named, lambda c: F.to_json(c))

    body = F.when(F.col("parseable"), F.slice("records", 2, BODY_RECORDS))
    return recs.select("file_id", F.array_distinct(F.flatten(F.transform(body, texts))).alias("cells"))


def report_download_summary(files: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per path: downloads, parseable downloads, flagged downloads, first and last download."""
    flagged = quarantine.select("file_id", F.lit(1).alias("flagged"))
    base = files.select(
        "file_id", "path", "downloaded_at", gives_rows("content").alias("ok")
    ).join(flagged, "file_id", "left")
    return base.groupBy("path").agg(
        F.count(F.lit(1)).alias("downloads"),
        F.count_if("ok").alias("parsed"),
        F.count("flagged").alias("flagged"),
        F.min("downloaded_at").alias("first_download"),
        F.max("downloaded_at").alias("last_download"),
    )


def pending_requests(
    requests: DataFrame, responses: DataFrame, county: DataFrame
) -> DataFrame:
    """Catalog requests that still lack a usable saved response (the resume work list).

    A state-level request is done when one of its responses decodes; a county request when
    some county record carries its id. ``attempts`` counts distinct stored responses."""
    outcomes = with_decoded(responses.select("response_id", "request_id", "status", "body"))
    per_request = outcomes.groupBy("request_id").agg(
        F.count_distinct("response_id").alias("attempts"),
        F.max(F.col("reason").isNull()).alias("usable"),
    )
    county_done = county.select("request_id").distinct().withColumn("loaded", F.lit(True))
    req = requests.select("request_id", "request", "geo_level", "state", "time_from")
    joined = req.join(per_request, "request_id", "left").join(county_done, "request_id", "left")
    done = F.when(
        F.col("geo_level") == "state", F.coalesce(F.col("usable"), F.lit(False))
    ).otherwise(F.coalesce(F.col("loaded"), F.lit(False)))
    attempts = F.when(F.col("geo_level") == "state", F.coalesce("attempts", F.lit(0))).otherwise(
        F.lit(0)
    )
    return joined.where(~done).select(
        "request_id", "request", "geo_level", "state", "time_from", attempts.cast("bigint").alias("attempts")
    )


def response_latency_daily(
    requests: DataFrame, usable: DataFrame, county: DataFrame
) -> DataFrame:
    """Per UTC day on which requests got their first usable response: how many, and the mean and
    greatest delay since their creation in hours.

    ``usable`` (``request_id``, ``fetched_at``) answers state-level requests, ``county`` the
    others. Unanswered requests and answers to unknown requests are left out."""

    def answers(rows: DataFrame, state_level: bool) -> DataFrame:
        first = rows.groupBy("request_id").agg(F.min("fetched_at").alias("answered_at"))
        return first.withColumn("state_level", F.lit(state_level))

    wanted = requests.select(
        "request_id", "created_at", F.col("geo_level").eqNullSafe("state").alias("state_level")
    )
    delay = (F.unix_micros("answered_at") - F.unix_micros("created_at")) / F.lit(3.6e9)
    return (
        wanted.join(answers(usable, True).union(answers(county, False)), ["request_id", "state_level"])
        .groupBy(utc_day("answered_at").alias("day"))
        .agg(
            F.count("*").alias("requests"),
            F.avg(delay).alias("mean_delay_hours"),
            F.max(delay).alias("max_delay_hours"),
        )
    )


def coverage_total_check(editions: DataFrame, limit: str = "0.0035") -> DataFrame:
    """Coverage records of any edition whose shares miss their total by more than ``limit``, by
    default what seven figures rounded to three decimals can be off together.

    Sums are exact decimals. A share of ``<.01`` takes the value from 0 to 0.01 that fits best;
    records with other text or nulls among the figures can't be checked and are left out."""
    number = "decimal(30,15)"
    exact = {c: F.when(is_decimal_text(c), F.col(c).try_cast(number)) for c in (*SHARES, "Total")}
    small = [F.col(c).eqNullSafe(SMALL_SHARE) for c in SHARES]
    known = [F.when(s, F.lit(0).cast(number)).otherwise(exact[c]) for s, c in zip(small, SHARES)]
    room = sum((s.cast("int") for s in small), F.lit(0)) * F.lit("0.01").cast("decimal(3,2)")
    sums = editions.select(
        "file_id", "pos", "year", "Location", exact["Total"].alias("total"),
        sum(known[1:], known[0]).cast(number).alias("known"), room.cast(number).alias("room"),
    )
    gap = F.col("total") - F.col("known")
    fitted = F.when(gap < 0, F.lit(0).cast(number)).otherwise(F.least(gap.cast(number), "room"))
    found = sums.withColumn("share_sum", (F.col("known") + fitted).cast(number))
    difference = F.col("share_sum") - F.col("total")
    return found.where(F.abs(difference) > F.lit(limit).cast(number)).select(
        "file_id", "pos", "year", "Location",
        F.col("share_sum").cast("double").alias("share_sum"),
        F.col("total").cast("double").alias("total"),
        difference.cast("double").alias("difference"),
    )


def utc_day(ts: str):
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(ts), F.current_timezone()))


def fetch_scope(request: str = "request"):
    """``all`` for all-states requests, else ``single``."""
    return F.when(F.col(request).contains("for=state:*"), F.lit("all")).otherwise(F.lit("single"))


def fetch_status_daily(outcomes: DataFrame) -> DataFrame:
    """Distinct responses per UTC day of fetch, request scope and outcome."""
    return outcomes.groupBy(
        utc_day("fetched_at").alias("day"),
        fetch_scope().alias("scope"),
        F.col("outcome"),
    ).agg(F.count_distinct("response_id").alias("responses"))


# Reference SQL (DuckDB, over the landing tables) for the request audits.
PENDING_REQUESTS_SQL = f"""
WITH reasons AS ({RESPONSE_REASONS_SQL}),
per AS (
  SELECT request_id, count(DISTINCT response_id) AS attempts, bool_or(reason IS NULL) AS usable
  FROM reasons GROUP BY request_id
),
loaded AS (SELECT DISTINCT request_id FROM county_estimates)
SELECT q.request_id, q.request, q.geo_level, q.state, q.time_from,
  CAST(CASE WHEN q.geo_level = 'state' THEN coalesce(p.attempts, 0) ELSE 0 END AS BIGINT)
    AS attempts
FROM api_requests q
LEFT JOIN per p ON p.request_id = q.request_id
LEFT JOIN loaded l ON l.request_id = q.request_id
WHERE NOT (CASE WHEN q.geo_level = 'state' THEN coalesce(p.usable, FALSE)
                ELSE l.request_id IS NOT NULL END)
"""

FETCH_STATUS_DAILY_SQL = f"""
SELECT CAST(fetched_at AS DATE) AS day,
  CASE WHEN contains(request, 'for=state:*') THEN 'all' ELSE 'single' END AS scope,
  coalesce(reason, 'ok') AS outcome, count(DISTINCT response_id) AS responses
FROM ({RESPONSE_REASONS_SQL}) GROUP BY ALL
"""
