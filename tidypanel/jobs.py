"""Jobs: one function per published table or audit, taking ``(spark, source_dir)``.

``source_dir`` holds the landing tables (``api_requests``, ``api_responses``,
``county_estimates``, ``report_files``) as Parquet. Jobs that persist a table write it under
the session's shared folder (``spark.checkpoint.dir``), in a folder derived from
``source_dir``, and return what is stored.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Container, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidypanel.plans import audits, county, filling, forecasts, history, panels, peers, publish, reports, state, trends
from tidypanel.sources import api, storage
from tidypanel.sources import reports as report_files
from tidypanel.sources.csv_sink import read_csv_text
from tidypanel.sources.tables import read_table


# ---------------------------------------------------------------- inputs


def _files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "report_files")


def _responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "api_responses")


def _county(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "county_estimates")


def _state(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_state_estimates(spark, source_dir)


def _trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return state.overall_trend(_state(spark, source_dir))


def _fips(spark: SparkSession, source_dir: str) -> DataFrame:
    return state.fips_lookup(_trend(spark, source_dir))


def _county_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_county_estimates(spark, source_dir)


# ---------------------------------------------------------------- API responses


def scan_json_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every decodable status-200 body as an array of text arrays, header included."""
    return api.scan_json_rows(_responses(spark, source_dir))


def _response_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records and rejections of all landed responses, after adding those of new ones.

    Every response leaves a row in the persisted log, so each is decoded once, and a record and
    its response's outcome are committed together."""
    root = storage.table_root(spark, "response_log", source_dir)
    schema = ", ".join(
        ["response_id bigint", "request_id bigint", "fetched_at timestamp", "status int"]
        + ["reason string", "pos int"]
        + [f"{f} string" for f in api.RECORD_FIELDS]
    )
    done = storage.read_batches(spark, root, schema).select(F.col("response_id").alias("known_id"))
    landed = _responses(spark, source_dir)
    fresh = landed.join(done, landed["response_id"].eqNullSafe(done["known_id"]), "left_anti")
    if not fresh.isEmpty():
        storage.append_batch(spark, root, api.response_records(fresh).distinct(), token=f"run-{_uid()}")
    return storage.read_batches(spark, root, schema)


def decode_api_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """All records of valid responses, from the persisted log; only new responses are decoded."""
    return _response_log(spark, source_dir).where("pos is not null").drop("status", "reason")


def quarantine_api_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Responses that cannot be decoded, with the first reason, from the persisted log."""
    rejected = _response_log(spark, source_dir).where("reason is not null")
    return rejected.select("response_id", "request_id", "status", "reason").distinct()


def latest_state_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge newly landed responses into the persisted latest-estimate table.

    Only responses whose ``response_id`` has not been merged are decoded, in whatever order
    ids land; the merge keeps, per (kind, state, time, category), the record with the greatest
    fetch time, so a rerun after a stop ends with the same table. The table keeps text; only
    the chosen records are cast."""
    root = storage.table_root(spark, "latest_state_estimates", source_dir)
    merged = storage.read_batches(spark, f"{root}-merged", "response_id bigint")
    responses = _responses(spark, source_dir).join(merged, "response_id", "left_anti")
    if not responses.isEmpty():
        run = f"run-{_uid()}"
        candidates = state.state_estimate_candidates(api.decode_records(responses, deduplicate=False))
        storage.merge_keyed(
            spark,
            root,
            candidates.select(*state.STATE_ESTIMATE_COLUMNS, "pos"),
            list(state.STATE_KEY),
            list(state.STATE_ORDER),
            token=run,
        )
        # Noted after the merge: a run that stops in between merges the same rows again.
        storage.append_batch(spark, f"{root}-merged", responses.select("response_id").distinct(), run)
    table = storage.read_committed(spark, root)
    if table is None:
        return state.latest_state_estimates(api.decode_records(responses))
    return state.type_state_estimates(table)


def race_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uninsured count and rate per state in 2018 for the white and black groups."""
    return state.race_snapshot(_state(spark, source_dir))


def overall_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-races count and rate per state and year with the highlighted states flagged."""
    return _trend(spark, source_dir)


def fips_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct state names and two-digit codes."""
    return _fips(spark, source_dir)


def age_category_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uninsured count and percent per state, year and age category."""
    return state.age_category_panel(_state(spark, source_dir))


def state_race_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Black minus white uninsured rate per state and year."""
    return state.state_race_gap(_state(spark, source_dir))


def rate_change_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each state's all-races rate from 2008 to 2018."""
    return state.rate_change_by_state(_trend(spark, source_dir))


def rate_change_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """States with the largest and the smallest decrease from 2008 to 2018."""
    return state.rate_change_extremes(state.rate_change_by_state(_trend(spark, source_dir)))


def trend_by_expansion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly all-races rate with the expansion decision."""
    expansion = reports.expansion_lookup(_files(spark, source_dir))
    return state.trend_by_expansion(_trend(spark, source_dir), expansion)


def uninsured_source_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports' uninsured share against the API's all-races rate."""
    coverage = reports.coverage_all_years(_files(spark, source_dir))
    return state.uninsured_source_comparison(coverage, _trend(spark, source_dir))


def select_panel(
    spark: SparkSession,
    source_dir: str,
    level: str = "county",
    category: str = "AGECAT",
    start: int = 2010,
    end: int | None = 2015,
) -> DataFrame:
    """Uninsured percent of the stored county or state panel for a category kind (``AGECAT``
    or, for states, ``RACECAT``) and a year range; an open end keeps all later years. The
    year bounds are applied before anything else; of the county panel only these years are read."""
    if level == "county":
        if category != "AGECAT":
            raise ValueError("county estimates are only kept by age category")
        years = range(start, 10_000 if end is None else end + 1)
        rows = latest_county_estimates(spark, source_dir, years).select(
            F.col("GEOID").alias("geo"), "time", F.col("AGECAT").alias("category"), "PCTUI_PT"
        )
    elif level == "state":
        kind = {"AGECAT": "age", "RACECAT": "race"}[category]
        rows = (
            _state(spark, source_dir)
            .where(F.col("kind") == kind)
            .select(F.col("state").alias("geo"), "time", "category", "PCTUI_PT")
        )
    else:
        raise ValueError(f"unknown geography level {level!r}")
    rows = rows.where(F.col("time") >= start)
    if end is not None:
        rows = rows.where(F.col("time") <= end)
    return rows.select(F.lit(level).alias("geo_level"), "geo", "time", "category", "PCTUI_PT")


def pending_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog requests still lacking a usable saved response."""
    return audits.pending_requests(
        read_table(spark, source_dir, "api_requests"),
        _responses(spark, source_dir),
        _county(spark, source_dir),
    )


def response_latency_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the delay between the creation of requests and their first usable response."""
    return audits.response_latency_daily(
        read_table(spark, source_dir, "api_requests"),
        _response_log(spark, source_dir).where("reason is null"),
        _county(spark, source_dir),
    )


# ---------------------------------------------------------------- reports


def coverage_total_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage records whose shares do not add up to their total, in every edition."""
    return audits.coverage_total_check(reports.coverage_all_editions(_files(spark, source_dir)))


def scan_report_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every CSV record of every download after its preamble, notes included."""
    return report_files.scan_report_csv(_files(spark, source_dir))


def promote_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record of every download bound to its own header's names."""
    return report_files.promote_header(_files(spark, source_dir))


def parse_report_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse newly landed downloads into the persisted long-cell table and return all cells.

    Downloads already parsed are skipped (anti-join on ``file_id``)."""
    root = storage.table_root(spark, "report_cells", source_dir)
    schema = (
        "file_id bigint, path string, downloaded_at timestamp, pos int, location string, "
        "column string, value string"
    )
    done = storage.read_batches(spark, root, schema).select("file_id").distinct()
    fresh = _files(spark, source_dir).join(done, "file_id", "left_anti")
    if not fresh.isEmpty():
        cells = report_files.parse_report_files(fresh)
        # A download without cells leaves a row without a position, so that it is not read again.
        bare = fresh.where(~report_files.gives_rows("content")).select("file_id", "path", "downloaded_at")
        batch = cells.unionByName(bare, allowMissingColumns=True)
        storage.append_batch(spark, root, batch, token=f"run-{_uid()}")
    return storage.read_batches(spark, root, schema).where("pos is not null")


def latest_report_editions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current edition of every report path."""
    return report_files.latest_report_editions(_files(spark, source_dir))


def quarantine_report_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unusable or suspicious downloads with the first reason."""
    return audits.quarantine_report_files(_files(spark, source_dir), _state(spark, source_dir))


def split_total_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total and detail body records per download."""
    return audits.split_total_rows(_files(spark, source_dir))


def invalid_numeric_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report cells a strict numeric cast would reject."""
    return audits.invalid_numeric_cells(_files(spark, source_dir))


def location_name_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report locations that miss the state names only by Unicode form or spaces."""
    return audits.location_name_audit(_files(spark, source_dir), _fips(spark, source_dir))


def report_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Downloads whose cells differ from the previous download of the same path."""
    return audits.report_revisions(_files(spark, source_dir))


def report_download_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Downloads, parsed and flagged downloads, first and last download per path."""
    files = _files(spark, source_dir)
    flagged = audits.quarantine_report_files(files, _state(spark, source_dir))
    return audits.report_download_summary(files, flagged)


def scan_period_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current yearly coverage reports as one text table aligned by column name."""
    return reports.scan_period_files(_files(spark, source_dir))


def coverage_all_editions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every download of every yearly coverage report aligned by column name."""
    return reports.coverage_all_editions(_files(spark, source_dir))


def coverage_mix_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """National share per year and coverage source with the stacking order."""
    return reports.coverage_mix_total(_files(spark, source_dir))


def coverage_all_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage mix per state and year with the expansion flag."""
    return reports.coverage_all_years(_files(spark, source_dir))


def state_year_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uninsured rate, expansion decision, eligibility limit and coverage per state and year."""
    files = _files(spark, source_dir)
    return panels.state_year_panel(
        _trend(spark, source_dir),
        reports.expansion_lookup(files),
        reports.eligibility_history(files),
        reports.scan_period_files(files),
        reports.age_panel_by_location(files),
    )


def coverage_cell_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage mix per state and year with a small military share counted as zero."""
    return reports.coverage_all_years(_files(spark, source_dir), scope="cell")


def coverage_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage mix per state in 2008 and 2018 with expansion flag and state code."""
    return reports.coverage_comparison(_files(spark, source_dir), _fips(spark, source_dir))


def coverage_mix_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage share by source per state and year, in long form."""
    return reports.coverage_mix_by_state(reports.coverage_all_years(_files(spark, source_dir)))


def coverage_change_2008_2018(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of Medicaid, employer and uninsured shares from 2008 to 2018 per state."""
    comparison = reports.coverage_comparison(_files(spark, source_dir), _fips(spark, source_dir))
    return reports.coverage_change(comparison)


def expansion_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expansion decision and enrollment counts per state."""
    return reports.expansion_lookup(_files(spark, source_dir))


def expansion_national(spark: SparkSession, source_dir: str) -> DataFrame:
    """The national row of the expansion report."""
    return reports.expansion_national(_files(spark, source_dir))


def rate_by_income_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uninsured rate per state and income band with expansion flag and state code."""
    return reports.rate_by_income_band(_files(spark, source_dir), _fips(spark, source_dir))


def income_band_national(spark: SparkSession, source_dir: str) -> DataFrame:
    """National uninsured rate per income band."""
    return reports.income_band_national(_files(spark, source_dir))


def enrollment_share_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """National Medicaid share per year and age group."""
    return reports.enrollment_share_by_age(_files(spark, source_dir))


def enrollment_count_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """National Medicaid enrollment per year for adults and children."""
    return reports.enrollment_count_by_age(_files(spark, source_dir))


def uninsured_share_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """National uninsured share per year and age group."""
    return reports.uninsured_share_by_age(_files(spark, source_dir))


def age_panel_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per age report, state and year, the three age groups side by side."""
    return reports.age_panel_by_location(_files(spark, source_dir))


def age_reports_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every download of the age reports reshaped to rows."""
    return reports.age_reports_long(_files(spark, source_dir))


def eligibility_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parents' Medicaid income limit per state and year from 2008."""
    return reports.eligibility_history(_files(spark, source_dir))


def eligibility_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's most recent eligibility limit."""
    return reports.eligibility_latest(reports.eligibility_history(_files(spark, source_dir)))


def eligibility_change_by_expansion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each state's limit from 2008 to its latest year, with its decision."""
    files = _files(spark, source_dir)
    history = reports.eligibility_history(files)
    return reports.eligibility_change_by_expansion(
        history, reports.eligibility_latest(history), reports.expansion_lookup(files)
    )


# ---------------------------------------------------------------- county records


def distinct_county_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """County records with rows landed twice removed."""
    return county.distinct_county_records(_county(spark, source_dir))


def latest_county_estimates(
    spark: SparkSession, source_dir: str, years: Container[int] | None = None
) -> DataFrame:
    """Upsert newly landed county records into the persisted latest-estimate table.

    Increments are taken by landing time: rows at or after the last merged one, since more may
    land at that very time, and rows without one. If there are as many of them as at the last
    merge, nothing is new. The merge keeps the latest fetch per (GEOID, AGECAT, time), so a late
    page never replaces a later fetch and a row merged twice changes nothing. The table keeps
    text, partitioned by state and year; only the chosen records are cast. With ``years``, only the
    partitions of these years are read."""

    def wanted(values: list[str | None]) -> bool:
        year = values[1] or ""
        return years is None or not year.isdigit() or int(year) in years

    table = _merged_county(spark, source_dir, "latest_county_estimates", county.county_candidates, county.COUNTY_KEY, wanted)
    if table is None:
        return county.latest_county_estimates(_county(spark, source_dir))
    return county.type_county_records(table)


def _merged_county(
    spark: SparkSession,
    source_dir: str,
    name: str,
    select: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    wanted: Callable[[list[str | None]], bool] | None = None,
    partition_by: Sequence[str] = ("state", "time"),
) -> DataFrame | None:
    """Merge newly landed county records, as ``select`` gives them, into the persisted table
    ``name``, which keeps the latest fetch of each ``key``, and read its ``wanted`` partitions.
    None before anything has landed."""
    root = storage.table_root(spark, name, source_dir)
    commit = storage.last_commit(spark, root)
    records = _county(spark, source_dir)

    def since(micros: int | None) -> DataFrame:
        mark = F.timestamp_micros(F.lit(micros).cast("bigint"))
        return records.where(F.col("loaded_at").isNull() | (F.col("loaded_at") >= mark))

    fresh = records if commit is None else since(json.loads(commit["token"])[0])
    top, rows = fresh.agg(F.unix_micros(F.max("loaded_at")), F.count("*")).first()
    if rows and (commit is None or json.loads(commit["token"]) != [top, rows]):
        storage.merge_keyed(
            spark,
            root,
            select(fresh),
            list(key),
            ["fetched_at", "fetch_id", "pos"],
            token=json.dumps([top, since(top).count()]),
            partition_by=partition_by,
            deal_by=["GEOID"],
        )
    return storage.read_committed(spark, root, wanted)


def estimates_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known of every county estimate at any time, as a persisted table of periods.

    Newly landed records are merged into a table with one record per estimate and landing time;
    only the states they touch are rewritten. The periods are written anew when that
    table has changed, and committed with its state, so a rerun after a stop ends with the same
    history. The periods that hold at a given time are ``known_from <= t`` and ``known_until``
    null or later."""
    landings = _merged_county(
        spark, source_dir, "county_landings", history.landing_records, history.LANDING_KEY, partition_by=["state"]
    )
    if landings is None:
        return history.known_periods(history.landing_records(_county(spark, source_dir)))
    state_of = storage.last_commit(spark, storage.table_root(spark, "county_landings", source_dir))
    root = storage.table_root(spark, "county_history", source_dir)
    storage.append_batch(spark, root, history.known_periods(landings), token=state_of["data"])
    return storage.read_committed(spark, root)


def county_rates_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """County rates without holes: published ones, and estimates learned from them."""
    return filling.county_rates_filled(_county_latest(spark, source_dir))


def county_rate_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """County rates of the three years after the last published one, each with a range."""
    return forecasts.county_rate_forecast(_county_latest(spark, source_dir))


def county_peer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of counties whose rates developed alike. The groups' curves are written to the
    persisted table ``county_peer_curves``, which ``county_peer_curves`` reads."""
    groups, curves = peers.county_peer_groups(_county_latest(spark, source_dir))
    storage.append_batch(spark, storage.table_root(spark, "county_peer_curves", source_dir), curves, token=_uid())
    return groups


def county_peer_curves(spark: SparkSession, source_dir: str) -> DataFrame | None:
    """The curves that the last run of ``county_peer_groups`` wrote, or None before the first."""
    return storage.read_committed(spark, storage.table_root(spark, "county_peer_curves", source_dir))


def county_trend_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years in which a county's rates changed course, with the slopes before and after."""
    return trends.county_trend_breaks(_county_latest(spark, source_dir))


def county_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uninsured people and rates per county and year in age bands that don't overlap."""
    return trends.county_age_bands(_county_latest(spark, source_dir))


def expansion_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effect of the Medicaid expansion on county uninsured rates per age group."""
    return trends.expansion_effect(_county_latest(spark, source_dir), state_year_panel(spark, source_dir))


def county_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """County counts of uninsured people added up against the state's own count."""
    return panels.county_count_reconciliation(_county_latest(spark, source_dir), _state(spark, source_dir))


def county_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """County rates of 2018 with suppressed records as blank rows."""
    return county.county_snapshot(_county(spark, source_dir))


def county_rates_all_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """County rates of every year with suppressed records as blank rows."""
    return county.county_rates(_county(spark, source_dir), "row")


def county_rates_cell_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """County rates of every year where suppression blanks only the rate."""
    return county.county_rates(_county(spark, source_dir), "cell")


def county_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revisions of county rates between successive fetches."""
    return county.county_revisions(_county(spark, source_dir))


def late_county_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """County pages that landed more than a day after their fetch."""
    return county.late_county_pages(_county(spark, source_dir))


def county_vs_state_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """County rate against its state's rate for the same year and age category."""
    return county.county_vs_state_rate(_county_latest(spark, source_dir), _state(spark, source_dir))


def county_name_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """County names split into area and state name, checked against the code."""
    return county.county_name_parts(_county_latest(spark, source_dir), _fips(spark, source_dir))


def county_top_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest county rates per state, year and age group."""
    return county.county_top_rates(_county_latest(spark, source_dir))


def rate_change_by_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each county's rate from 2008 to 2018 per age group."""
    return county.rate_change_by_county(latest_county_estimates(spark, source_dir, (2008, 2018)))


def county_suppression_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Withheld and missing county estimates per state and year."""
    return county.county_suppression_summary(_county_latest(spark, source_dir))


def county_count_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct counties per state."""
    return county.county_count_approx(_county(spark, source_dir))


def county_rate_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate deciles of county rates per state, year and age group."""
    return county.county_rate_quantiles(_county_latest(spark, source_dir))


def county_rate_map_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map colour bin (1-10) of every rated county within its state, year and age group."""
    latest = _county_latest(spark, source_dir)
    return county.county_rate_map_bins(latest, county.county_rate_quantiles(latest))


# ---------------------------------------------------------------- outputs


def _chart_tables(
    estimates: DataFrame, files: DataFrame, county_rows: DataFrame
) -> list[tuple[str, Callable[[], DataFrame]]]:
    """The ten chart tables by output name, from state estimates, downloads and county records."""
    trend = state.overall_trend(estimates)
    fips = state.fips_lookup(trend)
    return [
        ("df_county_viz_2018", lambda: state.race_snapshot(estimates)),
        ("df_all_2008_2018", lambda: trend),
        ("coverage_type_2018", lambda: reports.coverage_comparison(files, fips)),
        ("coverage_type_natl", lambda: reports.coverage_mix_total(files)),
        ("uninsured_fpl", lambda: reports.rate_by_income_band(files, fips)),
        ("medicaid_age_perc_natl", lambda: reports.enrollment_share_by_age(files)),
        ("medicaid_age_num_natl", lambda: reports.enrollment_count_by_age(files)),
        ("uninsured_age_natl", lambda: reports.uninsured_share_by_age(files)),
        ("elig_limits_long", lambda: reports.eligibility_history(files)),
        ("df_county", lambda: county.county_snapshot(county_rows)),
    ]


def publish_chart_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the ten chart tables and publish them as CSV folders, all or nothing.

    The decoded state estimates feed four of the tables (directly or through the state-code
    lookup), so they are computed once and kept in executor memory for the run."""
    root = storage.table_root(spark, "chart_tables", source_dir)
    estimates = _state(spark, source_dir).persist()
    tables = _chart_tables(estimates, _files(spark, source_dir), _county(spark, source_dir))
    try:
        return publish.publish_tables(spark, root, tables)
    finally:
        estimates.unpersist()


def chart_table_changes(spark: SparkSession, source_dir: str, since: str = "2020-09-01T00:00:00Z") -> DataFrame:
    """Rows of the ten chart tables that inputs landed at or after ``since`` added or removed.

    Each table is computed from all inputs and from the earlier ones alone. The rows that differ
    are written to a fresh Parquet folder per table, with how often each state has them
    (``_before``, ``_now``); the published tables are not touched. Returns, per table, its row
    counts and the numbers of added and removed rows; a changed value counts as both."""
    mark = F.lit(since).cast("timestamp")
    files, county_rows = _files(spark, source_dir), _county(spark, source_dir)
    decoded = decode_api_responses(spark, source_dir).where(F.col("fetched_at") < mark)
    estimates = _state(spark, source_dir).persist()
    earlier = state.latest_state_estimates(decoded).persist()
    now = _chart_tables(estimates, files, county_rows)
    before = _chart_tables(
        earlier, files.where(F.col("downloaded_at") < mark), county_rows.where(F.col("loaded_at") < mark)
    )
    folder = f"{storage.table_root(spark, 'chart_table_changes', source_dir)}/{_uid()}"
    try:
        return publish.write_changes(spark, folder, [(name, old(), new()) for (name, new), (_, old) in zip(now, before)])
    finally:
        estimates.unpersist()
        earlier.unpersist()


def write_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the income-band table as CSV in place of the last one, and read it back with
    every column as text. Earlier results are kept on storage, but no longer published."""
    df = rate_by_income_band(spark, source_dir)
    root = storage.table_root(spark, "income_band_csv", source_dir)
    publish.publish_tables(spark, root, [("income_bands", lambda: df)])
    return read_csv_text(spark, f"{publish.published_run(spark, root)}/income_bands", df.columns)


def _uid() -> str:
    import uuid

    return uuid.uuid4().hex
