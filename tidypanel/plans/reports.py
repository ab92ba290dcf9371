"""Chart tables from the framed CSV reports: coverage mix, expansion lookup, income bands,
age groups and eligibility limits.

Every table starts from the current edition of its report (see
``sources.reports.latest_body_records``) with cells bound by the file's own header names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidypanel.functions.expressions import (
    map_codes,
    period_year,
    rescale,
    strict_number,
    sum_columns,
)
from tidypanel.operators.clean import fill_missing, zero_sentinel_rows
from tidypanel.operators.reshape import melt_columns, stack_compound_records, stack_period_records
from tidypanel.operators.rows import is_total
from tidypanel.sources.reports import (
    KEY_COLUMN,
    bind_columns,
    body_records,
    latest_body_records,
    report_name,
    report_period,
)

COVERAGE_YEARS = tuple(range(2008, 2020))
COVERAGE_COLUMNS = (
    "Employer",
    "Non-Group",
    "Medicaid",
    "Medicare",
    "Military",
    "Uninsured",
    "Total",
    "Footnotes",
)
COVERAGE_SOURCES = ("Employer", "Medicaid", "Uninsured", "Other")
# Parts folded into the "Other" coverage source.
OTHER_PARTS = ("Non-Group", "Medicare", "Military")
# Stacking order of coverage sources in the charts.
COLOR_ORDER = {"Medicaid": 1, "Employer": 2, "Other": 3}
SMALL_SHARE = "<.01"

EXPANSION_REPORT = "reports/medicaid_expansion_enrollment.csv"
EXPANSION_COLUMNS = (
    "Location",
    "expanded_medicaid",
    "total_medicaid_enrollment",
    "expansion_enrollment",
    "enrollment_newly_eligible",
    "enrollment_not_newly_eligible",
)
INCOME_REPORT = "reports/uninsured_by_fpl_2018.csv"
INCOME_BANDS = ("Under 100%", "100-199%", "200-399%", "400%+")
MEDICAID_PERCENT_REPORT = "reports/medicaid_age_percent.csv"
MEDICAID_NUMBER_REPORT = "reports/medicaid_age_number.csv"
UNINSURED_AGE_REPORT = "reports/uninsured_by_age_2008_2019.csv"
AGE_REPORTS = (MEDICAID_PERCENT_REPORT, MEDICAID_NUMBER_REPORT, UNINSURED_AGE_REPORT)
AGE_GROUPS = ("Adults 19-64", "Children 0-18", "Total")
AGE_GROUP_COLUMNS = ("Adults_19_64", "Children_0_18", "Total")
ELIGIBILITY_REPORT = "reports/medicaid_parents_income_eligibility.csv"
# The December 2009 limits took effect for 2010.
PERIOD_ALIASES = {"December 2009": "January 2010"}


def coverage_paths(years: Sequence[int] = COVERAGE_YEARS) -> list[str]:
    return [f"reports/coverage_by_state_{y}.csv" for y in years]


def _coverage_cells(records: DataFrame) -> DataFrame:
    aliases = [c.replace("-", "_") for c in COVERAGE_COLUMNS]
    return records.select(
        "file_id",
        "downloaded_at",
        report_period("path").alias("year"),
        "pos",
        F.col("location").alias("Location"),
        *bind_columns(records, COVERAGE_COLUMNS, aliases),
    )


def scan_period_files(files: DataFrame, years: Sequence[int] = COVERAGE_YEARS) -> DataFrame:
    """Current edition of each yearly coverage report as one text table, aligned by column
    name and tagged with the year in the file name."""
    cells = _coverage_cells(latest_body_records(files, coverage_paths(years)))
    return cells.drop("file_id", "downloaded_at")


def coverage_all_editions(files: DataFrame, years: Sequence[int] = COVERAGE_YEARS) -> DataFrame:
    """Every parseable download of every yearly coverage report, aligned by column name."""
    paths = coverage_paths(years)
    return _coverage_cells(body_records(files.where(F.col("path").isin(paths))))


def coverage_shares(period_files: DataFrame, scope: str = "row") -> DataFrame:
    """Typed coverage shares per location and year with ``Other`` = Non-Group + Medicare +
    Military (null if any part is null).

    A ``<.01`` military share deletes its record with ``scope='row'`` (as the published
    tables do) or counts as 0 with ``scope='cell'``.
    """
    df = period_files.select(
        "Location", "year", *[F.col(c.replace("-", "_")).alias(c) for c in COVERAGE_COLUMNS[:6]]
    )
    if scope == "row":
        df = df.where(~F.col("Military").eqNullSafe(F.lit(SMALL_SHARE)))
    else:
        df = zero_sentinel_rows(df, "Military", SMALL_SHARE, scope="cell")
    measures = {c: strict_number(F.col(f"`{c}`"), "double", what=c) for c in COVERAGE_COLUMNS[:6]}
    return df.select(
        "Location",
        measures["Employer"].alias("Employer"),
        measures["Medicaid"].alias("Medicaid"),
        measures["Uninsured"].alias("Uninsured"),
        "year",
        sum_columns([measures[c] for c in OTHER_PARTS]).alias("Other"),
    )


def coverage_mix_total(files: DataFrame) -> DataFrame:
    """National share per year and coverage source with the charts' stacking order."""
    shares = coverage_shares(scan_period_files(files)).where(is_total("Location"))
    long = melt_columns(shares, ["year"], list(COVERAGE_SOURCES), "source", "percent")
    return long.withColumn("color_order", map_codes("source", COLOR_ORDER, 4).cast("int"))


def expansion_table(files: DataFrame) -> DataFrame:
    """Current expansion report renamed by position, counts as doubles, nulls as 0 (text
    ``'0'``); a file with another number of columns is an error. Total row included."""
    recs = latest_body_records(files, [EXPANSION_REPORT])
    width = len(EXPANSION_COLUMNS)
    checked = F.when(F.size("header") == width, F.col("cells")).otherwise(
        F.raise_error(F.lit(f"expansion report must have {width} columns")).cast("array<string>")
    )
    rows = recs.select(checked.alias("cells")).select(
        *[F.get(F.col("cells"), i).alias(n) for i, n in enumerate(EXPANSION_COLUMNS)]
    )
    typed = rows.select(
        "Location",
        "expanded_medicaid",
        *[strict_number(n, "double", what=n).alias(n) for n in EXPANSION_COLUMNS[2:]],
    )
    return fill_missing(typed, 0)


def expansion_lookup(files: DataFrame) -> DataFrame:
    """Expansion decision and enrollment counts per state (at most one edition's rows, so a
    bounded lookup)."""
    return expansion_table(files).where(~is_total("Location"))


def expansion_national(files: DataFrame) -> DataFrame:
    """The national record of the expansion report (zero or one row)."""
    return expansion_table(files).where(is_total("Location"))


def coverage_all_years(
    files: DataFrame, scope: str = "row", years: Sequence[int] = COVERAGE_YEARS
) -> DataFrame:
    """Coverage shares per state and year with the expansion flag."""
    detail = coverage_shares(scan_period_files(files, years), scope).where(~is_total("Location"))
    flags = F.broadcast(expansion_lookup(files).select("Location", "expanded_medicaid"))
    return detail.join(flags, "Location", "inner").select(
        "Location", "Employer", "Medicaid", "Uninsured", "year", "Other", "expanded_medicaid"
    )


def coverage_comparison(
    files: DataFrame, fips: DataFrame, years: Sequence[int] = (2008, 2018)
) -> DataFrame:
    """Coverage mix per state in the compared years with expansion flag and state code."""
    rows = coverage_all_years(files, years=years)
    codes = fips.select("NAME", "state")
    joined = rows.join(codes, rows["Location"] == codes["NAME"], "inner")
    return joined.select(
        "Location",
        "Employer",
        "Medicaid",
        "Uninsured",
        "year",
        "Other",
        "expanded_medicaid",
        "NAME",
        "state",
    )


def coverage_mix_by_state(coverage: DataFrame) -> DataFrame:
    """Per state and year, share by source in long form with the stacking order."""
    long = melt_columns(
        coverage, ["Location", "year", "expanded_medicaid"], list(COVERAGE_SOURCES), "source", "percent"
    )
    return long.select(
        "Location",
        "year",
        "source",
        "percent",
        "expanded_medicaid",
        map_codes("source", COLOR_ORDER, 4).cast("int").alias("color_order"),
    )


def coverage_change(comparison: DataFrame, start: int = 2008, end: int = 2018) -> DataFrame:
    """Change of Medicaid, employer and uninsured shares between two years per state."""

    def pick(year: int):
        return F.max(
            F.when(
                F.col("year") == year,
                F.struct("state", "expanded_medicaid", "Medicaid", "Employer", "Uninsured"),
            )
        )

    agg = comparison.groupBy("Location").agg(pick(start).alias("a"), pick(end).alias("b"))
    return agg.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select(
        "Location",
        F.col("b.state").alias("state"),
        F.col("b.expanded_medicaid").alias("expanded_medicaid"),
        (F.col("b.Medicaid") - F.col("a.Medicaid")).alias("medicaid_change"),
        (F.col("b.Employer") - F.col("a.Employer")).alias("employer_change"),
        (F.col("b.Uninsured") - F.col("a.Uninsured")).alias("uninsured_change"),
    )


def _income_rows(files: DataFrame) -> DataFrame:
    recs = latest_body_records(files, [INCOME_REPORT])
    return recs.select(F.col("location").alias("Location"), *bind_columns(recs, INCOME_BANDS))


def rate_by_income_band(files: DataFrame, fips: DataFrame) -> DataFrame:
    """Uninsured rate per state and income band with expansion flag and state code."""
    detail = _income_rows(files).where(~is_total("Location"))
    long = melt_columns(detail, ["Location"], list(INCOME_BANDS), "income_level", "percent")
    typed = long.withColumn("percent", strict_number("percent", "double", what="percent"))
    flags = F.broadcast(expansion_lookup(files).select("Location", "expanded_medicaid"))
    codes = fips.select(F.col("NAME").alias("Location"), "state")
    return typed.join(flags, "Location", "inner").join(codes, "Location", "inner").select(
        "Location", "income_level", "percent", "expanded_medicaid", "state"
    )


def income_band_national(files: DataFrame) -> DataFrame:
    """National uninsured rate per income band."""
    total = _income_rows(files).where(is_total("Location"))
    long = melt_columns(total, ["Location"], list(INCOME_BANDS), "income_level", "percent")
    return long.select(
        "income_level", strict_number("percent", "double", what="percent").alias("percent")
    )


def age_groups_long(
    records: DataFrame, ids: Sequence[str], aliases: Sequence[str] = AGE_GROUP_COLUMNS
) -> DataFrame:
    """Age report records reshaped to one row per record and year with the three groups as
    doubles (``stack_compound_records``)."""
    return stack_compound_records(
        records, ids, AGE_GROUPS, aliases, key_column=KEY_COLUMN
    ).withColumn("Year", strict_number("Year", "int", tokens=(), what="year"))


def _national_age_groups(files: DataFrame, report: str) -> DataFrame:
    recs = latest_body_records(files, [report]).where(is_total("location"))
    wide = age_groups_long(recs, ["location"], AGE_GROUPS)
    return melt_columns(wide, ["Year"], list(AGE_GROUPS), "age_group", "value")


def enrollment_share_by_age(files: DataFrame) -> DataFrame:
    """National Medicaid share per year and age group, total included."""
    return _national_age_groups(files, MEDICAID_PERCENT_REPORT).withColumnRenamed(
        "value", "perc_medicaid"
    )


def enrollment_count_by_age(files: DataFrame) -> DataFrame:
    """National Medicaid enrollment per year for adults and children, also in millions."""
    rows = _national_age_groups(files, MEDICAID_NUMBER_REPORT).where(
        ~F.col("age_group").eqNullSafe(F.lit("Total"))
    )
    return rows.select(
        "Year",
        "age_group",
        F.col("value").alias("num_medicaid"),
        rescale("value", 1_000_000).alias("num_medicaid_mil"),
    )


def uninsured_share_by_age(files: DataFrame) -> DataFrame:
    """National uninsured share per year and age group, total included."""
    return _national_age_groups(files, UNINSURED_AGE_REPORT).withColumnRenamed(
        "value", "perc_uninsured"
    )


def age_panel_by_location(files: DataFrame) -> DataFrame:
    """One row per age report, state and year with the three groups side by side."""
    recs = latest_body_records(files, list(AGE_REPORTS)).where(~is_total("location"))
    recs = recs.withColumn("report", report_name("path")).withColumnRenamed("location", "Location")
    return age_groups_long(recs, ["report", "Location"])


def age_reports_long(files: DataFrame) -> DataFrame:
    """Every parseable download of the three age reports, reshaped to rows."""
    recs = body_records(files.where(F.col("path").isin(list(AGE_REPORTS))))
    recs = recs.withColumnRenamed("location", "Location")
    return age_groups_long(recs, ["file_id", "pos", "Location"])


def eligibility_history(
    files: DataFrame, start: int = 2008, aliases=None
) -> DataFrame:
    """Parents' Medicaid income limit per state and year from ``start``.

    Every column other than Location and Footnotes is a ``<Month> <Year>`` period; null cells
    are dropped, ``December 2009`` counts as 2010, and two periods of one year stay two rows.
    """
    aliases = PERIOD_ALIASES if aliases is None else aliases
    recs = latest_body_records(files, [ELIGIBILITY_REPORT]).withColumnRenamed("location", "Location")
    long = stack_period_records(recs, ["Location"], (KEY_COLUMN, "Footnotes"), "period", "value")
    rows = long.select(
        "Location",
        strict_number("value", "double", what="eligibility limit").alias("elig_limit"),
        period_year("period", aliases).alias("Year"),
    )
    return rows.where(~is_total("Location") & (F.col("Year") >= start))


def eligibility_latest(history: DataFrame) -> DataFrame:
    """Each state's most recent limit (greater limit if a year has two)."""
    best = history.groupBy("Location").agg(F.max(F.struct("Year", "elig_limit")).alias("b"))
    return best.select("Location", F.col("b.Year").alias("Year"), F.col("b.elig_limit").alias("elig_limit"))


def eligibility_change_by_expansion(
    history: DataFrame, latest: DataFrame, expansion: DataFrame, start: int = 2008
) -> DataFrame:
    """Change of each state's limit from ``start`` to its latest year, with its decision."""
    first = history.where(F.col("Year") == start).groupBy("Location").agg(
        F.max("elig_limit").alias("limit_2008")
    )
    flags = F.broadcast(expansion.select("Location", "expanded_medicaid"))
    joined = first.join(latest, "Location", "inner").join(flags, "Location", "inner")
    return joined.select(
        "Location",
        "expanded_medicaid",
        "limit_2008",
        F.col("Year").alias("latest_year"),
        F.col("elig_limit").alias("limit_latest"),
        (F.col("elig_limit") - F.col("limit_2008")).alias("change"),
    )

