"""Publishing the ten chart tables as CSV folders, all or nothing."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidypanel.plans.history import row_changes
from tidypanel.sources.csv_sink import read_csv_text, write_csv
from tidypanel.sources.storage import _commit, last_commit

# Output names of the chart tables, in publishing order.
CHART_OUTPUTS = (
    "df_county_viz_2018",
    "df_all_2008_2018",
    "coverage_type_2018",
    "coverage_type_natl",
    "uninsured_fpl",
    "medicaid_age_perc_natl",
    "medicaid_age_num_natl",
    "uninsured_age_natl",
    "elig_limits_long",
    "df_county",
)


def publish_tables(
    spark: SparkSession,
    root: str,
    tables: Sequence[tuple[str, Callable[[], DataFrame]]],
    parallel: int = 4,
) -> DataFrame:
    """Write every table as a CSV folder of one new run under ``root`` and then commit the run.

    Each table is written from its own plan; the run becomes the published one only after all
    of them succeeded (a one-row commit record names it), so a failure publishes nothing and a
    rerun writes the same files. Returns ``output, rows`` counted from the written files.
    """
    run = f"runs/{uuid.uuid4().hex}"

    def write_one(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int]:
        name, build = item
        path = f"{root}/{run}/{name}"
        df = build()
        write_csv(df, path)
        return name, read_csv_text(spark, path, df.columns).count()

    # The tables are independent Spark jobs; submitting a few at once keeps the cluster busy
    # while small tables finish. Any failure propagates before the commit below.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        counts = list(pool.map(write_one, tables))
    commit = last_commit(spark, root)
    version = 1 if commit is None else commit["version"] + 1
    _commit(spark, root, version, run, "publish")
    return spark.createDataFrame(counts, "output string, rows bigint")


def write_changes(
    spark: SparkSession, folder: str, tables: Sequence[tuple[str, DataFrame, DataFrame]], parallel: int = 4
) -> DataFrame:
    """Compare each table's state before and now, and write the rows that differ to
    ``folder/<output>``. One row per table: ``output, rows_before, rows_now, added, removed``."""

    def compare(item: tuple[str, DataFrame, DataFrame]) -> tuple:
        output, before, now = item
        rows = row_changes(before, now).persist()
        try:
            rows.where("_before <> _now").write.mode("errorifexists").parquet(f"{folder}/{output}")
            counts = rows.selectExpr(
                "coalesce(sum(_before), 0)",
                "coalesce(sum(_now), 0)",
                "coalesce(sum(greatest(_now - _before, 0)), 0)",
                "coalesce(sum(greatest(_before - _now, 0)), 0)",
            ).first()
        finally:
            rows.unpersist()
        return output, *counts

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        found = list(pool.map(compare, tables))
    return spark.createDataFrame(found, "output string, rows_before long, rows_now long, added long, removed long")


def published_run(spark: SparkSession, root: str) -> str | None:
    """Folder of the currently published run, if any."""
    commit = last_commit(spark, root)
    return None if commit is None else f"{root}/{commit['data']}"
