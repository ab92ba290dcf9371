"""Declared schemas of the raw landing tables and a reader that enforces them.

Reading with a declared schema (never inference) keeps codes such as ``01`` as text and lets
Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

API_REQUESTS = (
    "request_id bigint, dataset string, request string, variables array<string>, "
    "geo_level string, state string, time_from int, time_to int, created_at timestamp"
)
API_RESPONSES = (
    "response_id bigint, request_id bigint, request string, fetched_at timestamp, "
    "status int, body string"
)
COUNTY_ESTIMATES = (
    "fetch_id bigint, pos int, request_id bigint, fetched_at timestamp, loaded_at timestamp, "
    "NAME string, GEOID string, STABREV string, NUI_PT string, PCTUI_PT string, AGECAT string, "
    "AGE_DESC string, time string, state string, county string"
)
REPORT_FILES = "file_id bigint, path string, downloaded_at timestamp, content string"

SCHEMAS = {
    "api_requests": API_REQUESTS,
    "api_responses": API_RESPONSES,
    "county_estimates": COUNTY_ESTIMATES,
    "report_files": REPORT_FILES,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of a landing table inside a source folder."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a landing table from ``source_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))
