"""CSV output: a header line, the columns in order, no index column, empty fields for nulls,
codes as text with their leading zeros, doubles in plain decimal notation, and quoting that
lets labels with commas or quotes read back unchanged. (An empty string reads back as null, like
a null; the parsers never produce empty strings.)"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tidypanel.functions.expressions import plain_decimal

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_ready(df: DataFrame) -> DataFrame:
    """Every column as text; doubles in plain decimal notation that parses back exactly."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(plain_decimal(c.cast("double")).alias(field.name))
        else:
            cols.append(c.cast("string").alias(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a result as a new CSV folder. An existing folder is an error: nothing is deleted."""
    csv_ready(df).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
