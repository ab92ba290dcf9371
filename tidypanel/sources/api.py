"""Saved API responses: JSON arrays of arrays of strings whose first array is the header.

Bodies are decoded with Spark's own JSON-to-VARIANT parser (``try_parse_json``) inside the row
that holds them; the inferred shape (``schema_of_variant``) tells an array of text arrays from
anything else without a second parse. Records are bound to names through each response's own
header, so responses whose columns come in another order decode the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidypanel.functions.expressions import bind_by_name

RECORD_FIELDS = (
    "NAME",
    "STABREV",
    "NUI_PT",
    "PCTUI_PT",
    "RACECAT",
    "RACE_DESC",
    "AGECAT",
    "AGE_DESC",
    "time",
    "state",
)

# Shapes of a JSON array whose elements are arrays of strings or nulls (VOID: only nulls or
# empty arrays).
_TEXT_ARRAY_SHAPES = ("ARRAY<ARRAY<STRING>>", "ARRAY<ARRAY<VOID>>", "ARRAY<VOID>")


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``; stored copies are identical, so any copy will do."""
    return responses.dropDuplicates(["response_id"])


def with_rows(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add ``rows``: the body as ``array<array<string>>`` when it is an array of text arrays,
    else null. JSON null cells stay null and text is kept exactly. The body is parsed once.

    The JSON parser stops after the first value and would accept text that follows it. So the
    body is parsed as the first element of an array whose second one is the body's hash: the
    hash is found there only if the body is exactly one value."""
    seal = F.xxhash64(F.col(body))
    sealed = F.concat(F.lit("["), F.col(body), F.lit(","), seal.cast("string"), F.lit("]"))
    doc = responses.withColumn("_doc", F.try_parse_json(sealed))
    value = F.try_variant_get(F.col("_doc"), "$[0]", "variant")
    rows = F.when(
        (F.try_variant_get(F.col("_doc"), "$[1]", "bigint") == seal)
        & F.schema_of_variant(value).isin(list(_TEXT_ARRAY_SHAPES)),
        F.try_variant_get(F.col("_doc"), "$[0]", "array<array<string>>"),
    )
    # A JSON null in place of a whole record is not an array of text.
    rows = F.when(~F.exists(rows, lambda r: r.isNull()), rows)
    return doc.withColumn("rows", rows).drop("_doc")


def with_decoded(responses: DataFrame) -> DataFrame:
    """Add ``rows`` and ``reason`` (null for a valid response, else the first failed check:
    ``status``, ``empty``, ``malformed``, ``shape``)."""
    df = with_rows(responses)
    header = F.get(F.col("rows"), 0)
    # All arrays (header included) must have one length, and header names must be distinct.
    lengths = F.array_distinct(F.transform(F.col("rows"), lambda r: F.size(r)))
    bad_shape = (F.size(lengths) > 1) | (F.size(F.array_distinct(header)) != F.size(header))
    reason = (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(F.col("body").isNull() | (F.trim(F.col("body"), F.lit(" \t\r\n")) == ""), "empty")
        .when(F.col("rows").isNull(), "malformed")
        .when(F.coalesce(bad_shape, F.lit(False)), "shape")
    )
    return df.withColumn("reason", reason)


def scan_json_rows(responses: DataFrame) -> DataFrame:
    """Every status-200 body that is an array of text arrays: ``response_id, rows``."""
    df = distinct_responses(responses.where(F.col("status") == 200))
    return with_rows(df).select(
        "response_id", F.explode(F.array_compact(F.array("rows"))).alias("rows")
    )


def response_records(responses: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """What each response gives: one text row per record of a valid one, cells bound by the
    response's header; else a single row without ``pos``, with the ``reason`` of a rejected one.

    Columns: ``response_id, request_id, fetched_at, status, reason, pos`` and ``fields``.
    """
    # Invalid responses explode a null array instead of being filtered out: a filter would be
    # pushed below the parse and repeat it once per reference.
    records = F.when(
        F.col("reason").isNull(), F.slice("rows", 2, F.greatest(F.size("rows") - 1, F.lit(1)))
    )
    kept = ["response_id", "request_id", "fetched_at", "status", "reason"]
    recs = with_decoded(responses).select(
        *kept, F.get(F.col("rows"), 0).alias("header"), F.posexplode_outer(records).alias("pos", "cells")
    )
    return recs.select(*kept, "pos", *[bind_by_name("header", "cells", f).alias(f) for f in fields])


def decode_records(
    responses: DataFrame, fields: Sequence[str] = RECORD_FIELDS, deduplicate: bool = True
) -> DataFrame:
    """One text row per record of every valid response, cells bound by the response's header.

    Columns: ``response_id, request_id, fetched_at, pos`` and one column per name in
    ``fields`` (null when the header lacks it). Stored copies of a response decode to
    identical rows; with ``deduplicate`` they are removed after decoding, on the small record
    rows rather than on the raw bodies. Callers that keep only the latest record per key can
    skip it, since copies collapse there anyway.
    """
    out = response_records(responses, fields).where("pos is not null").drop("status", "reason")
    return out.distinct() if deduplicate else out


def quarantine_responses(responses: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Responses that cannot be decoded: ``response_id, request_id, status, reason``."""
    out = with_decoded(responses).select(
        "response_id",
        "request_id",
        "status",
        F.explode(F.array_compact(F.array("reason"))).alias("reason"),
    )
    return out.distinct() if deduplicate else out


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Every response with ``outcome``: ``ok`` or the reason it is quarantined."""
    return with_decoded(responses).select(
        "response_id",
        "request_id",
        "request",
        "fetched_at",
        "status",
        F.coalesce(F.col("reason"), F.lit("ok")).alias("outcome"),
    )


# Reference SQL (DuckDB, over the landing table ``api_responses``) stating which responses
# are rejected and why, and the records of the others.
RESPONSE_REASONS_SQL = """
WITH r AS (
  SELECT DISTINCT response_id, request_id, request, fetched_at, status, body FROM api_responses
)
SELECT response_id, request_id, request, fetched_at, status, body,
  CASE
    WHEN status IS DISTINCT FROM 200 THEN 'status'
    WHEN body IS NULL OR regexp_matches(body, '^\\s*$') THEN 'empty'
    WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'ARRAY' THEN 'malformed'
    WHEN len(list_filter(json_type(body::JSON, '$[*]'), lambda t: t <> 'ARRAY')) > 0 THEN 'malformed'
    WHEN len(list_filter(json_type(body::JSON, '$[*][*]'), lambda t: t NOT IN ('VARCHAR', 'NULL'))) > 0
      THEN 'malformed'
    WHEN len(list_distinct(json_array_length(body::JSON, '$[*]'))) > 1 THEN 'shape'
    WHEN len(list_distinct(list_transform(json_extract_string(body::JSON, '$[0][*]'),
                                          lambda x: coalesce('s' || x, 'n'))))
         <> coalesce(json_array_length(body::JSON, '$[0]'), 0) THEN 'shape'
  END AS reason
FROM r
"""

QUARANTINE_RESPONSES_SQL = f"""
SELECT response_id, request_id, status, reason
FROM ({RESPONSE_REASONS_SQL}) WHERE reason IS NOT NULL
"""

DECODE_RESPONSES_SQL = f"""
WITH valid AS (SELECT * FROM ({RESPONSE_REASONS_SQL}) WHERE reason IS NULL),
docs AS (
  SELECT response_id, request_id, fetched_at,
    json_extract_string(body::JSON, '$[0][*]') AS header,
    json_extract(body::JSON, '$[*]') AS rows
  FROM valid
),
recs AS (
  SELECT response_id, request_id, fetched_at, header,
    unnest(rows) AS rec, generate_subscripts(rows, 1) AS i
  FROM docs
)
SELECT response_id, request_id, fetched_at, CAST(i - 2 AS INTEGER) AS pos,
  {{cells}}
FROM recs WHERE i > 1
""".replace(
    "{cells}",
    ",\n  ".join(
        f"json_extract_string(rec, '$[' || (list_position(header, '{f}') - 1) || ']') AS {f}"
        for f in RECORD_FIELDS
    ),
)

SCAN_JSON_ROWS_SQL = f"""
SELECT response_id,
  list_transform(json_extract(body::JSON, '$[*]'), lambda r: json_extract_string(r, '$[*]')) AS rows
FROM ({RESPONSE_REASONS_SQL})
WHERE status = 200 AND (reason IS NULL OR reason = 'shape')
"""
