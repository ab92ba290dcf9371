"""Streaming jobs over the landing tables (run to completion with an available-now trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidypanel.plans import audits, county
from tidypanel.sources import api, storage
from tidypanel.sources import reports as report_files
from tidypanel.sources.tables import SCHEMAS, table_path

DECODED_SCHEMA = ", ".join(
    ["response_id bigint", "request_id bigint", "fetched_at timestamp", "pos int"]
    + [f"{f} string" for f in api.RECORD_FIELDS]
)
QUARANTINE_SCHEMA = "response_id bigint, request_id bigint, status int, reason string"
CELLS_SCHEMA = (
    "file_id bigint, path string, downloaded_at timestamp, pos int, location string, "
    "column string, value string"
)
SKIPPED_SCHEMA = "file_id bigint, path string, downloaded_at timestamp"


def landing_stream(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None):
    """A file stream over a landing table with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(source_dir, name)
    if storage.is_directory(spark, path):
        return reader.parquet(path)
    # A table stored as a single file: watch its folder for that file name.
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(source_dir)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_decode_responses(
    spark: SparkSession, source_dir: str, stream: DataFrame | None = None, name: str = "stream_decode"
) -> DataFrame:
    """Decode responses as they land: good records to one log, rejected responses to a
    quarantine log. A response stored twice is decoded once (streaming de-duplication on
    ``response_id``, kept in the checkpointed state)."""
    root = storage.table_root(spark, name, source_dir)
    records_root, rejected_root = f"{root}/records", f"{root}/quarantine"
    source = stream if stream is not None else landing_stream(spark, source_dir, "api_responses")
    unique = source.dropDuplicates(["response_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        token = str(batch_id)
        decoded = api.with_decoded(batch).persist()
        storage.append_batch(spark, records_root, _records(decoded), token)
        storage.append_batch(spark, rejected_root, _rejected(decoded), token)
        decoded.unpersist()

    _run(unique.writeStream.foreachBatch(write_batch), f"{root}/_checkpoint")
    return storage.read_batches(spark, records_root, DECODED_SCHEMA)


def _records(decoded: DataFrame) -> DataFrame:
    body = F.when(
        F.col("reason").isNull(), F.slice("rows", 2, F.greatest(F.size("rows") - 1, F.lit(1)))
    )
    recs = decoded.select(
        "response_id",
        "request_id",
        "fetched_at",
        F.get(F.col("rows"), 0).alias("header"),
        F.posexplode(body).alias("pos", "cells"),
    )
    return recs.select(
        "response_id",
        "request_id",
        "fetched_at",
        "pos",
        *[api.bind_by_name("header", "cells", f).alias(f) for f in api.RECORD_FIELDS],
    )


def _rejected(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "response_id",
        "request_id",
        "status",
        F.explode(F.array_compact(F.array("reason"))).alias("reason"),
    )


def stream_quarantine(spark: SparkSession, source_dir: str, name: str = "stream_decode") -> DataFrame:
    """The quarantine log written by ``stream_decode_responses``."""
    root = storage.table_root(spark, name, source_dir)
    return storage.read_batches(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)


def stream_parse_reports(
    spark: SparkSession, source_dir: str, stream: DataFrame | None = None, name: str = "stream_reports"
) -> DataFrame:
    """Parse report downloads as they land into long cells; downloads the parser skips
    (empty or without a Location header) go to a quarantine log."""
    root = storage.table_root(spark, name, source_dir)
    cells_root, skipped_root = f"{root}/cells", f"{root}/skipped"
    source = stream if stream is not None else landing_stream(spark, source_dir, "report_files")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        token = str(batch_id)
        recs = report_files.with_records(batch).persist()
        storage.append_batch(spark, cells_root, report_files.cells_from_records(recs), token)
        flagged = recs.select(
            "file_id",
            "path",
            "downloaded_at",
            F.explode(F.array_compact(F.array(F.when(~F.col("parseable"), F.lit(1))))).alias("_s"),
        ).drop("_s")
        storage.append_batch(spark, skipped_root, flagged, token)
        recs.unpersist()

    _run(source.writeStream.foreachBatch(write_batch), f"{root}/_checkpoint")
    return storage.read_batches(spark, cells_root, CELLS_SCHEMA)


def stream_latest_county_estimates(
    spark: SparkSession, source_dir: str, stream: DataFrame | None = None, name: str = "stream_county"
) -> DataFrame:
    """Keep the latest county estimates current as pages land: every micro-batch is merged
    into the persisted keyed table, where a row is replaced only by a later fetch (so pages
    landing weeks late cannot overwrite newer values, and duplicates collapse)."""
    root = storage.table_root(spark, name, source_dir)
    table = f"{root}/table"
    source = stream if stream is not None else landing_stream(spark, source_dir, "county_estimates")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if storage.is_committed(spark, table, str(batch_id)):
            return
        storage.merge_keyed(
            spark,
            table,
            county.county_candidates(batch),
            list(county.COUNTY_KEY),
            ["fetched_at", "fetch_id", "pos"],
            token=str(batch_id),
            partition_by=["state", "time"],
        )

    _run(source.writeStream.foreachBatch(write_batch), f"{root}/_checkpoint")
    stored = storage.read_committed(spark, table)
    if stored is None:
        return county.latest_county_estimates(spark.createDataFrame([], SCHEMAS["county_estimates"]))
    return county.type_county_records(stored)


def fetch_status_daily(
    spark: SparkSession, source_dir: str, stream: DataFrame | None = None, name: str = "fetch_status"
) -> DataFrame:
    """Daily fetch outcomes per request scope, maintained by a streaming aggregate.

    Responses are de-duplicated on ``response_id`` in the stream's state before counting, so
    a copy (or a batch replayed after a restart) is never counted twice; each micro-batch
    commits the complete, current table."""
    root = storage.table_root(spark, name, source_dir)
    table = f"{root}/table"
    source = stream if stream is not None else landing_stream(spark, source_dir, "api_responses")
    outcomes = api.response_outcomes(source.dropDuplicates(["response_id"]))
    counts = outcomes.groupBy(
        audits.utc_day("fetched_at").alias("day"),
        audits.fetch_scope().alias("scope"),
        F.col("outcome"),
    ).agg(F.count(F.lit(1)).alias("responses"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        storage.append_batch(spark, table, batch, str(batch_id))

    _run(
        counts.writeStream.outputMode("complete").foreachBatch(write_batch), f"{root}/_checkpoint"
    )
    stored = storage.read_committed(spark, table)
    if stored is None:
        return spark.createDataFrame([], "day date, scope string, outcome string, responses bigint")
    return stored


def collector_outages(
    spark: SparkSession, source_dir: str, stream: DataFrame | None = None, name: str = "outages"
) -> DataFrame:
    """When the data source gave no usable answers, from responses as they land.

    The stream decodes each response once and logs its outcome, three narrow columns, one commit
    per micro-batch; a batch replayed after a restart is not logged again. Outages follow from
    the whole log, because a response that lands late may lengthen, split or begin one."""
    root = storage.table_root(spark, name, source_dir)
    log = f"{root}/outcomes"
    source = stream if stream is not None else landing_stream(spark, source_dir, "api_responses")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        outcomes = api.with_decoded(batch).select("response_id", "fetched_at", F.col("reason").isNotNull().alias("failed"))
        storage.append_batch(spark, log, outcomes, str(batch_id))

    _run(source.writeStream.foreachBatch(write_batch), f"{root}/_checkpoint")
    return audits.outage_periods(storage.read_batches(spark, log, "response_id bigint, fetched_at timestamp, failed boolean"))
