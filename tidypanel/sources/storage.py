"""Persisted tables in the cluster's shared folder, committed atomically.

Tables live under the folder named by ``spark.checkpoint.dir`` (read from the session). Each
write goes to a fresh data folder; it becomes visible only when a one-row commit record is
written next to it, so a job stopped half-way leaves the previous version in force and a
rerun produces the same table. Nothing here deletes data: superseded folders stay until an
operator removes them.

Two layouts are provided:

* keyed tables (``merge_keyed``): one row per key, replaced only by a later record;
* batch logs (``append_batch``): one folder per streaming micro-batch, written at most once.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import uuid
from urllib.parse import unquote
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidypanel.operators.latest import latest_by_key


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for persisted tables and stream checkpoints.

    It is ``spark.checkpoint.dir`` when the session sets it. Only a local session without the
    setting gets a fresh private folder (and uses it as its checkpoint folder); on a cluster
    the setting is required, since an executor-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tidypanel-")
    sc.setCheckpointDir(folder)
    return os.path.dirname(sc.getCheckpointDir().rstrip("/"))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def table_root(spark: SparkSession, name: str, source: str) -> str:
    """Folder of the persisted table ``name`` derived from the inputs at ``source``."""
    place = source.rstrip("/") if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tidypanel/{name}/{tag}"


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return (
            spark.read.schema(
                "version long, data string, token string, schema string, parts string"
            )
            .option("recursiveFileLookup", "true")
            .json(f"{root}/_commits")
        )
    except AnalysisException:
        return None


def last_commit(spark: SparkSession, root: str) -> dict | None:
    """The newest commit record of a table (``version``, ``data`` folder, ``token``, ...)."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    rows = commits.orderBy(F.col("version").desc()).limit(1).collect()
    return rows[0].asDict() if rows else None


def is_committed(spark: SparkSession, root: str, token: str) -> bool:
    """Whether a commit with ``token`` exists (a micro-batch replayed after a restart)."""
    commits = _commits(spark, root)
    if commits is None:
        return False
    return not commits.where(F.col("token") == token).isEmpty()


def _commit(
    spark: SparkSession,
    root: str,
    version: int,
    data: str,
    token: str,
    schema: str | None = None,
    parts: dict[str, str] | None = None,
) -> None:
    record = json.dumps(
        {
            "version": version,
            "data": data,
            "token": token,
            "schema": schema,
            "parts": None if parts is None else json.dumps(parts, sort_keys=True),
        }
    )
    spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode(
        "errorifexists"
    ).text(f"{root}/_commits/{version:020d}")


def _reader(spark: SparkSession, commit: dict):
    reader = spark.read
    if commit.get("schema"):
        # The stored schema keeps codes such as state codes as text.
        reader = reader.schema(StructType.fromJson(json.loads(commit["schema"])))
    return reader


def _read_version(spark: SparkSession, root: str, commit: dict) -> DataFrame:
    if commit.get("parts"):
        paths = [f"{root}/{p}" for p in json.loads(commit["parts"]).values()]
        return _reader(spark, commit).parquet(*paths)
    return _reader(spark, commit).parquet(f"{root}/{commit['data']}")


def read_committed(
    spark: SparkSession, root: str, keep: Callable[[list[str | None]], bool] | None = None
) -> DataFrame | None:
    """The current version of a keyed table, or None before its first commit. Of a partitioned
    one, only the partitions whose values ``keep`` accepts are listed and read."""
    commit = last_commit(spark, root)
    if commit is None:
        return None
    if keep is not None and commit.get("parts"):
        parts = {key: folder for key, folder in json.loads(commit["parts"]).items() if keep(json.loads(key))}
        if not parts:
            return spark.createDataFrame([], StructType.fromJson(json.loads(commit["schema"])))
        commit["parts"] = json.dumps(parts)
    return _read_version(spark, root, commit)


_HIDDEN = "_p_"


def _part_key(values) -> str:
    return json.dumps([None if v is None else str(v) for v in values])


def merge_keyed(
    spark: SparkSession,
    root: str,
    increment: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    token: str,
    partition_by: Sequence[str] = (),
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Merge ``increment`` into the keyed table at ``root`` and commit it with ``token``.

    For every key the row with the greatest ``order`` tuple wins, whether it is already
    stored or new, so a row is replaced only by a later one and merging the same increment
    twice changes nothing. The merged rows are written to a fresh folder and then committed;
    the result is read back from storage, which also cuts the lineage.

    With ``partition_by`` (columns that are functions of the key) only the partitions the
    increment touches are read and rewritten; the commit's manifest keeps pointing at the
    previous folders of every other partition. The touched partition values are the only
    thing brought to the driver, and their number is bounded by the partitioning, not by the
    data. ``deal_by`` is as in ``latest_by_key``.
    """
    commit = last_commit(spark, root)
    columns = increment.columns
    version = 1 if commit is None else commit["version"] + 1
    data = f"data/v{version:06d}-{uuid.uuid4().hex[:8]}"
    payload = [c for c in columns if c not in set(keys) | set(order)]

    if not partition_by:
        current = None if commit is None else _read_version(spark, root, commit)
        combined = increment if current is None else current.select(*columns).unionByName(increment)
        merged = latest_by_key(combined, keys, order, payload, deal_by).select(*columns)
        merged.write.mode("errorifexists").parquet(f"{root}/{data}")
        schema = merged.schema.json()
        _commit(spark, root, version, data, token, schema)
        return _read_version(spark, root, {"data": data, "schema": schema})

    parts = {} if commit is None or not commit.get("parts") else json.loads(commit["parts"])
    touched = [_part_key(r) for r in increment.select(*partition_by).distinct().collect()]
    old_paths = [f"{root}/{parts[k]}" for k in touched if k in parts]
    combined = increment
    if old_paths:
        current = _reader(spark, commit).parquet(*old_paths).select(*columns)
        combined = current.unionByName(increment)
    merged = latest_by_key(combined, keys, order, payload, deal_by).select(*columns)
    hidden = {f"{_HIDDEN}{c}": F.col(c) for c in partition_by}
    # Partition folders carry copies of the partition columns, so each folder's files hold
    # complete rows and folders of different versions can be read together. One writer per
    # partition value (split again by adaptive execution when a value is skewed).
    (
        merged.withColumns(hidden)
        .hint("rebalance", *hidden)
        .write.mode("errorifexists")
        .partitionBy(*hidden)
        .parquet(f"{root}/{data}")
    )
    for folder in _leaf_folders(spark, f"{root}/{data}", len(partition_by)):
        parts[_part_key(_folder_values(folder))] = f"{data}/{folder}"
    schema = merged.schema.json()
    _commit(spark, root, version, data, token, schema, parts)
    return _read_version(spark, root, {"data": data, "schema": schema, "parts": json.dumps(parts)})


def _leaf_folders(spark: SparkSession, path: str, depth: int) -> list[str]:
    """Relative paths of the partition folders ``depth`` levels below ``path``."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(path)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    pattern = jvm.org.apache.hadoop.fs.Path(path + "/*" * depth)
    statuses = fs.globStatus(pattern) or []
    prefix = fs.makeQualified(base).toString().rstrip("/") + "/"
    out = []
    for st in statuses:
        if st.isDirectory():
            full = st.getPath().toString()
            out.append(
                full[len(prefix):] if full.startswith(prefix) else "/".join(full.split("/")[-depth:])
            )
    return out


def _folder_values(folder: str) -> list[str | None]:
    values = []
    for level in folder.split("/"):
        raw = unquote(level.split("=", 1)[1])
        values.append(None if raw == "__HIVE_DEFAULT_PARTITION__" else raw)
    return values


def append_batch(spark: SparkSession, root: str, batch: DataFrame, token: str) -> bool:
    """Write one micro-batch as its own folder and commit it under ``token``; a token that is
    already committed (a batch replayed after a restart) is skipped. Returns True if written."""
    if is_committed(spark, root, token):
        return False
    commit = last_commit(spark, root)
    version = 1 if commit is None else commit["version"] + 1
    data = f"data/b{version:06d}-{uuid.uuid4().hex[:8]}"
    batch.write.mode("errorifexists").parquet(f"{root}/{data}")
    _commit(spark, root, version, data, token, batch.schema.json())
    return True


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Union of every committed batch folder of a batch log (empty before the first)."""
    commits = _commits(spark, root)
    folders = [] if commits is None else [r.data for r in commits.select("data").collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/{f}" for f in folders])
