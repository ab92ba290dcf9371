"""Reading the corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidypanel.sources.storage import shared_dir


def read_corpus(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The corpus table ``name`` (``documents``, ``labels``, ``embeddings``) of a folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below ``spark.checkpoint.dir`` and read it back.

    This computes an expensive intermediate result once and cuts its lineage, so that a lost
    executor costs a reread and not a recomputation. The folder is removed when the
    application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tidypanel-scratch/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
