"""From raw documents to training sequences: quality, near duplicates, repeats, packing.

Each stage takes (spark, docs, source_dir) and returns a DataFrame; all but the last return the
columns of ``documents``. ``run`` writes each stage's result and gives it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidypanel.llm import jaccard, lengths, packing, quality, repeats
from tidypanel.llm.tables import read_corpus, stored


def _wrapped(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, ``others``, where no column that an
    operator adds can replace them."""
    others = [docs[c] for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))


def _unwrapped(wrapped: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from what an operator made of ``_wrapped(docs)``."""
    return wrapped.select(
        *[F.col(c) if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in docs.columns]
    )


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose text more likely belongs to the bad ones among the labels."""
    labels = read_corpus(spark, source_dir, "labels").select("doc_id", "quality")
    model = quality.fit_quality(docs.select("doc_id", "text").join(labels, "doc_id"))
    return _unwrapped(quality.score_quality(_wrapped(docs), model).where("score >= 0.5"), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles.
    Documents without an id can't be compared and stay."""
    groups = jaccard.near_duplicates(docs)
    later = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove strings of 100 bytes or more that came before, in whole characters. ``n_chars``,
    if there is one, follows the text."""
    cut = repeats.remove_repeats(_wrapped(docs), whole_characters=True)
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.decode("kept", "UTF-8")).otherwise(F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(changed, F.length(text)).otherwise(F.col("others.n_chars"))
        cut = cut.withColumn("others", F.col("others").withField("n_chars", n_chars))
    return _unwrapped(cut.withColumn("text", text), docs)


def training_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 512 to 8192."""
    counted = stored(lengths.count_tokens(docs), "token-counts")
    return packing.pack_documents(counted, "n_tokens")


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("suffix-array dedup", without_repeats),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = read_corpus(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
