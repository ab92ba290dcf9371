"""Corpus jobs: each takes (spark, source_dir) and reads whole tables of that folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidypanel.llm import caps, codes, infill, jaccard, lengths, licences, packing, passages, pieces, quality, repeats, shards, tokens, topk
from tidypanel.llm.tables import read_corpus, stored


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences stated in each document, by licence sentences in the order of known rules."""
    return licences.recognise_licences(read_corpus(spark, source_dir, "documents"))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return pieces.encode_documents(read_corpus(spark, source_dir, "documents"), with_ids=False)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document. A third of the labels, chosen by document id, is held
    out from fitting, so that the scores can be judged on them."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labelled = read_corpus(spark, source_dir, "labels").select("doc_id", "quality").where(~held_out)
    model = quality.fit_quality(docs.join(labelled, "doc_id"))
    return quality.score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, with gapless slots in each shard."""
    text = F.coalesce("text", F.lit(""))
    docs = read_corpus(spark, source_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("content"),
    )
    return shards.shard_by_bytes(docs, "size", "content", "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vectors with the greatest inner product for every hundredth vector."""
    return topk.top_inner_products(read_corpus(spark, source_dir, "embeddings"), "id % 100 = 0")


def near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of all vectors with a cosine of 0.9 or more."""
    return caps.link_vectors(read_corpus(spark, source_dir, "embeddings"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, measured in tokens with an end token each, packed into sequences."""
    counted = lengths.count_tokens(read_corpus(spark, source_dir, "documents"))
    return packing.pack_documents(stored(counted, "token-counts"), "n_tokens")


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 100 or more that came before."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their shingles of four words."""
    return jaccard.near_duplicates(read_corpus(spark, source_dir, "documents"), size=4, percent=85)


def fuzzy_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones, edits included."""
    return passages.shared_passages(read_corpus(spark, source_dir, "documents"))


def document_infills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document cut at two line ends and reordered for filling in its middle, as digests of
    the new text and of the old one put together again from it."""
    framed = infill.frame_texts(read_corpus(spark, source_dir, "documents"))
    return infill.with_digests(infill.fill_in_middle(framed)).withColumnRenamed("lines", "n")


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-byte codes of all vectors, with their errors."""
    return codes.compress_vectors(read_corpus(spark, source_dir, "embeddings"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return tokens.encode_texts(read_corpus(spark, source_dir, "documents"), decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
