"""Token counts of texts under a byte-level byte-pair vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

#: How such vocabularies cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def count_tokens(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``n_tokens`` of each row: the text's tokens and one that ends it.

    ``vocabulary`` is a file of ranked tokens and defaults to ``byte_bpe_50k.tiktoken`` in the
    folder that TOKENIZER_DIR names; only the calling process reads it. A null text has one
    token, the one that ends it.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    schema = StructType([docs.schema[id_col], StructField("n_tokens", LongType())])
    names = schema.names

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranked", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            sizes = [1 + len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], names)

    return docs.select(docs[id_col], docs[text_col]).mapInArrow(count, schema)
