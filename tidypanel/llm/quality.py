"""Text quality by compression.

Two zstandard dictionaries are built, one from good and one from bad labelled texts. A text
that resembles the good ones compresses better with their dictionary, so the normalised
difference of the two compressed sizes tells the classes apart. A logistic curve over that
difference and the compression ratio, fitted on other labelled texts, turns it into the
probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidypanel.llm.tables import stored

#: Labelled texts of each class that are used at most: half for the dictionary, half to calibrate.
SAMPLE_TEXTS = 3000
DICTIONARY_BYTES = 110 * 1024
#: Bytes of a slice of text in a dictionary, at least.
SLICE_BYTES = 64
#: Texts are compressed in blocks, so that the dictionary matters in all parts of a long text.
BLOCK_BYTES = 4096
LEVEL = 6


def slices_of(text: bytes, share: int, place: int) -> list[bytes]:
    """Slices of about ``share`` bytes in all, one from a random place in each of as many equal
    parts of the text, in random order; a text that is no longer is taken whole."""
    if len(text) <= share:
        return [text]
    count = max(1, share // SLICE_BYTES)
    size = share // count
    random = np.random.default_rng(place % 2**63)
    starts = (np.arange(count) + random.random(count)) * (len(text) - size + 1) / count
    return [text[at : at + size] for at in random.permutation(starts).astype(int).tolist()]


def _dictionary(slices: list[bytes]) -> bytes:
    """Slices joined up to the dictionary's size, without those that it holds already."""
    joined = bytearray()
    for part in slices:
        if len(joined) < DICTIONARY_BYTES and part not in joined:
            joined += part + b"\n"
    return bytes(joined[:DICTIONARY_BYTES])


@dataclass
class QualityModel:
    """Dictionaries of both classes and the calibration; a few hundred kilobytes."""

    good: bytes
    bad: bytes
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    weights: np.ndarray | None = None

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(
                level=LEVEL,
                dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                write_content_size=False,
                write_dict_id=False,
            )
            for d in (self.good, self.bad)
        ]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of ``features``."""
        scaled = np.c_[(features - self.centre) / self.spread, np.ones(len(features))]
        return 1 / (1 + np.exp(-np.clip(scaled @ self.weights, -30, 30)))


def features(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> tuple[float, ...]:
    """Normalised size difference, log compression ratio, and their second-order terms."""
    good = bad = 0
    for start in range(0, max(1, len(text)), BLOCK_BYTES):
        block = text[start : start + BLOCK_BYTES]
        good += len(compressors[0].compress(block))
        bad += len(compressors[1].compress(block))
    difference = (bad - good) / (bad + good)
    ratio = float(np.log((good + 1) / (len(text) + 8)))
    return difference, ratio, ratio * ratio, difference * ratio


def fit_quality(
    labelled: DataFrame, text_col: str = "text", label_col: str = "quality", order_col: str = "doc_id"
) -> QualityModel:
    """Fit the model on ``labelled`` rows with label 1 (good) or 0 (bad).

    At most SAMPLE_TEXTS texts of each class are used, those with the smallest hash of
    ``order_col``. They are read whole, but only slices for the dictionaries and measures for
    the calibration reach the driver. Rows with a null text or label are left out. Without rows
    of both classes there is nothing to learn and every text scores the share of good rows (0.5
    without rows).
    """
    rows = labelled.select(
        labelled[label_col].cast("int").alias("label"),
        labelled[text_col].alias("text"),
        F.xxhash64(labelled[order_col]).alias("place"),
    ).where("label in (0, 1) and text is not null")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    sample, shares = F.lit(False), {0: 0, 1: 0}
    calibrates = F.lit(False)
    for label in counts:
        of_class = F.col("label") == label
        places = [r.place for r in rows.where(of_class).select("place").orderBy("place").limit(SAMPLE_TEXTS).collect()]
        half = len(places) // 2
        # Twice what fits, since repeated slices are left out.
        shares[label] = 2 * max(SLICE_BYTES, DICTIONARY_BYTES // max(1, half))
        sample = sample | (of_class & (F.col("place") <= places[-1]))
        calibrates = calibrates | (of_class & (F.col("place") >= places[half]))
    chosen = stored(rows.where(sample).withColumn("calibrates", calibrates), "quality-sample")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (label, place, number, part)
                for label, text, place in zip(*(batch.column(i).to_pylist() for i in range(3)))
                for number, part in enumerate(slices_of(text.encode(), shares[label], place))
            ]
            columns = list(zip(*found)) if found else [[]] * 4
            kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["label", "place", "number", "part"])

    slices = chosen.where("not calibrates").select("label", "text", "place").mapInArrow(
        cut, "label int, place long, number int, part binary"
    ).collect()
    # Slices of all texts take turns, so that each text gives some before the dictionary is full.
    slices.sort(key=lambda r: (r.number, r.place, r.part))
    model = QualityModel(*(_dictionary([bytes(r.part) for r in slices if r.label == label]) for label in (1, 0)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            measured = [list(features(t.as_py().encode(), compressors)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(measured, pa.list_(pa.float64()))], ["label", "place", "features"]
            )

    rest = chosen.where("calibrates").select("label", "text", "place").mapInArrow(
        measure, "label int, place long, features array<double>"
    ).collect()
    rest.sort(key=lambda r: (r.label, r.place, r.features))
    measured = np.array([r.features for r in rest]).reshape(-1, 4)
    labels = np.array([r.label for r in rest], dtype=float)
    share = counts.get(1, 0) / max(1, sum(counts.values())) if counts else 0.5
    if len(counts) < 2:
        share = min(max(share, 1e-6), 1 - 1e-6)
        model.centre, model.spread = np.zeros(4), np.ones(4)
        model.weights = np.array([0, 0, 0, 0, np.log(share / (1 - share))])
        return model
    # Each class counts as it occurs among all labelled rows, not as it was sampled.
    rowweight = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    model.centre, model.spread = measured.mean(0), measured.std(0) + 1e-9
    scaled = np.c_[(measured - model.centre) / model.spread, np.ones(len(measured))]
    model.weights = np.zeros(5)
    for _ in range(30):  # Newton steps of a slightly regularised logistic regression
        p = model.scores(measured)
        slope = scaled.T @ (rowweight * (p - labels)) / len(labels) + 1e-3 * model.weights
        bend = (scaled * (rowweight * p * (1 - p))[:, None]).T @ scaled / len(labels)
        model.weights = model.weights - np.linalg.solve(bend + 1e-3 * np.eye(5), slope)
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score"
) -> DataFrame:
    """``docs`` with ``score_col``: the probability, 0 to 1, that the text is a good one.

    Only the text is looked at. A null text scores as an empty one. Rows and their other
    columns are kept as they are; a column named ``score_col`` is replaced.
    """
    kept = docs.select(*[docs[c] for c in docs.columns if c != score_col])
    schema = StructType([*kept.schema.fields, StructField(score_col, DoubleType())])
    names = schema.names
    text_at = names.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            measured = [features((t.as_py() or "").encode(), compressors) for t in batch.column(text_at)]
            scores = model.scores(np.array(measured).reshape(-1, 4))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names)

    return kept.mapInArrow(score, schema)
