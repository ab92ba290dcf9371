"""Fill-in-the-middle training texts, cut from seekable compressed frames.

A text is stored as frames: stretches of whole lines, each compressed on its own with
zstandard, with the number of lines and characters up to its end. These counts alone tell in
which frames a text is to be cut; only those are decompressed and divided. All others move to
their new place as they are, since frames that follow each other are one zstandard stream.
Digests read the frames in order and never hold more than one of them.

The framed texts can be stored and cut again with another seed, without compressing them anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

#: Marks of the prefix, the suffix and the middle in an output.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
#: A frame ends with the first line that reaches this many characters.
FRAME_CHARS = 1 << 16
FRAMES = "array<struct<data: binary, lines: bigint, chars: bigint>>"

_compress = zstandard.ZstdCompressor(level=1).compress
_decompress = zstandard.ZstdDecompressor().decompress


def _line_count(text: str) -> int:
    """Lines of ``text``, each up to and with its line feed; the last one may lack it."""
    return text.count("\n") + (text[-1:] not in ("", "\n"))


def _frames(text: str, size: int) -> list[dict]:
    frames, start, lines = [], 0, 0
    while start < len(text):
        end = text.find("\n", start + size - 1) + 1 or len(text)
        part = text[start:end]
        lines += _line_count(part)
        frames.append({"data": _compress(part.encode()), "lines": lines, "chars": end})
        start = end
    return frames


def frame_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frame_chars: int = FRAME_CHARS) -> DataFrame:
    """One row per row of ``docs``: id, ``frames`` (compressed text, lines and characters up to
    the end of each frame) and ``marked``, whether the text already holds one of the MARKS.

    A null text is taken as empty and has no frames. Repeated rows and null ids are kept; other
    columns are not read. A line is never divided between frames.
    """
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, frames {FRAMES}, marked boolean"
    frame_type = pa.list_(pa.struct([("data", pa.binary()), ("lines", pa.int64()), ("chars", pa.int64())]))

    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frames, marked = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                frames.append(_frames(text, frame_chars))
                marked.append(any(mark in text for mark in MARKS))
            columns = [batch.column(0), pa.array(frames, frame_type), pa.array(marked, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "frames", "marked"])

    return docs.select(docs[id_col], docs[text_col]).mapInArrow(frame, schema)


def _cut(frames: list[dict], lines: int) -> tuple[list[bytes], list[bytes], int]:
    """The frames of the first ``lines`` lines, those of the rest, and the characters of the
    first part. Decompresses the one frame that is cut, if the cut is not at its edge."""
    before = {"lines": 0, "chars": 0}
    for i, frame in enumerate(frames):
        if lines == before["lines"]:
            return [f["data"] for f in frames[:i]], [f["data"] for f in frames[i:]], before["chars"]
        if lines < frame["lines"]:
            text = _decompress(frame["data"]).decode()
            rest = text.split("\n", lines - before["lines"])[-1]
            first = text[: len(text) - len(rest)]
            return (
                [*(f["data"] for f in frames[:i]), _compress(first.encode())],
                [_compress(rest.encode()), *(f["data"] for f in frames[i + 1 :])],
                before["chars"] + len(first),
            )
        before = frame
    return [f["data"] for f in frames], [], before["chars"]


def _sections(frames: list[dict], first: int, second: int) -> tuple[list[bytes], list[bytes], list[bytes], int, int]:
    """Frames of prefix, middle and suffix, and the characters of prefix and middle."""
    head, suffix, chars = _cut(frames, second)
    # The middle's end may have divided a frame, so the counts of the head's last one change.
    inner = [{**counts, "data": data} for data, counts in zip(head, frames)]
    if inner:
        inner[-1] |= {"lines": second, "chars": chars}
    prefix, middle, prefix_chars = _cut(inner, first)
    return prefix, middle, suffix, prefix_chars, chars - prefix_chars


def fill_in_middle(
    framed: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50, id_col: str = "doc_id"
) -> DataFrame:
    """Reorder framed texts for training a model to fill in their middle.

    ``framed`` comes from ``frame_texts``. One row per row: id, ``lines``, ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``, the frames of the new text in order:
    joined they are one zstandard stream, and each mark is a frame of its own. Forms are
    ``psm`` (<P>prefix<S>suffix<M>middle), ``spm`` (<S>suffix<P>prefix<M>middle) and ``plain``
    (the text as it is, character counts null): for ``100 - percent`` of the texts, empty ones
    and those that already hold a mark.

    Cuts and form depend on ``seed`` and the id alone, by SHA-256 of ``seed:id``, so they are the
    same in every run; rows without an id share those of an empty one. Any cut may fall on a
    text's ends, which leaves a part empty.
    """
    schema = f"`{id_col}` {framed.schema[id_col].dataType.simpleString()}, lines bigint, form string, "
    schema += "prefix_chars bigint, middle_chars bigint, output array<binary>"
    prefix_mark, suffix_mark, middle_mark = (_compress(mark.encode()) for mark in MARKS)

    def reorder(key: str, frames: list[dict], marked: bool) -> tuple:
        lines = frames[-1]["lines"] if frames else 0
        digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
        a, b, use, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        if not frames or marked or use % 100 >= percent:
            return lines, "plain", None, None, [f["data"] for f in frames]
        first, second = sorted((a % (lines + 1), b % (lines + 1)))
        prefix, middle, suffix, *chars = _sections(frames, first, second)
        if order % 100 < suffix_first_percent:
            return lines, "spm", *chars, [suffix_mark, *suffix, prefix_mark, *prefix, middle_mark, *middle]
        return lines, "psm", *chars, [prefix_mark, *prefix, suffix_mark, *suffix, middle_mark, *middle]

    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]
    names = [id_col, "lines", "form", "prefix_chars", "middle_chars", "output"]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, frames, marked in zip(*batch.columns):
                key = key.as_py()
                rows.append(reorder("" if key is None else str(key), frames.as_py(), marked.as_py()))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [()] * 5, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return framed.select(id_col, "frames", "marked").mapInArrow(transform, schema)


def restored_order(form: str, output: list[bytes]) -> list[bytes]:
    """The frames of the original text, from an output and its form alone."""
    if form == "plain":
        return output
    # The marks are short frames of their own, and no other frame holds one.
    marks = {}
    for i, frame in enumerate(output):
        if len(frame) < 20 and (text := _decompress(frame).decode()) in MARKS:
            marks[text] = i
    order = sorted(marks.values()) + [len(output)]
    part = {mark: output[at + 1 : order[order.index(at) + 1]] for mark, at in marks.items()}
    return part[PREFIX] + part[MIDDLE] + part[SUFFIX]


def _digest(frames: list[bytes]) -> str:
    digest = hashlib.sha256()
    for frame in frames:
        digest.update(_decompress(frame))
    return digest.hexdigest()


def with_digests(filled: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with ``output_sha256``, of the new text, and
    ``restored_sha256``, of the original text put together again from it, instead of
    ``output``. Both are lower-case hex digests of UTF-8."""
    kept = filled.drop("output")
    schema = StructType([*kept.schema, *(StructField(f"{name}_sha256", StringType()) for name in ("output", "restored"))])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, restored = [], []
            for form, output in zip(batch.column("form"), batch.column("output")):
                frames = output.as_py()
                made.append(_digest(frames))
                restored.append(_digest(restored_order(form.as_py(), frames)))
            columns = [batch.column(name) for name in schema.names[:-2]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(made, pa.string()), pa.array(restored, pa.string())], schema.names)

    return filled.mapInArrow(digests, schema)
