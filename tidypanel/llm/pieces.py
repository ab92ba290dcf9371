"""Encoding and decoding with a SentencePiece byte-pair model.

Such a model merges neighbouring pieces by priority. Two facts make a left-to-right encoder
possible: a sequence of pieces is the model's encoding exactly if each neighbouring pair is
what the merges make of the pair's own text, and each prefix of a text therefore has a single
possible last piece. The encoder fills a table with that piece for every prefix: an automaton
lists the pieces that end there, and a pair test finds the one that fits the table's entry at
its start. The ids are then read from the end of the table backwards.

No piece holds a word separator after another character, so the stretches between separators
are encoded one by one, and each task remembers those it has met.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SEPARATOR = "\N{LOWER ONE EIGHTH BLOCK}"
#: Stretches and pairs of pieces that a task remembers at most; beyond that it starts anew.
MEMORY = 500_000
PAIR_MEMORY = 2_000_000
_STRETCH = re.compile(f"{SEPARATOR}+[^{SEPARATOR}]*")


class PieceModel:
    """Pieces and priorities of a model file, small enough to send to every task."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.priority = {
            self.pieces[i]: (model.get_score(i), i)
            for i in ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        }
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end_id = model.eos_id()


class Encoder:
    """Encodes and decodes texts; holds the automaton and the tables of one task."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.ids = {piece: i for piece, (_, i) in model.priority.items()}
        self.bytes_of = {i: b for b, i in enumerate(model.byte_ids)}
        self.fits: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if self.merged(piece) == [piece]:  # others can't come out of the merges
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.stretches = _Memory(self._encode_stretch)

    def merged(self, text: str) -> list[str]:
        """The merges by definition: always the best pair, the leftmost of equals. Used on one
        or two pieces only."""
        parts = list(text)
        priority = self.model.priority
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                found = priority.get(parts[i] + parts[i + 1])
                if found is not None and (best is None or found[0] > best):
                    best, at = found[0], i
            if at < 0:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merges leave the two pieces apart when they are neighbours."""
        if len(self.fits) >= PAIR_MEMORY:
            self.fits.clear()
        pair = [self.model.pieces[left], self.model.pieces[right]]
        fit = self.fits[left << 32 | right] = self.merged("".join(pair)) == pair
        return fit

    def stretch_ids(self, text: str) -> list[int]:
        """Ids of a stretch: separators followed by other characters."""
        last = [-1] * (len(text) + 1)  # the last piece of each prefix
        known = self.fits.get
        for end, (piece, size) in self.automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            start = end - size
            if start:
                before = last[start]
                if before >= 0:
                    fit = known(before << 32 | piece)
                    if not (self.compatible(before, piece) if fit is None else fit):
                        continue
                elif text[start - 1] in self.ids:  # else it has no piece and never merges
                    continue
            last[end] = piece
        found: list[int] = []
        end = len(text)
        while end:
            piece = last[end]
            if piece < 0:
                end -= 1
                found.extend(self.model.byte_ids[b] for b in reversed(text[end].encode()))
            else:
                found.append(piece)
                end -= len(self.model.pieces[piece])
        found.reverse()
        return found

    def pieces_text(self, ids: list[int]) -> str:
        """Text of the ids with separators as spaces; bytes that are no UTF-8 become U+FFFD."""
        parts: list[str] = []
        run = bytearray()
        for i in ids:
            byte = self.bytes_of.get(i)
            if byte is not None:
                run.append(byte)
                continue
            if run:
                parts.append(_text_of(bytes(run)))
                run.clear()
            parts.append(self.model.pieces[i])
        if run:
            parts.append(_text_of(bytes(run)))
        return "".join(parts).replace(SEPARATOR, " ")

    def _encode_stretch(self, rest: str) -> tuple[str, str]:
        ids = self.stretch_ids(SEPARATOR + rest)
        return " ".join(map(str, ids)), self.pieces_text(ids)

    def _stretches(self, text: str) -> list[str]:
        """Stretches of the text without their first separator."""
        if SEPARATOR not in text and "  " not in text and text[:1] != " " and text[-1:] != " ":
            return text.split(" ")
        marked = SEPARATOR + text.replace(" ", SEPARATOR)
        return [s[1:] for s in _STRETCH.findall(marked)]

    def encode(self, text: str) -> list[int]:
        """Ids of ``text`` followed by the end id."""
        return [int(i) for i in self.encode_text(text)[0].split()]

    def encode_text(self, text: str) -> tuple[str, str]:
        """The ids of ``text`` and the end id joined by spaces, and the text they decode to."""
        if not text:
            return str(self.model.end_id), ""
        parts = self._stretches(text)
        ids, decoded = zip(*map(self.stretches.__getitem__, parts))
        return f"{' '.join(ids)} {self.model.end_id}", "".join(decoded)[1:]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; the end id and the first word's separator give none."""
        return self.pieces_text([i for i in ids if i != self.model.end_id])[1:]


class _Memory(dict):
    """Remembers what ``make`` returned, up to MEMORY entries."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> tuple[str, str]:
        value = self.make(key)
        if len(self) >= MEMORY:
            self.clear()
        if len(key) < 100:
            self[key] = value
        return value


#: The encoder of this worker process. It outlives a task, and with it what it remembers.
_own: dict[str, Encoder] = {}


def _encoder(model: PieceModel) -> Encoder:
    key = hashlib.sha256(repr((model.pieces, model.end_id)).encode()).hexdigest()
    if key not in _own:
        _own.clear()
        _own[key] = Encoder(model)
    return _own[key]


def _text_of(run: bytes) -> str:
    """UTF-8 text of ``run``, with one U+FFFD for each byte that belongs to no character."""
    text, at = [], 0
    while at < len(run):
        try:
            return "".join(text) + run[at:].decode()
        except UnicodeDecodeError as error:
            text.append(run[at : at + error.start].decode())
            text.append("�")
            at += error.start + 1
    return "".join(text)


def encode_documents(
    docs: DataFrame,
    model_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """One row per row of ``docs``: id, ``n_tokens`` (end id included), ``ids_sha256`` (of the
    decimal ids joined by one space), ``decoded_sha256`` (of the decoded text) and, if
    ``with_ids``, ``ids``.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names;
    only the calling process reads it. A null text is taken as empty and encodes to the end id
    alone. Repeated rows and null ids are kept; other columns are not read.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = PieceModel(path)
    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, n_tokens long, "
    schema += "ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            counts, id_hashes, text_hashes, ids = [], [], [], []
            for value in batch.column(1):
                joined, decoded = encoder.encode_text(value.as_py() or "")
                counts.append(joined.count(" ") + 1)
                id_hashes.append(hashlib.sha256(joined.encode()).hexdigest())
                text_hashes.append(hashlib.sha256(decoded.encode()).hexdigest())
                if with_ids:
                    ids.append([int(i) for i in joined.split()])
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_hashes, pa.string()), pa.array(text_hashes, pa.string())]
            names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(docs[id_col], docs[text_col]).mapInArrow(encode, schema)
