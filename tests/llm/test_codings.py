"""Byte-pair tokens, infilling texts and vector codes against a library and plain versions.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from tidypanel.llm import codes, infill, lengths, tokens

DOCS = "doc_id long, text string, ids string, frames int, label string"


def odd_texts() -> list[str | None]:
    pick = random.Random(3)
    signs = [*" '  stmdrevl\n\t\r abS12é!?.中　\x85😀", "'s", "'ll", "'re", "'ve", "  ", "\n\n"]
    mixed = ["".join(pick.choice(signs) for _ in range(pick.randint(1, 40))) for _ in range(3000)]
    lines = ["\n".join(str(pick.random()) for _ in range(pick.randint(1, 400))) + end for end in ("", "\n", "\n\n")]
    return [None, "", " ", "\n", "'", "a'", "one", "one", "x" * 3000, "ab" * 70000, "no <P> here\nat all", "<|endoftext|>", *mixed, *lines]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1, None) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, (None, "a\nb\nc", None, None, None)], DOCS).repartition(3)


def test_tokens_equal_the_library(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=lengths.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = dict(enumerate(odd_texts())) | {None: "a\nb\nc"}
    rows = tokens.decode_texts(tokens.encode_texts(docs)).collect()
    assert {r.doc_id: r.decoded for r in tokens.encode_texts(docs, decoded=True).collect()} == {r.doc_id: r.decoded for r in rows}
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
        ends = np.frombuffer(row.ends, "<u4").tolist()
        assert ends == np.cumsum([len(library.decode_single_token_bytes(i)) for i in ids]).tolist()


def test_words_do_not_depend_on_the_window(monkeypatch):
    codec = tokens.Codec(tokens.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    texts = [t or "" for t in odd_texts()][:1000]
    whole = codec.encode(texts)
    monkeypatch.setattr(tokens, "WINDOW", 5)
    assert codec.encode(texts[:9] + texts[10:]) == whole[:9] + whole[10:]


def plain_infill(key: str, text: str) -> tuple:
    """The same by cutting a list of lines."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    a, b, _, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in infill.MARKS):
        return len(units), "plain", None, None, text
    first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if order % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_chars", [1, 50, infill.FRAME_CHARS])
def test_infills_match_a_list_of_lines(docs, frame_chars):
    texts = dict(enumerate(odd_texts())) | {None: "a\nb\nc"}
    filled = infill.fill_in_middle(infill.frame_texts(docs, frame_chars=frame_chars)).persist()
    rows = {r.doc_id: r for r in infill.with_digests(filled).collect()}
    outputs = {r.doc_id: b"".join(map(infill._decompress, r.output)).decode() for r in filled.collect()}
    assert rows.keys() == texts.keys()
    for key, text in texts.items():
        row = rows[key]
        expected = plain_infill("" if key is None else str(key), text or "")
        assert (row.lines, row.form, row.prefix_chars, row.middle_chars, outputs[key]) == expected
        assert row.output_sha256 == hashlib.sha256(expected[-1].encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def plain_codes(rows: list[tuple]) -> dict:
    """Codes and errors with all distances in one array."""
    kept = sorted((i, np.floor(1024 * np.array(v, float)).astype(int), label) for i, v, label in rows)
    values = np.array([v for _, v, _ in kept]).reshape(len(kept), 4, -1)
    books = values[:256].copy()

    def nearest():
        distance = ((values[:, None] - books[None]) ** 2).sum(3)
        return distance.argmin(1), distance.min(1)

    for _ in range(4):
        index, _ = nearest()
        for part in range(4):
            for entry in set(index[:, part]):
                own = values[index[:, part] == entry, part]
                books[entry, part] = own.sum(0) // len(own)
    index, distance = nearest()
    numbers = ",".join(map(str, books.transpose(1, 0, 2).ravel()))
    errors = distance.sum(1)
    totals: dict = {}
    for (_, _, label), error in zip(kept, errors):
        totals[label] = totals.get(label, 0) + error
    return {
        i: (bytes(map(int, code)).hex(), error, totals[label], hashlib.sha256(numbers.encode()).hexdigest())
        for (i, _, label), code, error in zip(kept, index, errors)
    }


@pytest.mark.parametrize("size", [3, 900])
def test_vector_codes_match_plain_distances(spark, monkeypatch, size):
    random_ = np.random.default_rng(size)
    made = random_.standard_normal((size, 16)) / 4
    made[size // 2 :: 3] = made[0]
    rows = [(i * 7 % size if size % 7 else i, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(made)]
    bad = [(size, None, 1), (-1, [None] * 16, 1), (-2, [float("nan")] * 16, 1), (-3, [float("inf")] * 16, 1)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int").repartition(4)
    for most in (codes.BROADCAST_LABELS, 1):
        monkeypatch.setattr(codes, "BROADCAST_LABELS", most)
        found = {r.vec_id: tuple(r)[1:] for r in codes.compress_vectors(table).collect()}
        assert found == plain_codes(rows)


def test_codings_of_empty_tables(spark):
    nothing = spark.createDataFrame([], DOCS)
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert tokens.decode_texts(tokens.encode_texts(nothing)).count() == 0
    assert infill.with_digests(infill.fill_in_middle(infill.frame_texts(nothing))).count() == 0
    empty = codes.compress_vectors(none)
    assert empty.count() == 0 and empty.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
