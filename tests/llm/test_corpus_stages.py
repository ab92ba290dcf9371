"""The corpus stages on documents whose columns are named like those that operators add."""

from __future__ import annotations

import random

import corpus_pipeline


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))


def test_stages_keep_other_columns_and_drop_what_they_should(spark, tmp_path):
    shared = words(900, 60)
    # Made-up texts: good ones are prose-like random words, bad ones repeat one advert.
    texts = {i: words(i, 80) for i in range(20)} | {i: f"buy now {i} " * 60 for i in range(20, 40)}
    texts |= {50: texts[3], 51: texts[4] + " end", 52: f"{words(52, 50)} {shared}", 53: f"{words(53, 50)} {shared} é", 54: None, 55: ""}
    rows = [(i, t, i + 0.5, f"k{i}", i, -i, None if t is None else len(t)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, kept string, n_bytes long, n_removed long, n_chars int")
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(40)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    good = corpus_pipeline.good_documents(spark, docs, str(tmp_path))
    assert good.columns == docs.columns
    stay = {r.doc_id for r in good.collect()}
    assert stay >= {*range(20), 50, 51, 52, 53} and not stay & set(range(20, 40))

    single = corpus_pipeline.distinct_documents(spark, docs.where("doc_id < 20 or doc_id >= 50"), str(tmp_path))
    assert single.columns == docs.columns
    assert {r.doc_id for r in single.collect()} == {*range(20), 52, 53, 54, 55}

    cut = corpus_pipeline.without_repeats(spark, single, str(tmp_path))
    assert cut.columns == docs.columns
    found = {r.doc_id: r for r in cut.collect()}
    for i, r in found.items():
        expected = f"{words(53, 50)} é" if i == 53 else texts[i]
        if i == 53:  # the blank on one side of the passage is repeated too
            assert r.text.replace(" ", "") == expected.replace(" ", "")
        else:
            assert r.text == expected
        assert (r.score, r.kept, r.n_bytes, r.n_removed) == (i + 0.5, f"k{i}", i, -i)
        assert r.n_chars == (None if r.text is None else len(r.text))

    packed = corpus_pipeline.training_sequences(spark, cut.drop("n_chars"), str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(found)
