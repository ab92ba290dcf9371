"""Quality scores of texts that all open alike. All texts are made up."""

from __future__ import annotations

import random

from tidypanel.llm import quality


def test_texts_with_a_common_opening_are_told_apart(spark):
    pick = random.Random(8)
    opening = "Welcome to our pages, where you find the news of the day and all that our readers have to say about it. Enjoy your visit here! "
    words = [["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(400)] for _ in range(2)]
    rows = [(i, opening * 2 + " ".join(pick.choices(words[i % 2], k=60)), i % 2) for i in range(4400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(4)
    model = quality.fit_quality(table.where("doc_id < 4000"))
    judged = quality.score_quality(table.where("doc_id >= 4000"), model).collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in judged) >= 0.98 * len(judged)
