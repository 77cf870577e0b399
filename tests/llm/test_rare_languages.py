"""Quality rules for languages with few documents."""

from __future__ import annotations

import random

from linewise.llm import quality_rules


def sentences(seed, letters):
    """Made-up sentences from the given letters."""
    pick = random.Random(seed)
    words = ["".join(pick.choice(letters) for _ in range(pick.randrange(3, 8))) for _ in range(90)]
    return " ".join(w.capitalize() + "," if i % 10 == 0 else w for i, w in enumerate(words)) + "."


def test_lone_documents_are_compared_with_the_whole_table(spark):
    latin, cyrillic = "abcdefghiklmnoprstu", "абвгдежзиклмнопрсту"
    texts = [(i, sentences(i, latin), "es") for i in range(30)]
    texts += [
        (90, sentences(90, latin), "it"),
        (91, sentences(91, cyrillic), "ru"),
        (92, sentences(92, "#%&*+=/<>"), "en"),
        (93, sentences(93, "#%&*+=/<>"), None),
        (94, None, "fr"),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality_rules.score_documents(docs).collect()}
    assert kept == {**dict.fromkeys(range(30), True), 90: True, 91: True, 92: False, 93: False, 94: False}
