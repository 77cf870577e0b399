"""Texts without the common words of their language."""

from __future__ import annotations

from linewise.llm import quality_rules


def test_texts_without_common_words_are_rejected(spark):
    # Made up: plain sentences, and a keyword list with the same characters.
    plain = [" ".join(f"word{chr(97 + (i + j) % 23)}{chr(97 + j // 23)} the and" for j in range(40)) for i in range(12)]
    keywords = " ".join(f"word{chr(97 + j % 23)}{chr(97 + j // 23)} tha ent" for j in range(100))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*plain, keywords])], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in quality_rules.score_documents(docs).collect()}
    assert {i: r.kept for i, r in rows.items()} == {**dict.fromkeys(range(12), True), 12: False}
    assert rows[12].class_distance <= quality_rules.MAX_CLASS_DISTANCE and not rows[12].base_failed
