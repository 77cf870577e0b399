"""Parts of long benchmark items, and short items."""

from __future__ import annotations

import random

from linewise.llm import decontamination


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghiklmnoprstu") for _ in range(5)) for _ in range(n))


def test_partial_quotes_and_short_items_are_found():
    item = words(1, 60)
    short = {2: "What is 7 + 5?", 3: "Oslo", 4: words(2, 7), 5: "Oslo"}
    items = [(1, item), *short.items()]
    index = decontamination.Index.of([(i, decontamination.letters(t)) for i, t in items])
    for at in range(0, 200, 7):
        quote = item[at : at + 97]  # at least 80 letters
        found = index.matches([words(3, 50), f"{words(4, 50)} {quote}. {words(5, 50)}", None])
        assert [list(items) for items in found] == [[], [1], []]
    texts = ["so, what is 7+5", "in Oslo.", "Oslofjord", words(2, 7) + "!", words(2, 6), "xOslo", "what is 7 + 55", "oslo"]
    assert index.matches(texts) == [{2: 0}, {3: 0, 5: 0}, {}, {4: 0}, {}, {}, {}, {3: 0, 5: 0}]
    only_short = decontamination.Index.of([(3, decontamination.letters("Oslo"))])
    assert only_short.matches(["Oslo", ""]) == [{3: 0}, {}]


def test_a_common_word_is_no_evidence(spark):
    docs = spark.createDataFrame([(1, "Yes, it rains."), (2, None), (3, f"So: {words(2, 7)}!")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Yes"), (2, words(2, 7))], "item_id long, text string")
    found = decontamination.find_passages(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 2)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {1, 2}
    every = decontamination.drop_contaminated(docs, items, evidence_letters=1)
    assert {r.doc_id for r in every.collect()} == {2}


def test_long_texts_and_rare_letters():
    item = words(8, 30)
    rare = "".join(chr(0x20000 + ord(c)) for c in item)
    index = decontamination.Index.of([(1, decontamination.letters(item)), (2, decontamination.letters(rare))])
    assert index.matches([f"{words(9, 60_000)} {item} {words(10, 9)}", rare, words(11, 50)]) == [{1: 0}, {2: 0}, {}]
