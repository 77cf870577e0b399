"""Words that tell the kind of the identifiers after them."""

from __future__ import annotations

from linewise.llm import personal_data


def redacted(docs):
    return {r.doc_id: r.text for r in personal_data.redact(docs).collect()}


def test_identifiers_with_few_digits_teach_words(spark):
    # Made-up addresses and card numbers, and account names that follow the same words.
    rows = [(i, f"write (user{chr(97 + i)}@example.com) from 10.0.0.{i} today") for i in range(9)]
    rows += [(20 + i, f"pay {card} now") for i, card in enumerate(
        ["4111 1111 1111 1111", "4012 8888 8888 1881", "4222 2222 2222 2220", "5555 5555 5555 4444", "5105 1051 0510 5100"]
    )]
    rows += [(50, "write u-55512 today"), (51, "from h55512 today"), (52, "pay 55512-77 now"), (53, "see 55512-77 now")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, told string, key int")
    words = {(r.context, r.kind) for r in personal_data.trusted_words(docs).collect()}
    assert words == {("write", "email"), ("from", "ip"), ("pay", "card")}
    found = {r.doc_id: [tuple(s) for s in r.found] for r in personal_data.find_personal_data(docs).collect()}
    assert [found[i] for i in range(50, 54)] == [[(6, 0, 13)], [(5, 1, 11)], [(4, 2, 12)], []]
    texts = redacted(docs)
    assert [texts[i] for i in range(50, 54)] == ["write <EMAIL> today", "from <IP> today", "pay <CARD> now", "see 55512-77 now"]
    assert personal_data.redact(docs).columns == docs.columns


def test_rare_words_are_trusted_in_large_corpora(spark):
    # Made-up phone numbers: 7,000 after a common word, 6 after a rare one.
    docs = spark.range(7000).selectExpr("id as doc_id", "concat('ring +1 212 555 ', lpad(id, 4, '0')) as text")
    rare = [(8000 + i, f"dial +1 313 555 {i:04d}") for i in range(6)] + [(9000, "dial 55512-99")]
    docs = docs.unionByName(spark.createDataFrame(rare, "doc_id long, text string"))
    assert redacted(docs)[9000] == "dial <PHONE>"


def told(spark):
    """Made-up phone numbers after several words, so that each of these tells a phone."""
    words = ["ring", "dial", "fax", "mobile"]
    rows = [(100 * k + i, f"{word} +1 212 555 {k}{i:03d}") for k, word in enumerate(words) for i in range(12)]
    return rows, words


def test_more_words_than_the_plan_holds(spark, monkeypatch):
    rows, words = told(spark)
    rows += [(1000 + i, f"x {word} 55512-{i} y {words[0]} 77712-9") for i, word in enumerate(words)]
    rows += [(2000, None), (2001, ""), (2002, "nothing here"), (1000, f"x {words[0]} 55512-0 y {words[0]} 77712-9")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def results():
        spans = sorted((r.doc_id, str(r.found)) for r in personal_data.find_personal_data(docs).collect())
        return spans, sorted((r.doc_id, r.text or "") for r in personal_data.redact(docs).collect())

    held = results()
    assert dict(held[1])[1003] == "x mobile <PHONE> y ring <PHONE>"
    monkeypatch.setattr(personal_data, "LOOKUP_WORDS", 2)
    assert results() == held


def test_long_identifiers_go_whole(spark):
    rows, _ = told(spark)
    long = "55512-" + "ab1" * 70
    docs = spark.createDataFrame([*rows, (1000, f"now ring {long}, please")], "doc_id long, text string")
    assert redacted(docs)[1000] == "now ring <PHONE>, please"


def test_no_character_of_a_span_is_left(spark):
    """Made-up texts in which the formats overlap, checked against cutting the spans out one by one."""
    texts = [
        "call +49 30.12.34.56 7890 now",
        "+49 123 4567890.x@example.com and 1.2.3.4@example.org",
        "ä🙂 +1 212 555 01234111 1111 1111 1111 1.1.1.1",
        "a@b.cd" + " 9.9.9.9 é" * 3000 + " +49 30 1234567",
        "x" * 999 + "🙂 a@b.cd " + "y" * 2000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.found for r in personal_data.find_personal_data(docs).collect()}
    found = redacted(docs)
    assert found[0] == "call <PHONE> now"
    for i, text in enumerate(texts):
        plain, at = "", 0
        for s in spans[i]:
            if s.start >= at:
                plain += text[at : s.start] + f"<{personal_data.KINDS[s.kind_no].upper()}>"
            at = max(at, s.end)
        assert found[i] == plain + text[at:]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(docs).count() == personal_data.redact(docs).count() == 0
