"""Personal data in texts: fixed formats, and identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers are recognised by
format.  They are also the seeds of a bootstrap: the words before them form
patterns, patterns and the identifiers that follow them form a graph, and a few
rounds of scoring pass confidence from known identifiers to patterns and on to
other identifiers.  Patterns that mostly lead to one kind then mark identifiers
of that kind that no format covers.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.spans import let, match_spans, replace_spans
from linewise.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Formats.  A match starts at the first character that could belong to it, so
#: possessive repeats and the checks before them only save time.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A quick test that texts with a match of the format pass.
HINTS = {"email": "@", "ip": "[0-9][.]", "card": "[0-9]", "phone": "[+]"}
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
#: A word and the identifier after it: a phone number, or a word with digits.
MENTION = r"(?<!\S)\S{1,40}+[\x20\t]{1,3}+(?:\+[0-9][\x20().0-9-]{6,24}[0-9]|(?=\S*?[0-9])\S{5,}+)"
MENTION_PARTS = r"^(\S+)\s+([^A-Za-z0-9+]*)(.*[A-Za-z0-9])"
#: The word before a known identifier, at the end of the text that leads to it.
LEAD = r"(?<!\S)([^\s\x00]{1,40})[\x20\t]{1,3}[^\sA-Za-z0-9+\x00]*$"
LEAD_LENGTH = 60
#: Digits of an identifier that no format covers.
MIN_DIGITS = 5

ROUNDS = 3
MIN_CONFIDENCE = 0.8
#: Known identifiers that a word needs, however large the corpus.
MIN_SUPPORT = 5
#: Trusted words that travel with the plan, about 50 bytes each.
LOOKUP_WORDS = 50_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    values = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)),
        lambda c, i: (c.cast("int") * (1 + i % 2)) % 10 + F.floor(c.cast("int") * (1 + i % 2) / 10).cast("int"),
    )
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's format is one: number of digits, checksum, range."""
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        return let(_digits(value), lambda d: F.length(d).between(14, 19) & _passes_luhn(d))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def format_spans(text: Column) -> Column:
    """Personal data of known format: array<struct<start, kind_no, end>> in order."""

    def of(kind: str) -> Column:
        hinted = F.when(text.rlike(HINTS[kind]), text)  # null, and so without matches, if not
        return F.filter(match_spans(hinted, FORMATS[kind]), lambda s: is_valid(kind, s["value"]))

    return F.array_sort(F.concat(*(_numbered(of(kind), kind) for kind in KINDS)))


def _numbered(spans: Column, kind: str) -> Column:
    number = F.lit(KINDS.index(kind)).alias("kind_no")
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), number, s["end"].alias("end")))


def _mentions(text: Column) -> Column:
    """Words with digits and the word before each: array<struct<context, value, start, end>>."""

    def parts(span: Column) -> Column:
        part = [F.regexp_extract(span["value"], MENTION_PARTS, i) for i in (1, 2, 3)]
        skipped = F.length(F.regexp_extract(span["value"], r"^\S+\s+[^A-Za-z0-9+]*", 0))
        return F.struct(
            F.lower(part[0]).alias("context"),
            part[2].alias("value"),
            (span["start"] + skipped).alias("start"),
            (span["start"] + skipped + F.length(part[2])).alias("end"),
        )

    found = F.transform(match_spans(F.when(text.rlike("[0-9]"), text), MENTION), parts)
    return F.filter(found, lambda m: F.length(_digits(m["value"])) >= MIN_DIGITS)


def _seeds(text: Column) -> Column:
    """Personal data of known format with the word before: array<struct<context, value, kind>>."""

    def of(kind: str) -> Column:
        hinted = F.when(text.rlike(HINTS[kind]), text)

        def led(found: Column) -> Column:
            # The mark stands for the match before, which is no word of its own.
            gaps = F.transform(
                F.split(hinted, FORMATS[kind], -1),
                lambda gap, i: F.right(F.when(i > 0, F.concat(F.lit("\0"), gap)).otherwise(gap), F.lit(LEAD_LENGTH)),
            )
            return F.zip_with(
                F.slice(gaps, F.lit(1), F.size(found)),
                found,
                lambda gap, value: F.struct(
                    F.lower(F.regexp_extract(gap, LEAD, 1)).alias("context"), value.alias("value"), F.lit(kind).alias("kind")
                ),
            )

        found = F.regexp_extract_all(hinted, F.lit(FORMATS[kind]), F.lit(0))
        seeds = let(found, lambda found: F.when(F.size(found) > 0, led(found)))
        return F.coalesce(
            F.filter(seeds, lambda s: (s["context"] != "") & is_valid(kind, s["value"])),
            F.array().cast("array<struct<context:string,value:string,kind:string>>"),
        )

    return F.concat(*map(of, KINDS))


def trusted_words(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Words that, standing before an identifier, tell its kind: context, kind and score.

    Every distinct pair of a word and the identifier after it is an edge.  In
    each round a word's confidence in a kind is the mean score of its
    identifiers, and identifiers take the confidence of the best word that is
    trusted.  Words need ``MIN_SUPPORT`` known identifiers and ``MIN_CONFIDENCE``.
    """
    none = F.lit(None).cast("string").alias("kind")
    ends = r"^[^A-Za-z0-9+]+|[^A-Za-z0-9]+$"
    text = docs.select("text")
    seen = text.select(F.explode(_seeds(F.col("text"))).alias("m")).select(
        "m.context", F.regexp_replace("m.value", ends, "").alias("value"), "m.kind"
    )
    unseen = text.select(F.explode(_mentions(F.col("text"))).alias("m")).select("m.context", "m.value", none)
    edges = seen.unionByName(unseen).groupBy("context", "value").agg(F.max("kind").alias("kind")).checkpoint()
    sizes = edges.groupBy("context").agg(F.count("*").alias("n"))
    known = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    for _ in range(rounds):
        trusted = (
            edges.select("context", "value")
            .join(known, "value")
            .groupBy("context", "kind")
            .agg(F.sum("score").alias("total"))
            .where(F.col("total") >= MIN_SUPPORT)
            .join(sizes, "context")
            .select("context", "kind", (F.col("total") / F.col("n")).alias("score"))
            .where(F.col("score") >= MIN_CONFIDENCE)
            .checkpoint()
        )
        if trusted.isEmpty():
            break
        led = edges.select("context", "value").join(trusted, "context").select("value", "kind", "score")
        known = known.unionByName(led).groupBy("value", "kind").agg(F.max("score").alias("score")).checkpoint()
    return trusted


def learn_patterns(docs: DataFrame, rounds: int = ROUNDS) -> dict[str, list[str]]:
    """The words of ``trusted_words`` by kind, to look at for small corpora."""
    rows = trusted_words(docs, rounds).orderBy("kind", "context").collect()
    return {k: [r["context"] for r in rows if r["kind"] == k] for k in KINDS} if rows else {}


def _with_lookup(docs: DataFrame, trusted: DataFrame) -> tuple[DataFrame, Callable[[Column], Column]]:
    """``docs`` and a function from a word to the kinds it tells, array<int>.

    ``docs`` has ``mentions``.  Up to ``LOOKUP_WORDS`` trusted words are part of
    the plan, as a table of slots by hash, so that no document moves.  Beyond
    that the words are joined, once for all documents with the same ones.
    """
    kind_no = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    words = trusted.select("context", kind_no.alias("kind_no"))
    n = words.count()

    def kinds(told: Column, context: Column) -> Column:
        return F.transform(F.filter(told, lambda t: t["context"] == context), lambda t: t["kind_no"])

    if n <= LOOKUP_WORDS:
        slots: list[list[dict]] = [[] for _ in range(n)]
        for r in words.withColumn("slot", F.pmod(F.xxhash64("context"), F.lit(n))).collect():
            slots[r["slot"]].append({"context": r["context"], "kind_no": r["kind_no"]})
        table = F.from_json(F.lit(json.dumps(slots)), "array<array<struct<context:string,kind_no:int>>>")
        return docs, lambda context: kinds(F.get(table, F.pmod(F.xxhash64(context), F.lit(n))), context)
    own = F.array_sort(F.array_distinct(F.col("mentions")["context"]))
    key = F.when(F.size("mentions") > 0, F.md5(F.to_json(own)))
    keyed = docs.withColumns({"_key": F.coalesce(key, F.monotonically_increasing_id().cast("string"))})
    told = (
        keyed.where(F.size("mentions") > 0)
        .select("_key", F.explode(own).alias("context"))
        .distinct()
        .join(words, "context")
        .groupBy("_key")
        .agg(F.collect_set(F.struct("context", "kind_no")).alias("_told"))
    )
    return keyed.join(told, "_key", "left").drop("_key"), lambda context: kinds(F.col("_told"), context)


def context_spans(mentions: Column, known: Column, kinds: Callable[[Column], Column]) -> Column:
    """Identifiers whose word before tells a kind and that overlap no span of ``known``."""

    def of(mention: Column) -> Column:
        return F.transform(
            F.coalesce(kinds(mention["context"]), F.array().cast("array<int>")),
            lambda k: F.struct(mention["start"].alias("start"), k.alias("kind_no"), mention["end"].alias("end")),
        )

    return F.filter(
        F.flatten(F.transform(mentions, of)),
        lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])),
    )


def _with_spans(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with ``known`` and ``found``, the spans by format and all spans."""
    trusted = trusted_words(docs.select(text.alias("text")))
    known = docs.withColumn("known", format_spans(text))
    if trusted.isEmpty():
        return known.withColumn("found", F.col("known"))
    placed = F.transform(_mentions(text), lambda m: F.struct(m["context"], m["start"], m["end"]))
    looked, kinds = _with_lookup(known.withColumn("mentions", F.coalesce(placed, F.array())), trusted)
    found = F.array_sort(F.concat("known", context_spans(F.col("mentions"), F.col("known"), kinds)))
    return looked.withColumn("found", found)


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"].cast("string"), s["end"].cast("string"))
        ),
        ",",
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document of ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, ``known`` with the spans of known
    format and ``found`` with those and the ones found by context, both
    array<struct<start, kind_no, end>> in order, positions in code points and
    kind_no the place in ``KINDS``.  Null and empty texts have none.
    """
    return _with_spans(docs.select("doc_id", "text"), F.coalesce("text", F.lit(""))).select("doc_id", "known", "found")


def redact(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced by its kind, such as ``<EMAIL>``.

    All spans are found in the text as it was, and spans that overlap are
    replaced together, so that no character of any is left.  All columns are
    kept and only ``text`` changes; null texts stay null.
    """
    marks = F.array(*(F.lit(f"<{kind.upper()}>") for kind in KINDS))
    whole = docs.select(F.struct("*").alias("doc"))  # whatever its columns are called
    found = _with_spans(whole, F.col("doc.text"))
    marked = F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(marks, s["kind_no"]).alias("mark")))
    text = replace_spans(F.col("doc.text"), marked)
    return found.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and list the personal data of the documents table."""
    found = find_personal_data(read_table(spark, base_dir, "documents", ["doc_id", "text"]))

    def number_of(kind: str) -> Column:
        own = F.filter("known", lambda s: s["kind_no"] == KINDS.index(kind))
        return F.size(own).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number_of, KINDS), F.sha2(_listed(F.col("known")), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans")
    )
