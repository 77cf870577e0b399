"""Rule-based quality verdicts from how far a text's make-up strays from its language.

Every text is counted once: its words, repeated lines and word windows, and
histograms of character classes, of common words, and of common against all other
words.  The references are the typical histograms of each language's documents:
the median share of every character class and of all common words, which odd
documents hardly move, and the mean share of every common word.  The character
classes of a rare language lean on those of the whole table, so that its few
documents aren't measured by themselves.  A text is kept if it passes the base
rules and its histograms lie close to the reference of its language, measured
by Jensen-Shannon distance.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.sources.tables import read_table

#: The most common function words of English, Spanish, French and German.
COMMON_WORDS = """
the of and to a in is it that was for on are with as be by this from or
de la que el en y los se del las un por con no una su para es al lo
le les des et du une est dans qui pas sur au ce il ne sont mais nous
der die und das von den mit dem ein nicht eine auf sich auch ist zu im für
""".split()
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_CLASS_DISTANCE = 0.15
MAX_WORD_DISTANCE = 0.75
#: Between the shares of common and other words.
MAX_SHARE_DISTANCE = 0.2
#: Common words a text needs before their spread says anything about it.
MIN_COMMON_WORDS = 20
#: Documents of a language that weigh as much in its reference as the whole table does.
EQUAL_WEIGHT_DOCUMENTS = 20

#: Byte classes: 0 lower case, 1 upper case, 2 digits, 3 white space, 4 sentence
#: punctuation, 5 other ASCII, 6 and 7 first and later bytes of other characters.
#: The histogram counts digits with the lower-case letters, since a number or a
#: key in a short text says nothing about its quality.
N_CLASSES = 6


def _byte_classes() -> np.ndarray:
    classes = np.full(256, 5, np.uint8)
    classes[128:192] = 7  # the later bytes of a character
    classes[192:] = 6
    for i, members in enumerate(
        (range(97, 123), range(65, 91), range(48, 58), b" \t\n\v\f\r", b".,;:?'\"()-")
    ):
        classes[list(members)] = i
    return classes


BYTE_CLASSES = _byte_classes()


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure(text: str | None) -> tuple:
    """Counts and histograms of one text; a null text counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    classes = np.bincount(BYTE_CLASSES[np.frombuffer(data, np.uint8)], minlength=8)[:7]
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += bool(line.encode("utf-8", "replace").split())
        seen.add(line)
    spread = Counter(data.lower().split())
    return (
        len(words),
        len(text) - int(classes[3]),
        sum(map(text.count, SYMBOLS)),
        repeated_lines,
        repeated_words(words),
        [int(classes[0] + classes[2]), *classes[[1, 3, 4, 5, 6]].tolist()],
        [spread[word] for word in (w.encode() for w in COMMON_WORDS)],
    )


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "classes array<long>, common array<long>"
)


def _measures(texts: pd.Series) -> pd.DataFrame:
    names = [field.split()[0] for field in MEASURES.split(", ")]
    return pd.DataFrame([measure(text) for text in texts], columns=names)


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.transform(counts, lambda n: n / F.greatest(total, F.lit(1)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance between two share histograms, from 0 (alike) to 1 (nothing shared)."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    total = F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _typical_classes() -> Column:
    return F.array(*(F.percentile_approx(F.get("classes", F.lit(i)), 0.5) for i in range(N_CLASSES)))


def _lean(own: Column, whole: Column, n: Column) -> Column:
    """The classes of a language of ``n`` documents, drawn towards those of the whole table.

    The fewer documents, the stronger the pull.  Letters count together in the
    whole table's shares and divide between plain and other ones as in the
    language itself, since that depends on its script alone.
    """
    plain, other = F.get(own, F.lit(0)), F.get(own, F.lit(N_CLASSES - 1))
    letters = F.get(whole, F.lit(0)) + F.get(whole, F.lit(N_CLASSES - 1))
    part = F.when(plain + other > 0, plain / (plain + other)).otherwise(1.0)
    adapted = F.array(
        letters * part, *(F.get(whole, F.lit(i)) for i in range(1, N_CLASSES - 1)), letters * (1 - part)
    )
    weight = n / (n + EQUAL_WEIGHT_DOCUMENTS)
    return F.zip_with(own, adapted, lambda a, b: weight * a + (1 - weight) * b)


def score_documents(docs: DataFrame) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text, lang).

    Returns one row per input row: doc_id, the counts, base_failed, the three
    distances and kept.  Null and empty texts have no words and fail the base
    rules.  Documents without a language share one reference.  Texts with
    fewer than ``MIN_COMMON_WORDS`` common words are not judged by how these
    spread, but every text is judged by how many of its words are common.
    Long enough documents weigh the same in a reference, whatever their length.
    """
    counts = F.pandas_udf(_measures, MEASURES)
    measured = docs.select("doc_id", "lang", counts("text").alias("m")).select(
        "doc_id", "lang", "m.*"
    )
    measured = (
        measured.withColumn("n_common", F.aggregate("common", F.lit(0).cast("long"), lambda a, b: a + b))
        .withColumn("classes", _shares(F.col("classes")))
        .withColumn("common", _shares(F.col("common")))
        .withColumn("common_share", F.col("n_common") / F.greatest("n_words", F.lit(1)))
        .checkpoint()
    )
    sized = measured.where(F.col("n_words") >= MIN_WORDS)
    reference = sized.groupBy(F.col("lang").alias("_lang")).agg(
        F.count("*").alias("_n"),
        _typical_classes().alias("_own_classes"),
        F.array(
            *(
                F.avg(F.when(F.col("n_common") > 0, F.get("common", F.lit(i))))
                for i in range(len(COMMON_WORDS))
            )
        ).alias("_common"),
        F.percentile_approx("common_share", 0.5).alias("_common_share"),
    )
    whole = F.array(*(F.lit(share).cast("double") for share in sized.agg(_typical_classes()).first()[0]))
    reference = reference.withColumn("_classes", _lean(F.col("_own_classes"), whole, F.col("_n")))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )

    def with_rest(share: str) -> Column:
        return F.array(F.col(share), 1 - F.col(share))

    return (
        measured.join(reference, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("class_distance", jensen_shannon(F.col("classes"), F.col("_classes")))
        .withColumn(
            "word_distance",
            F.when(
                F.col("n_common") >= MIN_COMMON_WORDS,
                jensen_shannon(F.col("common"), F.col("_common")),
            ),
        )
        .withColumn("share_distance", jensen_shannon(with_rest("common_share"), with_rest("_common_share")))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed",
            (
                ~F.col("base_failed")
                & (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE)
                & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
                & (F.coalesce("share_distance", F.lit(0.0)) <= MAX_SHARE_DISTANCE)
            ).alias("kept"),
            "class_distance", "word_distance", "share_distance",
        )
    )


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality rules over the documents table."""
    return score_documents(read_table(spark, base_dir, "documents", ["doc_id", "text", "lang"]))
