"""Leaked credentials in texts, with a random forest that removes false findings.

Every long run of key characters is a finding, and so is every value assigned to
a credential's name, whatever its length and characters.  Most are words, numbers,
paths or references to a value kept elsewhere.  A forest trained on labelled findings tells them from keys and tokens
by their length, character transitions, dictionary coverage, path parts and
neighbouring words.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log2

import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.quality_rules import COMMON_WORDS
from linewise.sources.tables import read_table

#: A run of key characters; "=" only pads its end, so a name before it stays out.
KEY = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
CREDENTIAL = re.compile(r"key|token|secret|passw|pwd|credential|auth|bearer", re.I)
#: A credential's name and the sign that assigns a value to it.
NAMED = (
    r"(?:key(?!word|board|note)|token(?!s|i[sz])|secret(?!ar)|passw|passphrase|pwd|credential|auth(?!or))"
    r"[\w-]{0,60}[\"']?\]?\s{0,9}(?::=|=>|=|:)\s{0,9}"
)
ASSIGNMENT = re.compile(NAMED + r"""(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|([^\s"'&]+))""", re.I)
ASSIGNED = re.compile(NAMED + r"[\"']?$", re.I)
#: Names that hold nothing but credentials; a "key" may also be that of a table.
SURE_NAME = re.compile(r"passw|passphrase|pwd|secret|credential|token|(?:api|access|private|auth|encryption|signing)[_-]?key", re.I)
#: Values that only say where the credential is, or that there is none.
REFERENCE = re.compile(r"[$%<{*].*|(?:null|none|nil|true|false|undefined)|[A-Za-z_][\w.]*[(\[].*", re.I | re.S)
#: Letter groups that make up most words, for texts beyond the common words.
SYLLABLES = re.compile(
    r"ing|tion|ment|the|and|ent|ion|ver|con|pre|pro|ter|tre|eau|eux|oi|ou|sch|ich|ein|heit|keit|ung|aci|ado|mente|"
    + "|".join(sorted((w for w in COMMON_WORDS if w.isascii() and len(w) > 2), key=len, reverse=True))
)
#: Characters looked at on either side for neighbouring words.
NEAR = 40
FEATURES = (
    "length digits upper transitions variety entropy words slashes extension named_before named_after assigned quoted"
).split()
#: Labelled findings of each kind used for training at most, the first by hash.
TRAINING_FINDINGS = 2000
TREES, DEPTH, SEED = 20, 5, 11


def describe(text: str, start: int, end: int) -> tuple[float, ...]:
    """Features of the finding ``text[start:end]``, in the order of ``FEATURES``."""
    value = text[start:end]
    before, after = text[max(0, start - NEAR) : start], text[end : end + NEAR]
    n = len(value)
    kinds = [0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in value]
    counts = Counter(value)
    covered = sum(m.end() - m.start() for m in SYLLABLES.finditer(value.lower()))
    return (
        float(n),
        kinds.count(0) / n,
        kinds.count(2) / n,
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
        len(counts) / n,
        -sum(k / n * log2(k / n) for k in counts.values()),
        covered / n,
        float(value.count("/")),
        float(bool(re.match(r"\.[a-z]{1,5}\b", after))),
        float(bool(CREDENTIAL.search(before))),
        float(bool(CREDENTIAL.search(after))),
        float(bool(re.search(r"[=:]\s*[\"']?$", before))),
        float(before[-1:] in "\"'" and after[:1] in "\"'" and bool(before) and bool(after)),
    )


def signature_label(text: str, start: int, end: int) -> float | None:
    """A sure label of a finding: 1 for a value with digits assigned to a credential's
    name or of a known issuer's form, 0 for words, numbers, paths and references, else None."""
    value, before = text[start:end], text[max(0, start - 2 * NEAR) : start]
    if re.match(r"(?:AKIA|ASIA)[0-9A-Z]{16}$|gh[pousr]_\w{36}$|sk_live_\w{20,}|xox[abp]-", value):
        return 1.0
    quoted = before[-1:] in ("'", '"')
    assigned = ASSIGNED.search(before)
    if assigned and not quoted and REFERENCE.fullmatch(value):
        return 0.0
    if assigned and re.search("[0-9]", value) and (len(value) >= 20 or SURE_NAME.search(before, max(0, assigned.start() - 10))):
        return 1.0
    if assigned and (quoted or before[-1:] == "="):
        return None  # a password may well be a plain word
    if value.isalpha() or value.isdigit() or re.fullmatch(r"[a-z_/-]+|[A-Z_-]+", value):
        return 0.0
    return None


def candidates(text: str) -> list[tuple[int, int]]:
    """Places (start, end) of assigned values, and of runs of key characters outside them."""
    places = []
    for m in ASSIGNMENT.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:  # without quotes, marks at the end belong to the sentence
            end = start + len(m[3].rstrip(".,;:)]}>"))
        if end > start:
            places.append((start, end))
    runs, at = [], 0
    for m in KEY.finditer(text):
        while at < len(places) and places[at][1] <= m.start():
            at += 1
        if at == len(places) or places[at][0] >= m.end():
            runs.append(m.span())
    return sorted(places + runs)


def findings(docs: DataFrame) -> DataFrame:
    """Every finding in ``docs`` (doc_id, text): doc_id, start, end, label, features."""

    @F.pandas_udf("array<struct<start:bigint,end:bigint,label:double,features:array<double>>>")
    def found(texts: pd.Series) -> pd.Series:
        def of(text: str | None) -> list[dict]:
            return [
                {
                    "start": start,
                    "end": end,
                    "label": signature_label(text, start, end),
                    "features": describe(text, start, end),
                }
                for start, end in candidates(text or "")
            ]

        return pd.Series([of(text) for text in texts], dtype=object)

    return docs.select("doc_id", F.inline(found("text")))


def find_secrets(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Findings that the forest takes for credentials.

    Takes doc_id and text.  Returns doc_id, start and end (code points, end
    exclusive) and probability, one row per credential.  Null and empty texts
    have none.  The forest learns from findings with a sure label; where they
    are all of one kind, that label is the answer and unsure findings are kept.
    """
    every = findings(docs).checkpoint()
    sure = every.where("label is not null")
    parts = [
        sure.where(F.col("label") == label)
        .orderBy(F.xxhash64("features"), "doc_id", "start")
        .limit(TRAINING_FINDINGS)
        for label in (0.0, 1.0)
    ]
    if any(part.isEmpty() for part in parts):
        kept = every.withColumn("probability", F.coalesce("label", F.lit(0.5)))
        return kept.where(F.col("probability") >= threshold).drop("label", "features")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="vector")

    def vectors(rows: DataFrame) -> DataFrame:
        named = {name: F.get("features", F.lit(i)) for i, name in enumerate(FEATURES)}
        return assembler.transform(rows.withColumns(named)).drop("features", *FEATURES)

    forest = RandomForestClassifier(
        featuresCol="vector", labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=SEED
    )
    model = forest.fit(vectors(parts[0].unionByName(parts[1]).checkpoint()))
    scored = model.transform(vectors(every)).withColumn(
        "probability", F.get(vector_to_array("probability"), F.lit(1))
    )
    return scored.select("doc_id", "start", "end", "probability").where(F.col("probability") >= threshold)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in the documents table."""
    return find_secrets(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
