"""Employee names that department record files spell in several ways."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.text import field_at
from linewise.operators.aggregates import count_per_key
from linewise.operators.custom import udf_scalar
from linewise.operators.records import key_by
from linewise.plans.dept import with_fields
from linewise.sources.tables import read_table

#: Characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def match_key(name: str) -> str:
    """A name without case, accents and extra white space; letters that don't decompose stay."""
    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c) != "Mn")
    return WHITE_SPACE.sub(" ", plain.casefold()).strip(" ")


def name_spellings_job(lines: DataFrame) -> DataFrame:
    """name, match_key, n and proposed of every name that has another spelling.

    ``proposed`` is the spelling with the most lines, the first in code point
    order if several have.  Lines are counted per name first, so the matching
    sees every distinct name once.
    """
    counts = count_per_key(key_by(with_fields(lines, "drop"), {"name": field_at("value", 1, checked=True)}), ["name"])
    keyed = counts.withColumn("match_key", udf_scalar(match_key, "string", vectorized=False)("name")).where("match_key != ''")
    groups = keyed.groupBy("match_key").agg(
        F.count(F.lit(1)).alias("spellings"), F.min_by("name", F.struct(-F.col("n"), "name")).alias("proposed")
    )
    return keyed.join(groups.where("spellings > 1"), "match_key").select("name", "match_key", "n", "proposed")


def dept_name_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names with several spellings in the department record files."""
    return name_spellings_job(read_table(spark, base_dir, "dept_lines", ["value"]))
