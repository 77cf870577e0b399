"""Jobs over free-text lines: token counts, token rows and word frequencies.

Tokens are the pieces of a line between single spaces (U+0020) with Java
split semantics: two spaces in a row make an empty token, leading spaces make
empty tokens, trailing empty pieces are dropped.  So an empty line has one
token (the empty one), a line of only spaces has none, and tabs, no-break
spaces and carriage returns are ordinary characters inside tokens.

Counting tokens explodes nothing: each line gives its own count, so the total
and per-file counts are a projection and a partial aggregate over the scan.
Only the per-token jobs explode lines into tokens; the word frequency count
then aggregates partially per task before the shuffle, which keeps a very
common word from piling up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.functions.text import token_count, tokens
from linewise.operators.aggregates import count_per_key, sum_global
from linewise.operators.records import flat_map_tokens, with_token_count
from linewise.plans.publish import publish
from linewise.sources.paths import fresh_dir
from linewise.sources.tables import read_table


def total_token_count_job(lines: DataFrame, line: str = "value") -> DataFrame:
    """One row: n_tokens over all lines (0 for no lines) and line, its decimal text."""
    total = sum_global(lines.select(token_count(line).alias("_t")), "_t", "n_tokens")
    return total.withColumn("line", F.col("n_tokens").cast("string"))


def line_token_counts_job(lines: DataFrame) -> DataFrame:
    """line_id, n_tokens per line."""
    return with_token_count(lines).select("line_id", "n_tokens")


def token_rows_job(lines: DataFrame) -> DataFrame:
    """line_id, position, token: one row per token of every line."""
    return flat_map_tokens(lines, keep=("line_id",))


def token_frequencies_job(lines: DataFrame, line: str = "value") -> DataFrame:
    """token, n: occurrences of every distinct token, the empty token included."""
    exploded = lines.select(F.explode(tokens(line)).alias("token"))
    return count_per_key(exploded, ["token"])


def file_token_counts_job(lines: DataFrame) -> DataFrame:
    """source_file, n_lines, n_tokens per file: a constant one and the token count per line, summed per file."""
    per_line = lines.select(
        "source_file",
        F.lit(1).cast("bigint").alias("one"),
        token_count("value").cast("bigint").alias("tokens"),
    )
    return per_line.groupBy("source_file").agg(
        F.sum("one").alias("n_lines"), F.sum("tokens").alias("n_tokens")
    )


def _lines(spark: SparkSession, base_dir: str, columns) -> DataFrame:
    return read_table(spark, base_dir, "text_lines", list(columns))


def total_token_count(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total tokens of text_lines, also written as one text line in ``.txt`` shards."""
    out = out_dir or fresh_dir(spark, "total_token_count")
    return publish(total_token_count_job(_lines(spark, base_dir, ["value"])), out, "line", "shards")


def total_token_count_of_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Total tokens of any frame of lines (column ``value``), written as one ``.txt`` line."""
    return publish(total_token_count_job(lines), out_dir, "line", "single")


def line_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens per text line."""
    return line_token_counts_job(_lines(spark, base_dir, ["line_id", "value"]))


def token_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token of every text line."""
    return token_rows_job(_lines(spark, base_dir, ["line_id", "value"]))


def token_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each distinct token over all text lines."""
    return token_frequencies_job(_lines(spark, base_dir, ["value"]))


def file_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and tokens per note file."""
    return file_token_counts_job(_lines(spark, base_dir, ["source_file", "value"]))


KEYWORDS = 10


def file_keywords_job(lines: DataFrame, keywords: int = KEYWORDS) -> DataFrame:
    """source_file, rank, token, n, n_files and score: the tokens that set each file apart.

    A token scores its occurrences in the file times the logarithm of how many
    times fewer files hold it than there are.  Empty tokens are skipped.  Equal
    scores go by token in code point order.
    """
    files = lines.agg(F.count_distinct("source_file")).first()[0]
    found = flat_map_tokens(lines, "value", keep=("source_file",)).where("token != ''")
    counts = count_per_key(found, ["source_file", "token"])
    scored = counts.join(count_per_key(counts, ["token"], "n_files"), "token")
    scored = scored.withColumn("score", F.col("n") * F.log(F.lit(float(files)) / F.col("n_files")))
    # Rounded, since equal scores may differ in the last bits.
    best = Window.partitionBy("source_file").orderBy(F.round("score", 9).desc(), "token")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keywords)
    return ranked.select("source_file", "rank", "token", "n", "n_files", "score")


def file_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten tokens that set each note file apart."""
    return file_keywords_job(read_table(spark, base_dir, "text_lines", ["source_file", "value"]))
