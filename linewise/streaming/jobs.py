"""Restartable streaming versions of the line and reading jobs.

Each job watches a landing folder with Structured Streaming's file source,
so newly landed files are picked up once, in arrival order, and a file is
never split across micro-batches.  The query's checkpoint records which
files each batch read; results are written per batch in an idempotent way
(see :mod:`linewise.streaming.results`), so stopping, crashing and
restarting never loses or double counts a line.  There is no watermark:
late files count whenever they land.

A job is started with ``start_*`` and returns the running
``StreamingQuery``.  The default trigger processes everything that has landed
and stops (``availableNow``), which suits scheduled runs; pass
``trigger={"processingTime": "1 minute"}`` to keep it running.  Results are
read with the matching ``*_result`` function at any time.

Folder layout under ``state_dir``: ``checkpoint`` (the stream's progress),
``counts`` or ``sums`` (partial states and snapshots), ``routed`` (each
batch's key counts and short lines), ``table`` (ingested lines),
``published`` (totals after each arrival),
``log`` (sizes of arrivals).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linewise.functions.render import double_text, joined_key, key_value_line
from linewise.functions.text import field_at, java_trim, strip_final_cr, token_count
from linewise.plans.dept import ACCOUNTS, BRANCH_LABELS, QUARANTINE_COLUMNS, routed_counts
from linewise.plans.readings import AVERAGE_LABEL
from linewise.plans.tokens import token_frequencies_job, total_token_count_job
from linewise.sources.tables import SCHEMAS
from linewise.sources.text_files import TEXT_SCHEMA, number_lines
from linewise.sources.attempts import read_committed, write_attempt
from linewise.streaming.results import AdditiveTable

AVAILABLE_NOW = {"availableNow": True}
# Bound on the files one micro-batch reads, so a backlog is worked off in
# batches of a known size.
MAX_FILES = 1000
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
TOKEN_TOTAL_SCHEMA = "n_tokens bigint"
PUBLISHED_TOTALS_SCHEMA = "loaded_at timestamp_ntz, n_tokens bigint, line string"
ARRIVAL_LOG_SCHEMA = "loaded_at timestamp_ntz, n_files bigint, n_lines bigint, n_empty bigint, longest bigint"
TOKEN_COUNTS_SCHEMA = "token string, n bigint"
MEAN_STATE_SCHEMA = "total double, count bigint"
SERIES_STATE_SCHEMA = "series string, total double, count bigint"
# (schema, keys) of the counting streams' result tables
NAME_COUNTS = ("name string, n bigint", ["name"])
BRANCH_COUNTS = ("label string, name string, n bigint", ["label", "name"])
QUARANTINE_SCHEMA = "line_id bigint, source_file string, line_no bigint, value string"
INGESTED_SCHEMA = "source_file string, line_no bigint, value string"


def table_stream(
    spark: SparkSession, landing: str, table: str, max_files: int | None = MAX_FILES
) -> DataFrame:
    """Rows of ``table``'s schema from Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _query_name(name: str) -> str:
    """A query name for monitoring, unique so that two runs can be active at once."""
    return f"{name}-{uuid.uuid4().hex[:8]}"


def _start(stream: DataFrame, per_batch, state_dir: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = (
        stream.writeStream.queryName(_query_name(name))
        .foreachBatch(per_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    return writer.start()


@contextmanager
def grouped_listing(spark: SparkSession, tasks: int | None = None) -> Iterator[None]:
    """Look up the files of a micro-batch in ``tasks`` tasks (default: four per core).

    Spark starts a task for every single file otherwise, which can take longer
    than reading small files.  The setting is the session's, so a stream has it
    for as long as the ``with`` block is open.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), tasks or 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _counts_table(state_dir: str, layout) -> AdditiveTable:
    schema, keys = layout
    return AdditiveTable(f"{state_dir}/counts", keys, ["n"], schema)


def _counts_with_quarantine(state_dir: str, layout, keys_and_keep):
    """A batch function: one pass over the batch gives its counts and its short lines.

    The routed rows (key counts and short lines, see
    :func:`linewise.plans.dept.routed_counts`) are stored as an attempt of
    ``routed/batch_id=<id>``; the counts are then added to the result table
    from that small stored output, so the batch's input is read once and
    never cached.
    """
    table = _counts_table(state_dir, layout)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        keys, keep = keys_and_keep()
        routed = routed_counts(batch, keys, keep)
        path = write_attempt(routed, f"{state_dir}/routed/batch_id={batch_id}")
        stored = batch.sparkSession.read.schema(routed.schema).parquet(path)
        table.write_batch(stored.where(F.col("_kind") == "count").select(*keys, "n"), batch_id)

    return per_batch


def start_name_counts(
    spark: SparkSession,
    landing: str,
    state_dir: str,
    department: str = ACCOUNTS,
    trigger: dict | None = None,
    max_files: int | None = MAX_FILES,
) -> StreamingQuery:
    """Per-name counts of lines whose field 3 is exactly ``department``; short lines quarantined."""

    def keys_and_keep():
        name = field_at("value", 1, checked=True)
        return {"name": name}, field_at("value", 3, checked=True) == department

    per_batch = _counts_with_quarantine(state_dir, NAME_COUNTS, keys_and_keep)
    stream = table_stream(spark, landing, "dept_lines", max_files)
    return _start(stream, per_batch, state_dir, trigger, "name_counts")


def name_counts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """name, n, line from a :func:`start_name_counts` job's state."""
    counts = _counts_table(state_dir, NAME_COUNTS).read(spark)
    return counts.withColumn("line", key_value_line("name", "n"))


def start_branch_counts(
    spark: SparkSession,
    landing: str,
    state_dir: str,
    labels: Sequence[str] = BRANCH_LABELS,
    trigger: dict | None = None,
    max_files: int | None = MAX_FILES,
) -> StreamingQuery:
    """Per (trimmed label, name) counts for ``labels``; short lines quarantined."""

    def keys_and_keep():
        label = java_trim(field_at("value", 3, checked=True))
        return {"label": label, "name": field_at("value", 1, checked=True)}, label.isin(list(labels))

    per_batch = _counts_with_quarantine(state_dir, BRANCH_COUNTS, keys_and_keep)
    stream = table_stream(spark, landing, "dept_lines", max_files)
    return _start(stream, per_batch, state_dir, trigger, "branch_counts")


def branch_counts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """label, name, n, line from a :func:`start_branch_counts` job's state."""
    counts = _counts_table(state_dir, BRANCH_COUNTS).read(spark)
    return counts.withColumn("line", key_value_line(joined_key("label", "name", ", "), "n"))


def quarantine_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every short line quarantined by a counting stream."""
    routed_schema = f"_kind string, {QUARANTINE_SCHEMA}"
    routed = read_committed(spark, f"{state_dir}/routed", routed_schema)
    return routed.where(F.col("_kind") == "short").select(*QUARANTINE_COLUMNS)


def start_token_count(
    spark: SparkSession, landing: str, state_dir: str, trigger: dict | None = None, max_files: int | None = MAX_FILES
) -> StreamingQuery:
    """Running total of space-separated tokens over landing text lines."""
    table = AdditiveTable(f"{state_dir}/sums", [], ["n_tokens"], TOKEN_TOTAL_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(total_token_count_job(batch).select("n_tokens"), batch_id)

    stream = table_stream(spark, landing, "text_lines", max_files)
    return _start(stream, per_batch, state_dir, trigger, "token_count")


def token_count_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """n_tokens, line from a :func:`start_token_count` job's state."""
    total = AdditiveTable(f"{state_dir}/sums", [], ["n_tokens"], TOKEN_TOTAL_SCHEMA).read(spark)
    return total.select(F.col("n_tokens").cast("bigint").alias("n_tokens")).withColumn(
        "line", F.col("n_tokens").cast("string")
    )


def start_token_history(
    spark: SparkSession, landing: str, state_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Publish the running total of tokens after every arrival of text lines.

    The lines of one arrival share their ``loaded_at`` and must land together:
    as one file, or as a sub-folder of ``landing`` that a single rename puts
    there.  A batch takes all files that have landed, so it holds whole
    arrivals; it appends one row for each and changes no earlier row.
    """
    table = AdditiveTable(f"{state_dir}/sums", [], ["n_tokens"], TOKEN_TOTAL_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = F.lit(table.read(session, before=batch_id).first().n_tokens)
        arrivals = batch.groupBy("loaded_at").agg(F.sum(token_count("value")).alias("n"))
        # One row per arrival is left here, so a single task can add them up.
        total = (earlier + F.sum("n").over(Window.orderBy("loaded_at"))).cast("bigint")
        published = arrivals.select("loaded_at", total.alias("n_tokens"))
        path = write_attempt(
            published.withColumn("line", F.col("n_tokens").cast("string")),
            f"{state_dir}/published/batch_id={batch_id}",
        )
        stored = session.read.schema(PUBLISHED_TOTALS_SCHEMA).parquet(path)
        added = F.coalesce(F.max("n_tokens") - earlier, F.lit(0)).cast("bigint")
        table.write_batch(stored.agg(added.alias("n_tokens")), batch_id)

    reader = spark.readStream.schema(SCHEMAS["text_lines"]).option("recursiveFileLookup", True)
    return _start(reader.parquet(landing), per_batch, state_dir, trigger, "token_history")


def token_history_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """loaded_at, n_tokens, line: every total a :func:`start_token_history` job has published."""
    return read_committed(spark, f"{state_dir}/published", PUBLISHED_TOTALS_SCHEMA)


def start_arrival_log(
    spark: SparkSession, landing: str, state_dir: str, trigger: dict | None = None, max_files: int | None = MAX_FILES
) -> StreamingQuery:
    """Pass landing text lines on to a table, and log the size of every arrival.

    The lines of one arrival share their ``loaded_at``.  A batch first stores its
    lines and then logs what it has stored, one row per arrival.  A file always
    falls in one batch, so the parts of an arrival that lands over several
    batches add up.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        path = write_attempt(batch, f"{state_dir}/table/batch_id={batch_id}")
        length = F.length("value")
        per_file = session.read.schema(batch.schema).parquet(path).groupBy("loaded_at", "source_file").agg(
            F.count(F.lit(1)).alias("n_lines"), F.count_if(length == 0).alias("n_empty"), F.max(length).alias("longest")
        )
        arrivals = per_file.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("n_files"), *_arrival_figures())
        write_attempt(arrivals, f"{state_dir}/log/batch_id={batch_id}")

    stream = table_stream(spark, landing, "text_lines", max_files)
    return _start(stream, per_batch, state_dir, trigger, "arrival_log")


def arrival_log_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """loaded_at, n_files, n_lines, n_empty and longest (in characters) of every arrival."""
    log = read_committed(spark, f"{state_dir}/log", ARRIVAL_LOG_SCHEMA)
    return log.groupBy("loaded_at").agg(F.sum("n_files").alias("n_files"), *_arrival_figures())


def arrival_lines_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every line that a :func:`start_arrival_log` job has passed on, unchanged."""
    return read_committed(spark, f"{state_dir}/table", SCHEMAS["text_lines"])


def start_token_frequencies(
    spark: SparkSession, landing: str, state_dir: str, trigger: dict | None = None, max_files: int | None = MAX_FILES
) -> StreamingQuery:
    """Running count per distinct token over landing text lines."""
    table = AdditiveTable(f"{state_dir}/counts", ["token"], ["n"], TOKEN_COUNTS_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(token_frequencies_job(batch), batch_id)

    stream = table_stream(spark, landing, "text_lines", max_files)
    return _start(stream, per_batch, state_dir, trigger, "token_frequencies")


def token_frequencies_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """token, n from a :func:`start_token_frequencies` job's state."""
    return AdditiveTable(f"{state_dir}/counts", ["token"], ["n"], TOKEN_COUNTS_SCHEMA).read(spark)


def _arrival_figures() -> list:
    """Figures of an arrival added up from those of its files or parts."""
    added = [F.sum(c).cast("bigint").alias(c) for c in ("n_lines", "n_empty")]
    return [*added, F.max("longest").cast("bigint").alias("longest")]


def _sum_count() -> list:
    """Partial state of a mean: sum and count of the non-null values."""
    v = F.col("value")
    return [F.coalesce(F.sum(v), F.lit(0.0)).alias("total"), F.count(v).alias("count")]


def start_mean(
    spark: SparkSession, landing: str, state_dir: str, trigger: dict | None = None, max_files: int | None = MAX_FILES
) -> StreamingQuery:
    """Running sum and count of all non-null reading values."""
    table = AdditiveTable(f"{state_dir}/sums", [], ["total", "count"], MEAN_STATE_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch.agg(*_sum_count()), batch_id)

    stream = table_stream(spark, landing, "readings", max_files)
    return _start(stream, per_batch, state_dir, trigger, "mean")


def mean_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """mean, line (``Average: x``) from a :func:`start_mean` job; no row without values."""
    sums = AdditiveTable(f"{state_dir}/sums", [], ["total", "count"], MEAN_STATE_SCHEMA).read(spark)
    mean = sums.where(F.col("count") > 0).select(
        (F.col("total") / F.col("count")).alias("mean")
    )
    return mean.withColumn("line", F.concat(F.lit(AVERAGE_LABEL), double_text("mean")))


def start_series_means(
    spark: SparkSession, landing: str, state_dir: str, trigger: dict | None = None, max_files: int | None = MAX_FILES
) -> StreamingQuery:
    """Running per-series sum and count of non-null reading values."""
    table = AdditiveTable(f"{state_dir}/sums", ["series"], ["total", "count"], SERIES_STATE_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch.groupBy("series").agg(*_sum_count()), batch_id)

    stream = table_stream(spark, landing, "readings", max_files)
    return _start(stream, per_batch, state_dir, trigger, "series_means")


def series_means_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """series, n, mean (NaN when n is 0) from a :func:`start_series_means` job."""
    sums = AdditiveTable(f"{state_dir}/sums", ["series"], ["total", "count"], SERIES_STATE_SCHEMA).read(spark)
    n = F.col("count").cast("bigint")
    return sums.select(
        "series",
        n.alias("n"),
        F.when(n > 0, F.col("total") / n).otherwise(F.lit(float("nan"))).alias("mean"),
    )


def start_line_export(
    spark: SparkSession, landing: str, state_dir: str, out_dir: str, trigger: dict | None = None,
    max_files: int | None = MAX_FILES,
) -> StreamingQuery:
    """Append the value of every landing text line to text files in ``out_dir``.

    The file sink commits each batch in its own log, so a replayed batch is
    never written twice and readers only see committed files.
    """
    stream = table_stream(spark, landing, "text_lines", max_files).select("value")
    return (
        stream.writeStream.queryName(_query_name("line_export"))
        .format("text")
        .option("path", out_dir)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def line_export_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The exported lines (split at line feeds) as ``line``."""
    return spark.read.schema(TEXT_SCHEMA).option("lineSep", "\n").text(out_dir).select(
        F.col("value").alias("line")
    )


def start_file_ingest(
    spark: SparkSession, landing: str, state_dir: str, trigger: dict | None = None, max_files: int | None = MAX_FILES
) -> StreamingQuery:
    """Append the lines of each newly landed text file, with file name and line number.

    A file always falls in one micro-batch, so numbering lines within the
    batch numbers them within their file.  With many small files, run it inside
    :func:`grouped_listing`.
    """
    reader = spark.readStream.schema(TEXT_SCHEMA).option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.text(landing).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_name").alias("_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        strip_final_cr("value").alias("value"),
    )
    table = f"{state_dir}/table"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_rid", F.monotonically_increasing_id())
        numbered = number_lines(tagged).select(
            F.col("_name").alias("source_file"), F.col("line_no").cast("bigint"), "value"
        )
        write_attempt(numbered, f"{table}/batch_id={batch_id}")

    return _start(stream, per_batch, state_dir, trigger, "file_ingest")


def file_ingest_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """source_file, line_no, value of every ingested line."""
    return read_committed(spark, f"{state_dir}/table", INGESTED_SCHEMA)
