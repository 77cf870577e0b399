"""Jobs over department record lines.

A department line is ``code,name,dept_id,department,date``, split on commas
with Java split semantics (no quoting, trailing empty fields dropped).  Field
1 is the employee name and field 3 the department; nothing else is read
except the day (field 4) in :func:`daily_counts`.  Lines with fewer than four
fields are *short*.  Strict jobs fail on a short line; lenient jobs skip it
and, where asked, keep it in a quarantine table.

Two department matches exist on purpose: the name counts compare field 3
exactly (``" Accounts"`` does not match), the branch and label counts compare
it after Java's trim (characters up to U+0020 removed from both ends).

Each ``*_job`` function takes a DataFrame of lines and returns a lazy
DataFrame; the query functions named after the outputs (``dept_name_counts``
and so on) read the ``dept_lines`` table from a folder, run the job and
store its outputs.  Every count is a built-in aggregate with map-side
partial aggregation, so a name holding a tenth of all lines costs one
partial row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linewise.functions.render import joined_key, key_value_line
from linewise.functions.text import field_at, field_count, has_fields, java_trim, split_fields
from linewise.operators.aggregates import count_per_key, group_by_key, sum_per_key
from linewise.operators.observe import line_metrics, report, tap_observe
from linewise.operators.records import (
    filter_equals,
    filter_trimmed_equals,
    key_by,
    project_fields,
    require_fields,
    with_field_count,
)
from linewise.operators.setops import branch_labels
from linewise.plans.publish import publish, publish_stored, write_table
from linewise.sources.paths import fresh_dir
from linewise.sources.tables import read_table

MIN_FIELDS = 4
ACCOUNTS = "Accounts"
BRANCH_LABELS = ("Accounts", "HR")
QUARANTINE_COLUMNS = ("line_id", "source_file", "line_no", "value")
QUARANTINE_SCHEMA = "line_id bigint, source_file string, line_no bigint, value string"


def long_enough(line: str = "value"):
    """Whether a line has at least four fields."""
    return has_fields(line, MIN_FIELDS)


def with_fields(lines: DataFrame, policy: str = "fail", line: str = "value") -> DataFrame:
    """Apply the short-line ``policy`` to ``lines``.

    ``fail`` raises on the first short line, ``drop`` removes short lines and
    ``keep`` leaves them in.
    """
    if policy == "fail":
        return require_fields(lines, long_enough(line), line, MIN_FIELDS)
    if policy == "drop":
        return lines.where(long_enough(line))
    if policy == "keep":
        return lines
    raise ValueError("policy must be 'fail', 'drop' or 'keep'")


def _field(i: int, line: str = "value", checked: bool = True):
    """Field ``i``; ``checked`` when short lines are already gone."""
    return field_at(line, i, checked=checked and i < MIN_FIELDS)


def short_lines(lines: DataFrame, columns: Sequence[str] = QUARANTINE_COLUMNS) -> DataFrame:
    """Lines with fewer than four fields, with the chosen columns."""
    return lines.where(~long_enough()).select(*columns)


def name_counts_job(lines: DataFrame, policy: str = "fail", department: str = ACCOUNTS) -> DataFrame:
    """name, n, line: lines whose field 3 is exactly ``department``, counted per field 1."""
    kept = filter_equals(with_fields(lines, policy), _field(3), department)
    keyed = key_by(kept, {"name": _field(1)})
    return count_per_key(keyed, ["name"]).withColumn("line", key_value_line("name", "n"))


def pair_counts_job(lines: DataFrame, policy: str = "fail", department: str = ACCOUNTS) -> DataFrame:
    """department, name, n, line: the name counts keyed by (field 3, field 1).

    Each key's ones are added up per task first, never gathered in one place.
    """
    kept = filter_equals(with_fields(lines, policy), _field(3), department)
    ones = key_by(kept, {"department": _field(3), "name": _field(1)}, value_name="one")
    counts = sum_per_key(ones, ["department", "name"], "one", "n")
    return counts.withColumn("line", key_value_line(joined_key("department", "name", ","), "n"))


def label_counts_job(
    lines: DataFrame, policy: str = "drop", labels: Sequence[str] | None = BRANCH_LABELS
) -> DataFrame:
    """label, name, n, line: lines per trimmed field 3 (label) and untrimmed field 1.

    With ``labels`` only those trimmed departments count - the Accounts and
    HR branches of one scan, merged - otherwise every label does.
    """
    staged = with_fields(lines, policy)
    if labels is not None:
        staged = filter_trimmed_equals(staged, _field(3), labels)
    keyed = staged.select(java_trim(_field(3)).alias("label"), _field(1).alias("name"))
    counts = count_per_key(keyed, ["label", "name"])
    return counts.withColumn("line", key_value_line(joined_key("label", "name", ", "), "n"))


def daily_counts_job(lines: DataFrame) -> DataFrame:
    """label, day, n: lines per trimmed department and field 4 as stored."""
    keyed = with_fields(lines, "drop").select(
        java_trim(_field(3)).alias("label"), _field(4, checked=False).alias("day")
    )
    return count_per_key(keyed, ["label", "day"])


def records_job(lines: DataFrame) -> DataFrame:
    """line_id, the first five fields by name (null where missing) and n_fields."""
    names = ["field_0", "name", "field_2", "department", "field_4"]
    positions = {name: i for i, name in enumerate(names)}
    fields = project_fields(with_field_count(lines), positions, keep=("line_id", "n_fields"))
    return fields.select("line_id", *names, "n_fields")


def field_rows_job(lines: DataFrame) -> DataFrame:
    """line_id, position, field: one row per field of every line."""
    return lines.select(
        "line_id", F.posexplode(split_fields("value")).alias("position", "field")
    )


def accounts_lines_job(lines: DataFrame) -> DataFrame:
    """line_id, value of lines with field 3 exactly Accounts; short lines are not kept."""
    return filter_equals(with_fields(lines, "drop"), _field(3), ACCOUNTS).select("line_id", "value")


def trimmed_lines_job(lines: DataFrame, labels: Sequence[str] = BRANCH_LABELS) -> DataFrame:
    """line_id, label, value of lines whose trimmed field 3 is one of ``labels``."""
    kept = filter_trimmed_equals(with_fields(lines, "drop"), _field(3), labels)
    return kept.select("line_id", java_trim(_field(3)).alias("label"), "value")


def name_line_lists_job(lines: DataFrame) -> DataFrame:
    """label, name, line_ids (ascending), n: the ids of every line per (label, name)."""
    pages = name_line_chunks_job(lines).groupBy("label", "name").agg(
        F.array_sort(F.collect_list(F.struct("chunk", "line_ids"))).alias("pages")
    )
    line_ids = F.flatten(F.transform("pages", lambda page: page["line_ids"]))
    return pages.select("label", "name", line_ids.alias("line_ids")).withColumn(
        "n", F.size("line_ids").cast("bigint")
    )


CHUNK_BITS = 16


def name_line_chunks_job(lines: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """label, name, chunk, line_ids (ascending), n: the line ids per (label, name) in pages.

    Page ``chunk`` holds the ids in ``[chunk << chunk_bits, (chunk + 1) << chunk_bits)``,
    so no row holds more than ``2 ** chunk_bits`` ids however hot a name is,
    and the pages are gathered and sorted in parallel.
    """
    keyed = with_fields(lines, "drop").select(
        java_trim(_field(3)).alias("label"), _field(1).alias("name"), "line_id"
    )
    chunk = F.shiftright(F.col("line_id"), chunk_bits)
    pages = group_by_key(keyed, ["label", "name"], "line_id", "line_ids", page=chunk, page_name="chunk")
    return pages.withColumn("n", F.size("line_ids").cast("bigint"))


def file_line_counts_job(lines: DataFrame) -> DataFrame:
    """Per source_file: loaded_at, n_lines, n_empty, n_short and n_accounts."""
    short = ~long_enough()
    accounts = (~short) & (_field(3) == ACCOUNTS)
    return lines.groupBy("source_file").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("value") == "").alias("n_empty"),
        F.count_if(short).alias("n_short"),
        F.count_if(accounts).alias("n_accounts"),
    )


def line_checks_job(lines: DataFrame) -> DataFrame:
    """source_file, check_name, n: lines of each file that meet a check; one line may meet several."""
    department = _field(3)
    checks = {
        "empty": F.col("value") == "",
        "short": ~long_enough(),
        "padded": long_enough() & (java_trim(department) != department),
        "carriage_return": F.endswith("value", F.lit("\r")),
        "quoted": F.contains("value", F.lit('"')),
    }
    checked = branch_labels(lines.select("source_file", "value"), checks, label="check_name")
    return count_per_key(checked, ["source_file", "check_name"])


# A recorded day as stored in field 4: day of month, two-digit month, year.
DAY_PATTERN = r"\A[0-9]{1,2}-[0-9]{2}-[0-9]{4}\z"
DAY_FORMAT = "d-MM-yyyy"


def recorded_day(line: str = "value"):
    """Field 4 as a date when it is exactly ``d-mm-yyyy`` and a real day, else null."""
    text = _field(4, line, checked=False)
    return F.when(text.rlike(DAY_PATTERN), F.try_to_date(text, DAY_FORMAT))


def late_files_job(lines: DataFrame) -> DataFrame:
    """Per source_file: arrival, line counts, first and last recorded day, and days_late.

    ``days_late`` is the number of days from the last day a file records to
    the day it landed; a file of one day's attendance that lands that day is
    0 days late.  Lines without a readable day do not count towards the days.
    """
    day = recorded_day()
    per_file = lines.groupBy("source_file").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(day).alias("n_dated"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
    return per_file.withColumn("days_late", F.datediff(F.to_date("loaded_at"), F.col("last_day")))


def attendance_job(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Monthly attendance per department, and the lines that could not be read.

    An attendance is a distinct department, employee (field 0) and day, so a
    file delivered twice changes nothing.  The report has label, month,
    n_employees and n_attendances.
    """
    day = F.when(has_fields("value", 5), F.when(_trimmed_day().rlike(DAY_PATTERN), F.try_to_date(_trimmed_day(), DAY_FORMAT)))
    dated = lines.withColumn("_day", day)
    days = dated.where("_day is not null").select(
        java_trim(_field(3)).alias("label"), _field(0).alias("employee"), F.col("_day").alias("day")
    )
    per_employee = (
        days.distinct()
        .groupBy("label", F.trunc("day", "month").alias("month"), "employee")
        .agg(F.count(F.lit(1)).alias("days"))
    )
    report = per_employee.groupBy("label", "month").agg(
        F.count(F.lit(1)).alias("n_employees"), F.sum("days").alias("n_attendances")
    )
    return report, dated.where("_day is null").select(*QUARANTINE_COLUMNS)


def _trimmed_day() -> Column:
    return java_trim(_field(4, checked=False))


def counts_with_quarantine(lines: DataFrame, keys: Mapping[str, Column], keep: Column, out_dir: str) -> DataFrame:
    """Count kept lines per key and set short lines aside, in one scan.

    Every line is either short (fewer than four fields) or judged by
    ``keep``.  Short lines carry their own columns, kept lines only their
    keys; one aggregation counts both (a short line is its own group, since
    its line_id is unique) and one write, partitioned by kind, stores the
    counts under ``routed/_kind=count`` and the quarantine under
    ``routed/_kind=short``.  Returns the stored counts (keys and n), read
    back from the written table.
    """
    routed = routed_counts(lines, keys, keep)
    routed.write.partitionBy("_kind").mode("errorifexists").parquet(f"{out_dir}/routed")
    return read_routed(lines.sparkSession, out_dir, "count", routed.schema).select(*keys, "n")


def routed_counts(lines: DataFrame, keys: Mapping[str, Column], keep: Column) -> DataFrame:
    """Counts of kept lines per key and the short lines, as rows of one aggregation.

    ``_kind`` is ``count`` for a key row (keys and n) and ``short`` for a
    short line (its quarantine columns, n = 1).
    """
    short = ~long_enough()
    tagged = lines.where(short | keep).select(
        F.when(short, F.lit("short")).otherwise(F.lit("count")).alias("_kind"),
        *[F.when(~short, expr).alias(name) for name, expr in keys.items()],
        *[F.when(short, F.col(c)).alias(c) for c in QUARANTINE_COLUMNS],
    )
    return tagged.groupBy("_kind", *keys, *QUARANTINE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def read_routed(spark: SparkSession, out_dir: str, kind: str, schema: StructType | str) -> DataFrame:
    """One kind (``count`` or ``short``) of the rows stored by :func:`counts_with_quarantine`.

    ``schema`` names the stored columns wanted and ``_kind``; it makes a job
    that stored no rows read back as an empty table.
    """
    stored = spark.read.schema(schema).parquet(f"{out_dir}/routed")
    return stored.where(F.col("_kind") == kind).drop("_kind")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The short lines a lenient job set aside."""
    return read_routed(spark, out_dir, "short", f"{QUARANTINE_SCHEMA}, _kind string")


def observed_lines_job(lines: DataFrame) -> tuple[DataFrame, Observation]:
    """line_id, value unchanged, with row count, empty lines and longest line observed."""
    return tap_observe(lines.select("line_id", "value"), "dept_lines", line_metrics("value"))


# Queries over the dept_lines table in ``base_dir``.


def _lines(spark: SparkSession, base_dir: str, columns=("value",)) -> DataFrame:
    return read_table(spark, base_dir, "dept_lines", list(columns))


def _checked_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dept_checked_lines", ["value"])


def dept_name_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strict per-name count of exact-Accounts lines; text shards of ``name: n``.

    Reads files that were checked for short lines before; fails, writing
    nothing, when any line still has fewer than four fields.
    """
    out = out_dir or fresh_dir(spark, "dept_name_counts")
    return publish(name_counts_job(_checked_lines(spark, base_dir), "fail"), out, "line", "shards")


def dept_name_counts_lenient(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-name count of exact-Accounts lines; short lines go to the quarantine, in one scan."""
    out = out_dir or fresh_dir(spark, "dept_name_counts_lenient")
    lines = _lines(spark, base_dir, QUARANTINE_COLUMNS)
    counts = counts_with_quarantine(lines, {"name": _field(1)}, _field(3) == ACCOUNTS, out)
    return publish_stored(counts.withColumn("line", key_value_line("name", "n")), out, "line", "shards")


def dept_pair_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strict count per (department, name) of exact-Accounts lines, reported as one text file."""
    out = out_dir or fresh_dir(spark, "dept_pair_counts")
    return publish(pair_counts_job(_checked_lines(spark, base_dir), "fail"), out, "line", "single")


def dept_pair_counts_lenient(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count per (department, name) of exact-Accounts lines; short lines go to the quarantine."""
    out = out_dir or fresh_dir(spark, "dept_pair_counts_lenient")
    lines = _lines(spark, base_dir, QUARANTINE_COLUMNS)
    counts = counts_with_quarantine(
        lines, {"department": _field(3), "name": _field(1)}, _field(3) == ACCOUNTS, out
    )
    line = key_value_line(joined_key("department", "name", ","), "n")
    return publish_stored(counts.withColumn("line", line), out, "line", "shards")


def dept_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The lines that the lenient name counts set aside, as stored for review."""
    out = out_dir or fresh_dir(spark, "dept_quarantine")
    dept_name_counts_lenient(spark, base_dir, out)
    return read_quarantine(spark, out)


def dept_line_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file, how many lines are empty, short, padded, quoted or end in a carriage return."""
    return line_checks_job(_lines(spark, base_dir, ("source_file", "value")))


def dept_attendance_monthly(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly attendance per department; lines without a readable day go to ``unreadable``."""
    out = out_dir or fresh_dir(spark, "dept_attendance_monthly")
    report, unreadable = attendance_job(_lines(spark, base_dir, QUARANTINE_COLUMNS))
    write_table(unreadable, f"{out}/unreadable")
    return write_table(report, f"{out}/report")


def dept_branch_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strict Accounts and HR branch counts in one scan; one ``.txt`` file of lines."""
    out = out_dir or fresh_dir(spark, "dept_branch_counts")
    return publish(label_counts_job(_checked_lines(spark, base_dir), "fail"), out, "line", "single")


def dept_branch_counts_lenient(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accounts and HR branch counts and the quarantine in one scan; one ``.txt`` file of lines."""
    out = out_dir or fresh_dir(spark, "dept_branch_counts_lenient")
    lines = _lines(spark, base_dir, QUARANTINE_COLUMNS)
    label = java_trim(_field(3))
    counts = counts_with_quarantine(
        lines, {"label": label, "name": _field(1)}, label.isin(list(BRANCH_LABELS)), out
    )
    line = key_value_line(joined_key("label", "name", ", "), "n")
    return publish_stored(counts.withColumn("line", line), out, "line", "single")


def dept_short_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with fewer than four fields, with its field count."""
    lines = _lines(spark, base_dir, QUARANTINE_COLUMNS)
    return short_lines(lines).withColumn("n_fields", field_count("value"))


def dept_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per (trimmed label, name) over every label."""
    return label_counts_job(_lines(spark, base_dir), "drop", labels=None).drop("line")


def dept_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named positional fields of every line."""
    return records_job(_lines(spark, base_dir, ("line_id", "value")))


def dept_field_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per field of every line."""
    return field_rows_job(_lines(spark, base_dir, ("line_id", "value")))


def dept_accounts_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose field 3 is exactly Accounts, unchanged."""
    return accounts_lines_job(_lines(spark, base_dir, ("line_id", "value")))


def dept_trimmed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose trimmed department is Accounts or HR, with the label."""
    return trimmed_lines_job(_lines(spark, base_dir, ("line_id", "value")))


def dept_name_line_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted line ids per (trimmed label, name)."""
    return name_line_lists_job(_lines(spark, base_dir, ("line_id", "value")))


def dept_name_line_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted line ids per (trimmed label, name) in bounded id-range pages."""
    return name_line_chunks_job(_lines(spark, base_dir, ("line_id", "value")))


def dept_late_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: how many days after the last day it records it landed."""
    return late_files_job(_lines(spark, base_dir, ("source_file", "loaded_at", "value")))


def dept_file_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load report per department file."""
    return file_line_counts_job(_lines(spark, base_dir, ("source_file", "loaded_at", "value")))


def dept_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per (trimmed label, recorded day)."""
    return daily_counts_job(_lines(spark, base_dir))


def dept_lines_observed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The lines passed through unchanged, with figures on all of them.

    One pass over the input stores the lines and counts the rows, the empty
    lines and the longest line on the way.  The figures are logged and written
    to ``metrics.json`` in the run folder before the stored lines are returned.
    """
    out = out_dir or fresh_dir(spark, "dept_lines_observed")
    observed, observation = observed_lines_job(_lines(spark, base_dir, ("line_id", "value")))
    stored = write_table(observed, f"{out}/lines")
    report(observation, f"{out}/metrics.json", spark)
    return stored
