"""Jobs over numeric readings: global and per-series means and sums.

The mean is a mergeable sum-and-count aggregate.  In its expression form the
state is Spark's own ``sum`` and ``count``, so each task keeps one partial
state per series and only those states are shuffled; the busiest series
(about a twelfth of all rows) costs one partial row per task.  The same
aggregate written as Python callbacks (:data:`MEAN_CALLBACKS`) runs through
:class:`linewise.operators.custom.MergeableAggregate`, for user aggregates
that built-in functions cannot express.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.render import double_text
from linewise.operators.aggregates import exact_sum_per_key, mean_global
from linewise.operators.custom import MEAN_EXPRESSION, SUMMARY_CALLBACKS
from linewise.plans.publish import publish, write_table
from linewise.sources.paths import fresh_dir
from linewise.sources.tables import read_table

AVERAGE_LABEL = "Average: "


def mean_report_job(values: DataFrame, value: str = "value") -> DataFrame:
    """mean and ``Average: x`` line of the non-null values; no row when there are none."""
    mean = mean_global(values, value, "mean")
    return mean.withColumn("line", F.concat(F.lit(AVERAGE_LABEL), double_text("mean")))


def series_means_job(readings: DataFrame) -> DataFrame:
    """series, n, mean per series; mean is NaN where no value is present."""
    return MEAN_EXPRESSION.run(readings, "value", ["series"])


def series_means_exact_job(readings: DataFrame) -> DataFrame:
    """series, n, mean per series, equal to the last bit in every run; NaN where no value is present."""
    sums = exact_sum_per_key(readings, ["series"], "value")
    mean = F.when(F.col("n") > 0, F.col("total") / F.col("n")).otherwise(F.lit(float("nan")))
    return sums.select("series", "n", mean.alias("mean"))


def series_value_sums_job(readings: DataFrame) -> DataFrame:
    """series, total (0.0 when all null), n_rows per series."""
    return readings.groupBy("series").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def series_summary_job(readings: DataFrame) -> DataFrame:
    """series, n, min_value, max_value, mean through the callback aggregate."""
    return SUMMARY_CALLBACKS.run(readings, "value", ["series"])


#: Size of the quantile sketches: about 0.25 % of error in rank, a fourth of what a monthly report may have.
SKETCH_SIZE = 2048


def daily_summaries_job(readings: DataFrame) -> DataFrame:
    """series, day, n and sketch: one mergeable summary of the values per series and day.

    A reading delivered again, with the same reading_id, counts once.  Null and
    NaN values are left out.
    """
    valued = readings.where("value is not null and not isnan(value)").dropDuplicates(["reading_id"])
    return valued.groupBy("series", F.to_date("taken_at").alias("day")).agg(
        F.count("value").alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")
    )


def monthly_quantiles_job(daily: DataFrame) -> DataFrame:
    """series, month, n, p50 and p95 from the summaries of :func:`daily_summaries_job` alone."""
    merged = daily.groupBy("series", F.to_date(F.trunc("day", "month")).alias("month")).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    quantiles = {"p50": 0.5, "p95": 0.95}
    return merged.select(
        "series", "month", "n", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(k) for k, q in quantiles.items()]
    )


def _readings(spark: SparkSession, base_dir: str, columns) -> DataFrame:
    return read_table(spark, base_dir, "readings", list(columns))


def mean_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean of all reading values, reported as one ``Average: x`` line."""
    out = out_dir or fresh_dir(spark, "mean_report")
    return publish(mean_report_job(_readings(spark, base_dir, ["value"])), out, "line", "single")


def series_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean reading per series."""
    return series_means_job(_readings(spark, base_dir, ["series", "value"]))


def series_means_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean reading per series that does not depend on the order of the readings, for audits and comparisons."""
    return series_means_exact_job(_readings(spark, base_dir, ["series", "value"]))


def series_value_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of reading values per series."""
    return series_value_sums_job(_readings(spark, base_dir, ["series", "value"]))


def series_quantiles_monthly(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Median and 95th percentile per series and month; the daily summaries are stored under ``daily``."""
    out = out_dir or fresh_dir(spark, "series_quantiles_monthly")
    readings = _readings(spark, base_dir, ["reading_id", "series", "taken_at", "value"])
    return monthly_quantiles_job(write_table(daily_summaries_job(readings), f"{out}/daily"))


def custom_mergeable_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-series count, minimum, maximum and mean from a four-callback user aggregate."""
    return series_summary_job(_readings(spark, base_dir, ["series", "value"]))


def events_value_mean(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The mean report over the ``value`` column of the events table."""
    out = out_dir or fresh_dir(spark, "events_value_mean")
    values = read_table(spark, base_dir, "events", ["value"])
    return publish(mean_report_job(values), out, "line", "single")
