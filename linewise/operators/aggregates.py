"""Aggregations: per-key and global counts, sums and means, grouping.

All built on Spark's built-in aggregate functions, so every one gets a
partial aggregate before the shuffle (map-side combine).  A key that holds a
third of all rows therefore costs one partial row per task, not a third of
the data in one task.

Global aggregates follow two conventions:

* ``sum_global`` gives one row even for an empty input, holding 0;
* ``mean_global`` gives no row for an empty input (or one NaN row when asked
  to keep the default), decided inside the plan without an extra action.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.operators.custom import udtf_per_key


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_per_key(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct key, duplicates included, as ``bigint``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_per_key(df: DataFrame, keys: Sequence[str], value: Column | str, name: str = "total") -> DataFrame:
    """Sum of ``value`` per key.  Integer sums widen to 64 bits and never wrap."""
    v = _col(value)
    return df.groupBy(*keys).agg(F.sum(v).alias(name))


def sum_global(df: DataFrame, value: Column | str, name: str = "total", zero: Column | None = None) -> DataFrame:
    """One row: the sum of ``value`` over all rows, ``zero`` (0) when there are none."""
    v = _col(value)
    z = F.lit(0).cast("bigint") if zero is None else zero
    return df.agg(F.coalesce(F.sum(v), z).alias(name))


def mean_global(df: DataFrame, value: Column | str, name: str = "mean", keep_default: bool = False) -> DataFrame:
    """Arithmetic mean of the non-null ``value`` rows as sum over count.

    With no value there is no row, unless ``keep_default`` asks for the
    empty accumulator's value, NaN.
    """
    v = _col(value).cast("double")
    mean = F.when(F.count(v) > 0, F.sum(v) / F.count(v)).otherwise(F.lit(float("nan")))
    agg = df.agg(mean.alias(name), F.count(v).alias("_n"))
    return agg.drop("_n") if keep_default else without_default(agg)


def mean_per_key(
    df: DataFrame, keys: Sequence[str], value: Column | str, name: str = "mean", count_name: str = "n"
) -> DataFrame:
    """Per-key count of non-null values and their mean; NaN where the count is 0."""
    v = _col(value).cast("double")
    agg = df.groupBy(*keys).agg(F.sum(v).alias("_sum"), F.count(v).alias(count_name))
    mean = F.when(F.col(count_name) > 0, F.col("_sum") / F.col(count_name)).otherwise(
        F.lit(float("nan"))
    )
    return agg.select(*keys, F.col(count_name), mean.alias(name))


def _scaled_by_power(x: Column, power: Column) -> Column:
    """``x`` times 2 to ``power``, in two steps so that neither factor leaves the range of doubles."""
    half = F.floor(power / 2)
    return x * F.pow(F.lit(2.0), half) * F.pow(F.lit(2.0), power - half)


def exact_sum_per_key(df: DataFrame, keys: Sequence[str], value: str, name: str = "total", count_name: str = "n") -> DataFrame:
    """Per-key count and sum of the non-null doubles, the same however the rows are dealt or ordered.

    Every double is a whole number of at most 55 bits times a power of two.  The
    whole numbers are added exactly for each power, and the few sums of a key are
    then joined and rounded once, to the nearest double.  NaN and infinities
    give what a plain sum gives; a key without values sums to 0.
    """
    x = F.col(value).cast("double")
    finite = F.abs(x) < float("inf")
    power = F.when(finite & (x != 0), F.floor(F.log2(F.abs(x))) - 53)
    whole = _scaled_by_power(x, -power).cast("bigint").cast("decimal(20,0)")
    parts = df.groupBy(*keys, power.alias("_power")).agg(
        F.count(x).alias("_count"), F.sum(whole).alias("_whole"), F.sum(F.when(~finite, x)).alias("_odd")
    )

    def joined(rows: Iterator[tuple]) -> Iterator[tuple]:
        count, total, odd = 0, Fraction(0), None
        for *key, power, n, whole, other in rows:
            count += n
            if whole is not None:
                total += int(whole) * Fraction(2) ** power
            odd = other if other is not None else odd
        yield *key, count, _nearest(total) if odd is None else odd

    types = [f"{field.name} {field.dataType.simpleString()}" for field in df.select(*keys).schema]
    return udtf_per_key(parts, joined, ", ".join([*types, f"{count_name} bigint", f"{name} double"]), keys, ["_power"])


def _nearest(total: Fraction) -> float:
    try:
        return float(total)
    except OverflowError:
        return float("inf") if total > 0 else float("-inf")


def without_default(agg: DataFrame, count_col: str = "_n") -> DataFrame:
    """Drop the single row of a global aggregate when it saw no input.

    ``agg`` must carry a row count in ``count_col``; the column is removed.
    """
    return agg.where(F.col(count_col) > 0).drop(count_col)


PAGE_BITS = 16


def group_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str = "values",
    page: Column | None = None,
    page_name: str = "page",
) -> DataFrame:
    """Gather each key's values, of any type, into sorted pages.

    Use this only when the values themselves are wanted.  A key has as many
    rows as it has pages, so no row and no task holds a hot key whole.  By
    default a page takes at most ``2 ** PAGE_BITS`` rows that lie together in
    the input; ``page`` gives another rule, such as a range of the values.
    """
    pages = F.shiftright(F.monotonically_increasing_id(), PAGE_BITS) if page is None else page
    return (
        df.withColumn(page_name, pages)
        .groupBy(*keys, page_name)
        .agg(F.array_sort(F.collect_list(value)).alias(name))
    )


def fold_values(values: Column | str, zero: Column | int = 0, step=None) -> Column:
    """Fold an array column from ``zero`` with ``step(acc, x)`` (default: add, skipping nulls)."""
    z = F.lit(zero).cast("bigint") if isinstance(zero, int) else zero
    if step is None:
        def step(acc, x):
            return acc + F.coalesce(x.cast("bigint"), F.lit(0).cast("bigint"))
    return F.aggregate(_col(values), z, step)
