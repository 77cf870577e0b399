"""Row operators on delimited records: split, project, validate, filter, key.

Records are lines split on a one-character separator with Java split
semantics (see :mod:`linewise.functions.text`).  Fields are addressed by
zero-based position and named once, when projected.  Everything here is a
narrow transformation: no shuffle, fully inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.text import field_at, field_count, has_fields, java_trim, split_fields, token_count, tokens

SHORT_RECORD_POLICIES = ("fail", "drop", "null")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_records(df: DataFrame, line: str = "value", sep: str = ",", out: str = "fields") -> DataFrame:
    """Add ``out`` (the fields as ``array<string>``) and ``n_fields``."""
    return df.withColumns(
        {out: split_fields(line, sep), "n_fields": field_count(line, sep)}
    )


def with_field_count(df: DataFrame, line: str = "value", sep: str = ",", out: str = "n_fields") -> DataFrame:
    """Add the number of fields of ``line`` as ``out``."""
    return df.withColumn(out, field_count(line, sep))


def require_fields(df: DataFrame, ok: Column, line: str = "value", min_fields: int | None = None) -> DataFrame:
    """Fail the job on any row where ``ok`` is false; other rows pass unchanged.

    The check is a filter over every row that raises on a bad record, so it
    runs in the same scan as the rest of the job and cannot be pruned away
    by column pruning.
    """
    what = f"fewer than {min_fields} fields" if min_fields is not None else "a failed check"
    message = F.concat(F.lit(f"record with {what}: "), F.coalesce(F.col(line), F.lit("<null>")))
    return df.where(F.when(~ok, F.raise_error(message)).otherwise(F.lit(True)))


def project_fields(
    df: DataFrame,
    positions: Mapping[str, int],
    line: str = "value",
    sep: str = ",",
    policy: str = "null",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Select fields of ``line`` by position under names, plus ``keep`` columns.

    ``policy`` says what happens to a line too short for the highest position:
    ``fail`` stops the job, ``drop`` skips the line, ``null`` gives nulls.
    """
    if policy not in SHORT_RECORD_POLICIES:
        raise ValueError(f"policy must be one of {SHORT_RECORD_POLICIES}")
    need = max(positions.values()) + 1
    long_enough = has_fields(line, need, sep)
    staged = df
    if policy == "fail":
        staged = require_fields(df, long_enough, line, need)
    elif policy == "drop":
        staged = df.where(long_enough)
    checked = policy != "null"
    cols = [F.col(k) for k in keep]
    cols += [field_at(line, pos, sep, checked).alias(name) for name, pos in positions.items()]
    return staged.select(*cols)


def filter_equals(df: DataFrame, column: Column | str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (null never matches)."""
    return df.where(_col(column) == F.lit(value))


def filter_trimmed_equals(df: DataFrame, column: Column | str, values: list[str] | tuple[str, ...]) -> DataFrame:
    """Rows whose Java-trimmed ``column`` is one of ``values``; the row is unchanged."""
    return df.where(java_trim(column).isin(list(values)))


def key_by(
    df: DataFrame, keys: Mapping[str, Column | str], value: Column | int = 1, value_name: str = "value"
) -> DataFrame:
    """Pair each row's key columns with a value (a constant 1 by default)."""
    v = F.lit(value) if isinstance(value, int) else value
    return df.select(*[_col(c).alias(k) for k, c in keys.items()], v.alias(value_name))


def map_constant(df: DataFrame, value: int = 1, name: str = "one") -> DataFrame:
    """Replace every row with a 64-bit constant."""
    return df.select(F.lit(value).cast("bigint").alias(name))


def flat_map_tokens(df: DataFrame, line: str = "value", sep: str = " ", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of ``line``: ``keep`` columns, ``position`` and ``token``."""
    return df.select(*keep, F.posexplode(tokens(line, sep)).alias("position", "token"))


def with_token_count(df: DataFrame, line: str = "value", sep: str = " ", out: str = "n_tokens") -> DataFrame:
    """Add the number of ``sep``-separated tokens of ``line``."""
    return df.withColumn(out, token_count(line, sep))


def map_elements(df: DataFrame, exprs: Mapping[str, Column], keep: tuple[str, ...] = ()) -> DataFrame:
    """One output row per input row: ``keep`` columns plus ``exprs`` under their names."""
    return df.select(*keep, *[expr.alias(name) for name, expr in exprs.items()])


def explode_map_entries(
    df: DataFrame, map_col: str, key: str = "entry_key", value: str = "values", keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per entry of map column ``map_col``, as ``key`` and ``value`` columns."""
    return df.select(*keep, F.explode(map_col).alias(key, value))


def gather_map_entries(
    df: DataFrame, group_keys: tuple[str, ...], key: str, value: str, name: str = "entries"
) -> DataFrame:
    """One map per group from its (``key``, ``value``) rows; keys must be unique per group.

    Each group's map is built in one task, so use it for small groups (a
    handful of entries per map), not for grouping a table by a hot key.
    """
    pairs = F.collect_list(F.struct(F.col(key), F.col(value)))
    return df.groupBy(*group_keys).agg(F.map_from_entries(pairs).alias(name))
