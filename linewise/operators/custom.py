"""Extension points for user logic: row functions, predicates, row generators
and mergeable aggregates.

Prefer expressing user logic as Column -> Column functions built from
``pyspark.sql.functions``; they run inside the JVM with code generation.
When Python is unavoidable, everything here moves data in Arrow batches
(pandas UDFs, ``mapInPandas``), never row by row through
pickle.

Mergeable aggregates come in two forms:

* :class:`ExpressionAggregate` - the state is a set of built-in aggregates and
  the result an expression over them (a mean is ``sum / count``).  Spark runs
  the partial, merge and final steps itself.  Preferred.
* :class:`MergeableAggregate` - four Python callbacks (create, add, merge,
  extract).  Each task folds its rows into one state per key with
  ``mapInPandas`` and flushes states at a size limit, so a task never holds
  more than ``flush_keys`` states; only states are shuffled (hash-partitioned
  by key), and a second ``mapInPandas`` merges the few states of each key in
  its partition and extracts the result, many keys per Arrow batch.
  A hot key costs one state per task, not its rows.  ``merge`` must be
  associative and commutative, since states meet in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


#: Rows that a row generator hands back together.
OUTPUT_ROWS = 10_000


def udf_scalar(fn: Callable, return_type: str, vectorized: bool = True) -> Callable[..., Column]:
    """Wrap a Python function as a column function with a declared result type.

    ``vectorized`` functions take and return ``pandas.Series`` (Arrow
    batches); otherwise ``fn`` takes plain values and runs as an
    Arrow-optimised Python UDF.
    """
    if vectorized:
        return F.pandas_udf(fn, return_type)
    return F.udf(fn, return_type, useArrow=True)


def udf_predicate(df: DataFrame, predicate: Column | Callable[[DataFrame], Column]) -> DataFrame:
    """Filter ``df`` with a boolean Column or a function of the frame giving one."""
    cond = predicate if isinstance(predicate, Column) else predicate(df)
    return df.where(cond)


def udtf_rows(
    df: DataFrame,
    fn: Callable[[dict], Iterable[tuple]],
    schema: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Run a row generator: ``fn(row)`` yields any number of output tuples.

    Rows are handed over in Arrow batches, as dicts of plain values; ``schema``
    is the DDL schema of the output tuples.
    """
    source = df.select(*columns) if columns else df
    arrow = to_arrow_schema(T._parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([out for record in batch.to_pylist() for out in fn(record)], arrow)

    return source.mapInArrow(run, schema)


def udtf_per_key(
    df: DataFrame, fn: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Run a row generator over the rows of each key, in order.

    ``fn(rows)`` gets one key's rows one after another, as tuples of the keys
    and then the other columns, and yields any number of output tuples.  The
    rows stream through in Arrow batches and are never held together, so ``fn``
    should keep little of them: a hot key then costs time in one task, not
    memory.
    """
    arrow = to_arrow_schema(T._parse_datatype_string(schema))
    source = df.select(*keys, *[c for c in df.columns if c not in keys])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found = (out for _, own in groupby(rows, lambda row: _comparable(row[: len(keys)])) for out in fn(own))
        while block := list(islice(found, OUTPUT_ROWS)):
            yield _batch(block, arrow)

    return source.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)


def _batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Rows of plain values as an Arrow batch; null, NaN and large integers stay as they are."""
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    arrays = [pa.array(c, field.type, from_pandas=False) for c, field in zip(columns, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _comparable(key: Sequence) -> tuple:
    """A key that equals itself even where it holds NaN."""
    return tuple("NaN" if isinstance(k, float) and k != k else (k,) for k in key)


@dataclass(frozen=True)
class ExpressionAggregate:
    """An aggregate whose state is built-in aggregates and whose result is an expression.

    ``partials`` maps state names to aggregate Columns; ``finish`` maps
    result names to functions of the state Columns.
    """

    partials: Mapping[str, Callable[[Column], Column]]
    finish: Mapping[str, Callable[[Mapping[str, Column]], Column]]

    def run(self, df: DataFrame, value: Column | str, keys: Sequence[str] = ()) -> DataFrame:
        """Aggregate ``value`` of ``df`` globally or per ``keys``; one row per key."""
        v = F.col(value) if isinstance(value, str) else value
        agg = df.groupBy(*keys).agg(*[make(v).alias(name) for name, make in self.partials.items()])
        state = {name: F.col(name) for name in self.partials}
        return agg.select(*keys, *[make(state).alias(name) for name, make in self.finish.items()])


# Mean as sum over count of the non-null values; NaN for an empty state.
MEAN_EXPRESSION = ExpressionAggregate(
    partials={
        "n": lambda v: F.count(v),
        "_sum": lambda v: F.sum(v.cast("double")),
    },
    finish={
        "n": lambda s: s["n"],
        "mean": lambda s: F.when(s["n"] > 0, s["_sum"] / s["n"]).otherwise(F.lit(float("nan"))),
    },
)


@dataclass(frozen=True)
class MergeableAggregate:
    """A user aggregate given as create, add, merge and extract callbacks.

    * ``create()`` returns an empty state, a dict matching ``state_schema``;
    * ``add(state, values)`` folds a ``pandas.Series`` of non-null input
      values into a state and returns it;
    * ``merge(a, b)`` combines two states (associative, commutative);
    * ``extract(state)`` returns a dict matching ``result_schema``.
    """

    state_schema: str
    result_schema: str
    create: Callable[[], dict]
    add: Callable[[dict, pd.Series], dict]
    merge: Callable[[dict, dict], dict]
    extract: Callable[[dict], dict]
    flush_keys: int = 50_000

    def run(self, df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
        """Aggregate column ``value`` of ``df`` globally or per ``keys``.

        Globally, an input with no rows gives no row.  Per key, every key seen
        gets a row, even if all its values were null (its state stays empty).
        """
        key_list = list(keys) or ["_global"]
        source = df.select(*keys, F.col(value).alias("_v"))
        if not keys:
            source = source.withColumn("_global", F.lit(0))
        key_fields = [source.schema[k] for k in key_list]
        states = T._parse_datatype_string(self.state_schema)
        results = T._parse_datatype_string(self.result_schema)
        partial_schema = T.StructType(key_fields + states.fields)
        final_schema = T.StructType(key_fields + results.fields)
        partial_arrow, final_arrow = to_arrow_schema(partial_schema), to_arrow_schema(final_schema)
        create, add, merge, extract = self.create, self.add, self.merge, self.extract
        flush_keys = self.flush_keys

        def fold_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            open_states: dict[tuple, tuple] = {}

            def flush() -> pa.RecordBatch:
                rows = [(*key, *(state[n] for n in states.names)) for key, state in open_states.values()]
                open_states.clear()
                return _batch(rows, partial_arrow)

            for batch in batches:
                rows_of: dict[tuple, tuple[tuple, list[int]]] = {}
                for i, key in enumerate(zip(*(batch.column(k).to_pylist() for k in key_list), strict=True)):
                    rows_of.setdefault(_comparable(key), (key, []))[1].append(i)
                for same, (key, rows) in rows_of.items():
                    values = batch.column("_v").take(pa.array(rows)).drop_null().to_pandas()
                    state = open_states[same][1] if same in open_states else create()
                    open_states[same] = key, add(state, values)
                if len(open_states) >= flush_keys:
                    yield flush()
            yield flush()

        def merge_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # States come sorted by key, so a key is complete when the next one starts.
            key = state = same = None
            for batch in batches:
                done = []
                for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    new_key, new = row[: len(key_list)], dict(zip(states.names, row[len(key_list) :], strict=True))
                    if _comparable(new_key) == same:
                        state = merge(state, new)
                        continue
                    if same is not None:
                        done.append((*key, *finished(state)))
                    key, state, same = new_key, new, _comparable(new_key)
                yield _batch(done, final_arrow)
            if same is not None:
                yield _batch([(*key, *finished(state))], final_arrow)

        def finished(state: dict) -> list:
            result = extract(merge(create(), state))
            return [result[n] for n in results.names]

        return (
            source.mapInArrow(fold_partitions, partial_schema)
            .repartition(*key_list)
            .sortWithinPartitions(*key_list)
            .mapInArrow(merge_partitions, final_schema)
            .select(*keys, *results.names)
        )


def _mean_create() -> dict:
    return {"total": 0.0, "count": 0}


def _mean_add(state: dict, values: pd.Series) -> dict:
    arr = values.to_numpy(dtype="float64")
    # numpy's sum propagates NaN, as the mean must
    return {"total": state["total"] + float(arr.sum()), "count": state["count"] + int(arr.size)}


def _mean_merge(a: dict, b: dict) -> dict:
    return {"total": a["total"] + b["total"], "count": a["count"] + b["count"]}


def _mean_extract(state: dict) -> dict:
    n = state["count"]
    return {"n": n, "mean": state["total"] / n if n else float("nan")}


# The mean as four callbacks, the same aggregate as MEAN_EXPRESSION.
MEAN_CALLBACKS = MergeableAggregate(
    state_schema="total double, count bigint",
    result_schema="n bigint, mean double",
    create=_mean_create,
    add=_mean_add,
    merge=_mean_merge,
    extract=_mean_extract,
)


def _stats_create() -> dict:
    return {"count": 0, "total": 0.0, "low": float("inf"), "high": float("-inf")}


def _stats_add(state: dict, values: pd.Series) -> dict:
    arr = values.to_numpy(dtype="float64")
    if arr.size == 0:
        return state
    return {
        "count": state["count"] + int(arr.size),
        "total": state["total"] + float(arr.sum()),
        "low": min(state["low"], float(arr.min())),
        "high": max(state["high"], float(arr.max())),
    }


def _stats_merge(a: dict, b: dict) -> dict:
    return {
        "count": a["count"] + b["count"],
        "total": a["total"] + b["total"],
        "low": min(a["low"], b["low"]),
        "high": max(a["high"], b["high"]),
    }


def _stats_extract(state: dict) -> dict:
    n = state["count"]
    return {
        "n": n,
        "min_value": state["low"] if n else None,
        "max_value": state["high"] if n else None,
        "mean": state["total"] / n if n else float("nan"),
    }


# Count, minimum, maximum and mean of the non-null values in one pass.
SUMMARY_CALLBACKS = MergeableAggregate(
    state_schema="count bigint, total double, low double, high double",
    result_schema="n bigint, min_value double, max_value double, mean double",
    create=_stats_create,
    add=_stats_add,
    merge=_stats_merge,
    extract=_stats_extract,
)
