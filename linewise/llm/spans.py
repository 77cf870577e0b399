"""Column expressions that locate regular-expression matches in texts.

Spark returns the matched strings but not where they stand, so positions are
summed from the lengths of the matches and of the text between them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lengths summed in one run; keeps the work linear for texts full of matches.
RUN = 1000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _totals(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """0 and the running totals of a short array of bigints."""
    start = F.array(F.lit(0).cast("long"))
    return F.aggregate(
        values, start, lambda sums, n: F.concat(sums, F.array(add(F.element_at(sums, -1), n)))
    )


def starts(values: Column, add: Callable[[Column, Column], Column] = Column.__add__) -> Column:
    """For each element of an array of bigints, the sum of those before it.

    ``add`` may be another associative function that leaves a number as it is
    when the other one is 0, such as the greatest of positive numbers.
    """
    runs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.floor((F.size(values) - 1) / RUN), F.lit(0)).cast("int")),
        lambda i: _totals(F.slice(values, i * RUN + 1, RUN), add),
    )

    def shifted(runs: Column) -> Column:
        return let(
            _totals(F.transform(runs, lambda run: F.element_at(run, -1)), add),
            lambda before: F.flatten(
                F.transform(
                    runs,
                    lambda run, i: F.transform(
                        F.slice(run, F.lit(1), F.size(run) - 1), lambda at: add(at, F.get(before, i))
                    ),
                )
            ),
        )

    return let(runs, shifted)


def count_words(text: Column, separators: str) -> Column:
    """How many non-empty pieces the characters of the class ``separators`` leave.

    Cutting at a class of few characters is several times faster than matching
    the words themselves.
    """
    return let(
        F.split(text, f"[{separators}]+", -1),
        lambda pieces: (
            F.size(pieces)
            - (F.get(pieces, F.lit(0)) == "").cast("int")
            - ((F.element_at(pieces, -1) == "") & (F.size(pieces) > 1)).cast("int")
        ).cast("long"),
    )


def match_spans(text: Column, pattern: str | Column) -> Column:
    """Non-overlapping matches of ``pattern``, leftmost first.

    Returns array<struct<start, end, value>>; positions are code points from
    0, the end exclusive.  ``pattern`` must not match the empty string.  A
    text without a match, or a null text, gives an empty array.
    """
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern

    def located(found: Column) -> Column:
        gaps = F.split(text, regex, -1)
        steps = F.zip_with(
            F.slice(gaps, F.lit(1), F.size(found)),
            found,
            lambda gap, value: F.array(F.length(gap).cast("long"), F.length(value).cast("long")),
        )
        return let(
            starts(F.flatten(steps)),
            lambda at: F.transform(
                found,
                lambda value, i: F.struct(
                    F.get(at, 2 * i + 1).alias("start"),
                    (F.get(at, 2 * i + 1) + F.length(value)).alias("end"),
                    value.alias("value"),
                ),
            ),
        )

    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    found = F.regexp_extract_all(text, regex, F.lit(0))
    return let(found, lambda found: F.when(F.size(found) > 0, located(found)).otherwise(none))


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced once by its ``mark``; spans that overlap become one.

    ``spans`` is an array of structs with start, end and mark in order of their
    starts.  The first of overlapping spans gives the mark.
    """

    def replaced(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: s["end"].cast("long"))
        covered = starts(ends, F.greatest)  # how far the spans before each one reach
        joint = F.zip_with(spans, covered, lambda s, at: F.struct(s["start"].alias("start"), s["mark"].alias("mark"), at.alias("before")))
        first = F.filter(joint, lambda s: s["start"] >= s["before"])
        return let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{RUN}}}"), F.lit(0)), lambda parts: joined(parts, first, F.array_max(ends)))

    def joined(parts: Column, first: Column, last: Column) -> Column:
        pieces = F.transform(first, lambda s: F.array(_cut(parts, s["before"], s["start"]), s["mark"]))
        return F.concat(F.array_join(F.flatten(pieces), ""), _cut(parts, last, F.size(parts).cast("long") * RUN))

    return F.when(F.size(spans) > 0, let(spans, replaced)).otherwise(text)


def _cut(parts: Column, start: Column, end: Column) -> Column:
    """Code points ``start`` to ``end`` of a text that comes in parts of ``RUN``."""
    skipped = F.floor(start / RUN)
    held = F.slice(parts, (skipped + 1).cast("int"), (F.ceil(end / RUN) - skipped).cast("int"))
    length = F.greatest(end - start, F.lit(0)).cast("int")
    return F.substring(F.array_join(held, ""), (start - skipped * RUN + 1).cast("int"), length)
