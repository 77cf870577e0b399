"""Rendering typed values as text lines.

Keys and values stay typed columns through a job; they become strings only
here, just before a sink.  Integers and arrays use Spark's casts, which give
the Java forms (``-2147483648``, ``[1, 2, null]``).  Doubles need more care:
Java's ``Double.toString`` on the JVM Spark runs on is not always the shortest
round-tripping decimal, so :func:`double_text` formats doubles from Python's
shortest representation in an Arrow-batched pandas UDF.  It is meant for
report columns of a few rows (a mean, a total), not for bulk data.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_value_line(key: Column | str, value: Column | str) -> Column:
    """``key: value``, the report line format."""
    return F.concat(_col(key), F.lit(": "), _col(value).cast("string"))


def joined_key(left: Column | str, right: Column | str, sep: str) -> Column:
    """Two key parts rendered as one, such as ``Accounts,Ada`` or ``HR, Ada``."""
    return F.concat(_col(left), F.lit(sep), _col(right))


def number_text(c: Column | str) -> Column:
    """Integers as plain decimal; null stays null."""
    return _col(c).cast("string")


def list_text(c: Column | str, null_text: str = "null") -> Column:
    """An array as ``[1, 2, 3]``; null elements as ``null``; a null array as ``null_text``."""
    return F.coalesce(_col(c).cast("string"), F.lit(null_text))


def java_double_string(x: float) -> str:
    """Java's ``Double.toString`` layout over the shortest round-tripping digits.

    Plain notation with at least one digit after the point when
    ``1e-3 <= |x| < 1e7``, otherwise ``d.dddE<exp>`` (``1.25E7``, ``1.0E-5``).
    """
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign, digit_tuple, exponent = Decimal(repr(x)).as_tuple()
    digits = "".join(map(str, digit_tuple))
    # value = 0.<digits> * 10**point
    point = len(digits) + exponent
    stripped_digits = digits.rstrip("0") or "0"
    prefix = "-" if sign else ""
    magnitude = abs(x)
    if 1e-3 <= magnitude < 1e7:
        if point <= 0:
            whole, frac = "0", "0" * (-point) + stripped_digits
        elif point >= len(stripped_digits):
            whole, frac = stripped_digits + "0" * (point - len(stripped_digits)), "0"
        else:
            whole, frac = stripped_digits[:point], stripped_digits[point:]
        return f"{prefix}{whole}.{frac}"
    mantissa_frac = stripped_digits[1:] or "0"
    return f"{prefix}{stripped_digits[0]}.{mantissa_frac}E{point - 1}"


@F.pandas_udf(StringType())
def _double_text_udf(values: pd.Series) -> pd.Series:
    return values.map(java_double_string)


def double_text(c: Column | str) -> Column:
    """A double as Java prints it, shortest round-trip digits; null stays null."""
    c = _col(c)
    return F.when(c.isNotNull(), _double_text_udf(c))
