"""Column expressions for splitting and trimming lines.

Record files are split the way Java's ``String.split`` does with a one
character separator: pieces between separators, no quoting or trimming, and
trailing empty pieces dropped.  That gives three edge cases that differ from
Spark's ``split``:

* an empty line has one field, the empty string;
* a line made only of separators has no fields at all;
* ``"a,b,c,"`` has three fields, not four.

All expressions here are built-in Spark functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Java's String.trim() removes from both ends: every code point
# from U+0000 to U+0020 (controls, tab, CR, LF and the space).  A no-break
# space (U+00A0) is not among them.
JAVA_TRIM_CHARS = "".join(chr(code) for code in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_sep(sep: str) -> None:
    if len(sep) != 1:
        raise ValueError(f"separator must be one character, got {sep!r}")


def stripped(line: Column | str, sep: str = ",") -> Column:
    """The line with trailing separators removed (what is left to split)."""
    _check_sep(sep)
    return F.rtrim(_col(line), F.lit(sep))


def field_count(line: Column | str, sep: str = ",") -> Column:
    """Number of fields of ``line`` under Java split semantics, as an int.

    Null stays null.  Prefer :func:`has_fields` when only a minimum matters:
    it stops scanning at the last separator it needs.
    """
    _check_sep(sep)
    line = _col(line)
    body = stripped(line, sep)
    return (
        F.when(line.isNull(), F.lit(None))
        .when(line == "", F.lit(1))
        .when(body == "", F.lit(0))
        .otherwise(F.size(F.split(body, re.escape(sep), -1)))
        .cast("int")
    )


def has_fields(line: Column | str, k: int, sep: str = ",") -> Column:
    """Whether ``line`` has at least ``k`` fields (Java split semantics).

    Looks only as far as the ``k - 1``-th separator and compares byte
    lengths of string slices, so long lines are not scanned to the end.
    """
    _check_sep(sep)
    line = _col(line)
    body = stripped(line, sep)
    if k <= 0:
        return line.isNotNull()
    if k == 1:
        return (line == "") | (body != "")
    return F.octet_length(F.substring_index(body, sep, k - 1)) < F.octet_length(body)


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """All fields of ``line`` as ``array<string>`` under Java split semantics."""
    _check_sep(sep)
    line = _col(line)
    body = stripped(line, sep)
    empty = F.array().cast("array<string>")
    return F.when((body == "") & (line != ""), empty).otherwise(
        F.split(body, re.escape(sep), -1)
    )


def field_at(line: Column | str, position: int, sep: str = ",", checked: bool = False) -> Column:
    """Field ``position`` (0-based) of ``line``, or null when the line is shorter.

    The field is cut out with ``substring_index``, which scans the line only
    up to the separator after the field; nothing else of the line is split.
    ``checked`` says the caller already kept only lines long enough, so the
    length guard is left out.
    """
    _check_sep(sep)
    body = stripped(line, sep)
    piece = F.substring_index(F.substring_index(body, sep, position + 1), sep, -1)
    if position == 0:
        # the first field needs only one cut
        piece = F.substring_index(body, sep, 1)
    return piece if checked else F.when(has_fields(line, position + 1, sep), piece)


def quoted_pieces(line: Column | str, sep: str = ",") -> Column:
    """Fields of ``line`` as ``array<string>``, where quoted ones may hold ``sep``.

    A field that starts with a double quote runs to its closing quote; two
    double quotes inside it stand for one.  Elsewhere quotes are ordinary
    characters.  Every field comes with the separator before it and its quotes
    (see :func:`piece_text`); empty fields are kept.  The result is null where a
    closing quote is missing or is not followed by ``sep`` or the end.
    """
    _check_sep(sep)
    s = re.escape(sep)
    led = F.concat(F.lit(sep), _col(line))  # every field then follows a separator
    quoted = rf'"[^"]*+(?:""[^"]*+)*+"(?={s}|\z)'
    pieces = F.regexp_extract_all(led, F.lit(rf'{s}({quoted}|[^"{s}][^{s}]*+|(?={s}|\z))'), F.lit(0))
    return F.when(F.octet_length(F.array_join(pieces, "")) == F.octet_length(led), pieces)


def piece_text(piece: Column) -> Column:
    """The text of one of :func:`quoted_pieces`, without its separator and quotes."""
    quoted = F.substring(piece, F.lit(2), F.lit(1)) == '"'
    inside = F.replace(F.substring(piece, F.lit(3), F.length(piece) - 3), F.lit('""'), F.lit('"'))
    return F.when(quoted, inside).otherwise(F.substring(piece, F.lit(2), F.length(piece)))


def prefix_before(line: Column | str, sep: str = ",") -> Column:
    """Text of ``line`` before the first ``sep``, or the whole line without one."""
    _check_sep(sep)
    return F.substring_index(_col(line), sep, 1)


def java_trim(c: Column | str) -> Column:
    """Remove leading and trailing characters with code point U+0020 or lower."""
    return F.btrim(_col(c), F.lit(JAVA_TRIM_CHARS))


def token_count(line: Column | str, sep: str = " ") -> Column:
    """Number of ``sep``-separated tokens of ``line`` (Java split semantics).

    An empty line has one (empty) token and a line of only separators none;
    tabs and no-break spaces are ordinary characters when ``sep`` is a space.
    """
    return field_count(line, sep)


def tokens(line: Column | str, sep: str = " ") -> Column:
    """The tokens of ``line`` as ``array<string>`` (Java split semantics)."""
    return split_fields(line, sep)


def strip_final_cr(c: Column | str) -> Column:
    """Drop one carriage return at the very end, left by CRLF line endings."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
