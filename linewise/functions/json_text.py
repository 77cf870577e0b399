"""The entries of a JSON object as text, exactly as they are written.

Spark's own JSON functions read numbers into doubles, so that 1.50 comes back
as 1.5 and long numbers lose digits.
"""

from __future__ import annotations

import json
import re
from json.decoder import scanstring


def _refuse(name: str) -> None:
    """NaN and the infinities are no JSON."""
    raise ValueError(name)


_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse)
_BLANKS = re.compile(r"[ \t\n\r]*")
_STRING_OR_BLANKS = re.compile(r'("(?:[^"\\]|\\.)*")|[ \t\n\r]+')


def object_entries(text: str | None) -> dict[str, str | None]:
    """Name and value of every entry of the JSON object in ``text``.

    Strings come without quotes and with their escapes resolved, numbers, true
    and false as written, null as None, and nested arrays and objects as written
    but without white space between their parts.  Of entries with one name the
    last counts.  Null and text that is no JSON object have no entries; so has
    an object nested deeper than Python can follow.
    """
    try:
        entries = _DECODER.decode(text or "")
    except (ValueError, RecursionError):
        return {}
    if not isinstance(entries, dict):
        return {}
    if any(isinstance(v, (dict, list)) for v in entries.values()):
        entries |= _nested(text)
    return {_valid(k): _value_text(v) for k, v in entries.items()}


def _nested(text: str) -> dict[str, str]:
    """The arrays and objects among the entries of valid ``text``, as written."""
    found, at = {}, text.index("{") + 1
    while True:
        name, at = scanstring(text, text.index('"', at) + 1)
        start = _BLANKS.match(text, text.index(":", at) + 1).end()
        value, at = _DECODER.scan_once(text, start)
        if isinstance(value, (dict, list)):
            found[name] = _STRING_OR_BLANKS.sub(lambda m: m[1] or "", text[start:at])
        else:
            found.pop(name, None)
        at = _BLANKS.match(text, at).end()
        if text[at] == "}":
            return found


def _value_text(value: str | bool | None) -> str | None:
    if isinstance(value, bool):
        return "true" if value else "false"
    return value if value is None else _valid(value)


def _valid(text: str) -> str:
    """Half a surrogate pair, which an escape can give, becomes the replacement character."""
    return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
