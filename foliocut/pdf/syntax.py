"""Parse and serialize PDF values.

Dictionaries, arrays, integers and null map to their Python equivalents. Names, strings, reals
and booleans are kept as raw bytes, because jobs only compare or copy them.
"""

import re
from collections.abc import Callable
from typing import Any


class PdfError(Exception):
    """The input cannot be parsed as a PDF."""


class TruncatedDataError(PdfError):
    """The input ends in the middle of a value."""


class UnsupportedPdfError(PdfError):
    """The file may be valid, but requires a feature that is not implemented."""


class Ref(int):
    """A reference to an indirect object, stored as its object number."""


WHITESPACE_OR_COMMENTS = rb"[\0\s]*+(?:%[^\r\n]*+[\0\s]*+)*+"
REGULAR_CHAR = rb"[^\0\s()<>\[\]{}/%]"
_TOKEN_KINDS = (
    rb"(/%b*+)" % REGULAR_CHAR,
    rb"(\d++)\s++\d++\s++R",
    rb"\[((?:\s*+\d++\s++\d++\s++R(?=[\s\]]))++)\s*+\]",
    rb"(<<|\[)",
    rb"(>>|\])",
    rb"([+-]?\d++)(?!\.)",
    rb"(\()",
    rb"(null)",
    rb"([+-]?\d*+\.\d*+|true|false|<[\0\s0-9A-Fa-f]*+>)",
)
_NAME, _REF, _REF_ARRAY, _OPEN, _CLOSE, _INTEGER, _STRING, _NULL = range(1, 9)
_TOKEN = re.compile(WHITESPACE_OR_COMMENTS + b"(?:" + b"|".join(_TOKEN_KINDS) + b")")
_INCOMPLETE_TOKEN = re.compile(
    WHITESPACE_OR_COMMENTS + rb"(?:<[\0\s0-9A-Fa-f]*+|\S{0,5})\Z"
)
_STRING_DELIMITER = re.compile(rb"\\.|[()]", re.DOTALL)
_NAME_ESCAPE_BYTE = ord("#")
_NAME_ESCAPE = re.compile(rb"#([0-9A-Fa-f]{2})")

# Fast path for plain dictionaries: those with shallow nesting and no strings, comments or escapes,
# which covers most pages, fonts and streams. A single regex search extracts all their entries,
# which is much cheaper than matching token by token.
PLAIN_DICT_PATTERN = rb"<<(?:[^<>()%#]++|<<(?:[^<>()%#]++|<<[^<>()%#]*+>>)*+>>)*+>>"
_PLAIN_VALUES = (
    rb"(/%b*+)" % REGULAR_CHAR,
    rb"(\d++)\s++\d++\s++R",
    rb"(\d++)(?!\.)",
    rb"(%b|\[[^\[\]]*+\]|%b++)" % (PLAIN_DICT_PATTERN, REGULAR_CHAR),
)
_NUMBER_ARRAY = re.compile(rb"\[(?:\s*+\d++(?:\.\d*+)?+(?=[\s\]]))*+\s*+\]")
_PLAIN_ENTRY = re.compile(
    rb"(?:(/%b*+)\s*+(?:%b)\s*+|\S.*)" % (REGULAR_CHAR, b"|".join(_PLAIN_VALUES)),
    re.DOTALL,
)


def parse(data: bytes, position: int = 0) -> tuple[Any, int]:
    """Parse the value that starts at `position` and return it with its end offset."""
    stack: list[tuple[bytes, list | None]] = []
    items = None
    while token := _TOKEN.match(data, position):
        kind, position = token.lastindex, token.end()
        value = token[kind]
        if kind == _NAME:
            if _NAME_ESCAPE_BYTE in value:
                value = _NAME_ESCAPE.sub(_unescape_letter, value)
        elif kind == _REF:
            value = Ref(value)
        elif kind == _INTEGER:
            value = int(value)
        elif kind == _OPEN:
            stack.append((b"]" if value == b"[" else b">>", items))
            items = []
            continue
        elif kind == _CLOSE:
            if not stack or stack[-1][0] != value:
                break
            value = items if value == b"]" else _build_dictionary(items)
            items = stack.pop()[1]
        elif kind == _REF_ARRAY:
            value = list(map(Ref, value.split()[::3]))
        elif kind == _STRING:
            start = position - 1
            position = _find_string_end(data, position)
            value = data[start:position]
        elif kind == _NULL:
            value = None
        if items is None:
            return value, position
        items.append(value)
    if _INCOMPLETE_TOKEN.match(data, position):
        raise TruncatedDataError("an object is cut off")
    raise PdfError("an object is malformed")


def parse_plain_dict(text: bytes, cache: dict[bytes, Any]) -> dict:
    """Parse a dictionary matched by `PLAIN_DICT_PATTERN`.

    A `PdfError` does not mean the input is invalid, only that the caller must fall back to `parse`.

    Pages in a file often repeat the same box and resources. `cache` stores these values by their
    source text, so they are parsed once and shared. Cached values must not be mutated.
    """
    entries = {}
    for key, name, ref, integer, raw_value in _PLAIN_ENTRY.findall(
        text, 2, len(text) - 2
    ):
        if name:
            entries[key] = name
        elif ref:
            entries[key] = Ref(ref)
        elif integer:
            entries[key] = int(integer)
        elif raw_value in cache:
            entries[key] = cache[raw_value]
        else:
            entries[key] = cache[raw_value] = _parse_plain_value(raw_value, cache)
    return entries


def serialize(
    value: Any,
    renumber: Callable[[Ref], int],
    prune: Callable[[dict], dict] = dict,
    cache: dict[int, tuple[Any, bytes]] | None = None,
) -> bytes:
    """Serialize a value, mapping references with `renumber` and filtering entries with `prune`.

    Pass the same `cache` across calls to serialize shared entries only once.
    """
    kind = type(value)
    if kind is dict:
        entries = []
        cache = {} if cache is None else cache
        for key, item in prune(value).items():
            kind = type(item)
            if kind is bytes:
                entries.append(b"%b %b" % (key, item))
            elif kind is Ref:
                entries.append(b"%b %d 0 R" % (key, renumber(item)))
            elif kind is int:
                entries.append(b"%b %d" % (key, item))
            else:
                if id(item) not in cache:
                    # Keep a reference to the item so its id cannot be reused by another object.
                    cache[id(item)] = item, serialize(item, renumber, prune, cache)
                entries.append(b"%b %b" % (key, cache[id(item)][1]))
        return b"<< %b >>" % b" ".join(entries)
    if kind is bytes:
        return value
    if kind is Ref:
        return b"%d 0 R" % renumber(value)
    if kind is list:
        tokens = [
            b"%d" % x if type(x) is int else serialize(x, renumber, prune)
            for x in value
        ]
        return b"[%b]" % b" ".join(tokens)
    return b"null" if value is None else b"%d" % value


def plain_name(name: bytes) -> bytes:
    """Decode all hex escapes in a PDF name so that equivalent names compare equal."""
    return _NAME_ESCAPE.sub(lambda escape: bytes([int(escape[1], 16)]), name)


def _parse_plain_value(text: bytes, cache: dict[bytes, Any]) -> Any:
    if text.startswith(b"<<"):
        return parse_plain_dict(text, cache)
    if _NUMBER_ARRAY.match(text):
        return [
            int(token) if token.isdigit() else token for token in text[1:-1].split()
        ]
    value, end = parse(text)
    if end < len(text):
        raise PdfError("an entry has more than one value")
    return value


def _build_dictionary(items: list) -> dict:
    try:
        return dict(zip(items[::2], items[1::2], strict=True))
    except (TypeError, ValueError) as error:
        raise PdfError("a dictionary is malformed") from error


def _unescape_letter(escape: re.Match) -> bytes:
    character = bytes([int(escape[1], 16)])
    return character if character.isalnum() else escape[0]


def _find_string_end(data: bytes, position: int) -> int:
    depth = 1
    for delimiter in _STRING_DELIMITER.finditer(data, position):
        depth += (delimiter[0] == b"(") - (delimiter[0] == b")")
        if depth == 0:
            return delimiter.end()
    raise TruncatedDataError("a string is cut off")
