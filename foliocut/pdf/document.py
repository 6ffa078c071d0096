"""Locate the pages of a PDF's latest revision, reading only its xref index and page tree."""

import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, repeat, takewhile
from typing import Any, NamedTuple

from foliocut.pdf.filters import CHUNK_BYTES, decode
from foliocut.pdf.syntax import (
    WHITESPACE_OR_COMMENTS,
    PLAIN_DICT_PATTERN,
    TruncatedDataError,
    PdfError,
    Ref,
    UnsupportedPdfError,
    parse,
    parse_plain_dict,
)

HEADER = b"%PDF-"
ENCRYPTED_MESSAGE = "the file is encrypted"
# An index must fit in memory, and Python workers cannot spill to disk. One that decompresses past
# this limit fails its file instead of crashing the worker. Page content has no such limit.
MAX_INDEX_BYTES = 128 * 2**20

# Attributes that a page inherits from its nearest ancestor unless it defines them itself.
INHERITED_KEYS = (b"/Resources", b"/MediaBox", b"/CropBox", b"/Rotate")

_OBJECT_START = re.compile(WHITESPACE_OR_COMMENTS + rb"(\d++)\s++\d++\s*+obj")
_TRAILER_START = re.compile(rb"(trailer|startxref)")
_PLAIN_STARTXREF = re.compile(rb"startxref\s++(\d++)\s++%%EOF")
_PLAIN_TRAILER = re.compile(rb"trailer\s*+(%b)\s*+startxref" % PLAIN_DICT_PATTERN)
_XREF_TABLE_START = re.compile(rb"\s*xref")
_STREAM_START = re.compile(WHITESPACE_OR_COMMENTS + rb"stream[ \t]*(?:\r\n|\n|\r)")
_STREAM_END = re.compile(rb"[\0\s]*endstream")
_PLAIN_DICTIONARY = re.compile(PLAIN_DICT_PATTERN)
_PLAIN_OBJECT = re.compile(
    rb"(\d++)\s++\d++\s*+obj\s*+(%b)\s*+(?:endobj|(stream)\r?\n)" % PLAIN_DICT_PATTERN
)
_FLATE_ENTRY = rb"(/Filter\s*+/FlateDecode\s*+)?+"
_BARE_STREAM = re.compile(
    rb"(\d++)\s++\d++\s*+obj\s*+<<\s*+%b/Length\s++(\d++)(\s++\d++\s++R)?+\s*+%b>>"
    rb"\s*+stream\r?\n" % (_FLATE_ENTRY, _FLATE_ENTRY)
)
_BARE_INTEGER = re.compile(rb"(\d++)\s++\d++\s*+obj\s*+(\d++)\s*+endobj")
# Fast path: most page tree nodes are pages with no strings and only shallow nesting.
# A single regex match identifies them at a tenth of the cost of parsing.
_NESTED_DICTIONARY = rb"<<(?:[^<>()%]++|<<(?:[^<>()%]++|<<[^<>()%]*+>>)*+>>)*+>>"
_SIMPLE_PAGE = re.compile(
    rb"\s*+(?:(\d++)\s++\d++\s*+obj\s*+)?<<(?:[^<>()%%/]++|/|%b)*?"
    rb"/Type\s*+/Page(?=[\s/>])(?:[^<>()%%]++|%b)*+>>"
    % (_NESTED_DICTIONARY, _NESTED_DICTIONARY)
)
_WINDOW_BYTES = 2048
_LOOKAHEAD_BYTES = 64
_MAX_OBJECTS = 2**23


class Stream(NamedTuple):
    """A stream's dictionary and the offset at which its bytes start."""

    entries: dict
    start: int


class Page(NamedTuple):
    """A page's object number and its dictionary, including inherited attributes."""

    number: int
    entries: dict


class Document:
    """A well-formed, unencrypted PDF. Any other input raises `PdfError` on construction.

    `data` is `bytes`, or any object that supports `len`, slicing, `find` and `rfind` like `bytes`.
    """

    def __init__(self, data: bytes):
        self.data = data
        self.trailer: dict = {}
        # Maps object number to its offset, a Ref to its containing object stream, or None if free.
        self._places: dict[int, int | None] = {}
        self._objects: dict[int, Any] = {}
        self._containers: dict[int, tuple[bytes, dict[int, int]]] = {}
        self._plain_values: dict[bytes, Any] = {}
        self._read_index()
        self._leaves = self._find_leaves()

    @property
    def page_count(self) -> int:
        return len(self._leaves)

    def page_numbers(self) -> list[int]:
        """Return the object numbers of the pages, in page order."""
        return [obj_num for obj_num, _ in self._leaves]

    def pages(self, limit: int | None = None) -> list[Page]:
        """Return the first `limit` pages, or all if None. Only the returned pages are parsed."""
        return [
            self._page(obj_num, inherited)
            for obj_num, inherited in self._leaves[:limit]
        ]

    def get(self, value: Any, *keys: bytes) -> Any:
        """Resolve `value`, then follow `keys` through nested dictionaries; None if absent."""
        if type(value) is Ref:
            value = self._load(value)
        for key in keys:
            if type(value) is dict:
                value = value.get(key)
            elif type(value) is Stream:
                value = value.entries.get(key)
            else:
                return None
            if type(value) is Ref:
                value = self._load(value)
        return value

    def get_list(self, value: Any, *keys: bytes) -> list:
        """Like `get`, but normalize an array, a single item or a missing entry to a list."""
        resolved = self.get(value, *keys)
        if resolved is None:
            return []
        return resolved if isinstance(resolved, list) else [resolved]

    def stream_end(self, stream: Stream) -> int:
        """Return a stream's exclusive end offset. An incorrect /Length is common and tolerated."""
        length = stream.entries.get(b"/Length")
        if type(length) is Ref:
            length = self._load(length)
        if isinstance(length, int) and length >= 0:
            end = stream.start + length
            if _STREAM_END.match(self.data[end : end + _LOOKAHEAD_BYTES]):
                return end
        return self._search_stream_end(stream)

    def chunks(self, stream: Stream) -> Iterator[bytes]:
        """Iterate over a stream's bytes in chunks, decoding all of its filters."""
        end = self.stream_end(stream)
        entries, start = stream
        if 0 < end - start <= CHUNK_BYTES:
            chunks = iter((self.data[start:end],))
        else:
            offsets = range(start, end, CHUNK_BYTES)
            chunks = (self.data[pos : min(pos + CHUNK_BYTES, end)] for pos in offsets)
        if (filters := entries.get(b"/Filter")) is None:
            return chunks
        if type(filters) is bytes and b"/DecodeParms" not in entries:
            return decode(chunks, filters, {})
        decode_params = iter(self.get_list(stream, b"/DecodeParms"))
        for name in self.get_list(stream, b"/Filter"):
            chunks = decode(
                chunks, self.get(name), self.get(next(decode_params, None)) or {}
            )
        return chunks

    def decoded(self, stream: Stream) -> bytes:
        """Return a fully decoded stream, raising if it exceeds `MAX_INDEX_BYTES`."""
        data = bytearray()
        for chunk in self.chunks(stream):
            data += chunk
            if len(data) > MAX_INDEX_BYTES:
                raise UnsupportedPdfError(
                    f"a stream inflates to more than {MAX_INDEX_BYTES} bytes"
                )
        return bytes(data)

    def contents(self, page: dict) -> list[Stream]:
        """Return a page's content streams, in order."""
        resolved = map(self.get, self.get_list(page, b"/Contents"))
        return [content for content in resolved if isinstance(content, Stream)]

    def content_chunks(self, page: dict) -> Iterable[bytes]:
        """Return the decoded chunks of all of a page's content streams."""
        if bare_stream := self.bare_stream(page.get(b"/Contents")):
            dict_bytes, start, end = bare_stream
            raw_chunks = (self.data[start:end],)
            return (
                decode(raw_chunks, b"/FlateDecode", {})
                if b"/Filter" in dict_bytes
                else raw_chunks
            )
        return chain.from_iterable(map(self.chunks, self.contents(page)))

    def bare_stream(self, ref: Any) -> tuple[bytes, int, int] | None:
        """Return a short stream's serialized dictionary, start and end, without parsing it.

        This is a fast path for streams with only /Length and an optional Flate filter, which
        covers nearly all page content. Returns None for any other value.
        """
        if type(ref) is not Ref or not (match := self._match_object(_BARE_STREAM, ref)):
            return None
        _, filter_first, length, is_indirect, filter_last = match.groups()
        length = self._bare_integer(int(length)) if is_indirect else int(length)
        if length is None or length > CHUNK_BYTES:
            return None
        end = (start := self._places[ref] + match.end()) + length
        if not _STREAM_END.match(self.data[end : end + _LOOKAHEAD_BYTES]):
            return None
        if filter_first:
            return b"<< /Filter /FlateDecode /Length %d >>" % length, start, end
        if filter_last:
            return b"<< /Length %d /Filter /FlateDecode >>" % length, start, end
        return b"<< /Length %d >>" % length, start, end

    def link_target(self, annotation: Any) -> Ref | None:
        """Return the page reference in a link annotation's explicit destination, if any."""
        if self.get(annotation, b"/Subtype") != b"/Link":
            return None
        destination = self.get_list(annotation, b"/Dest")
        if not destination and self.get(annotation, b"/A", b"/S") == b"/GoTo":
            destination = self.get_list(annotation, b"/A", b"/D")
        return (
            destination[0] if destination and isinstance(destination[0], Ref) else None
        )

    def _read_index(self) -> None:
        """Read the xref sections from newest to oldest, keeping the latest entry per object."""
        if self.data[: len(HEADER)] != HEADER:
            raise PdfError(
                "the header is missing" if len(self.data) else "the file is empty"
            )
        startxref_pos = self.data.rfind(b"startxref")
        if startxref_pos < 0:
            raise PdfError("startxref is missing")
        match = _PLAIN_STARTXREF.match(
            self.data[startxref_pos : startxref_pos + _LOOKAHEAD_BYTES]
        )
        visited = set()
        offset = (
            int(match[1]) if match else self._read(startxref_pos, _TRAILER_START)[1]
        )
        while offset is not None:
            if type(offset) is not int or offset < 0 or offset in visited:
                raise PdfError("the chain of xref sections is broken")
            visited.add(offset)
            trailer, xref = self._read_section(offset)
            self.trailer = self.trailer or trailer
            if self.trailer.get(b"/Encrypt") is not None:
                raise UnsupportedPdfError(ENCRYPTED_MESSAGE)
            self._places = xref | self._places
            offset = trailer.get(b"/Prev")

    def _read_section(self, offset: int) -> tuple[dict, dict]:
        table_match = _XREF_TABLE_START.match(
            self.data[offset : offset + _LOOKAHEAD_BYTES]
        )
        if not table_match:
            return self._read_stream_section(offset)
        end = self.data.find(b"trailer", offset)
        trailer = self._read_trailer(end) if end >= 0 else None
        if not isinstance(trailer, dict):
            raise PdfError("the trailer is missing")
        tokens, pos, xref = self.data[offset + table_match.end() : end].split(), 0, {}
        while pos < len(tokens):
            first = int(tokens[pos])
            count = int(tokens[pos + 1])
            fields = tokens[pos + 2 : pos + 2 + 3 * count]
            pos = pos + 2 + 3 * count
            if len(fields) != 3 * count:
                raise PdfError("an xref table is malformed")
            for obj_num, (location, entry_type) in enumerate(
                zip(fields[::3], fields[2::3], strict=True), first
            ):
                xref[obj_num] = int(location) if entry_type == b"n" else None
        if b"/XRefStm" in trailer:
            stream_xref = self._read_stream_section(trailer[b"/XRefStm"])[1]
            xref |= {
                obj_num: stream_xref[obj_num]
                for obj_num in stream_xref
                if xref.get(obj_num) is None
            }
        return trailer, xref

    def _read_stream_section(self, offset: int) -> tuple[dict, dict]:
        stream = self._read_object(offset)[1]
        if not isinstance(stream, Stream) or stream.entries.get(b"/Type") != b"/XRef":
            raise PdfError("startxref does not lead to an xref section")
        type_end, location_end, width = accumulate(stream.entries[b"/W"])
        subsections = stream.entries.get(b"/Index") or [0, stream.entries[b"/Size"]]
        obj_nums = chain.from_iterable(
            range(first, first + count)
            for first, count in zip(subsections[::2], subsections[1::2], strict=True)
        )
        data, xref = self.decoded(stream), {}
        if len(data) > width * _MAX_OBJECTS:
            raise PdfError("an xref stream lists more objects than a PDF may have")
        for obj_num, pos in zip(
            obj_nums, range(0, len(data) - width + 1, width), strict=False
        ):
            entry_type = int.from_bytes(data[pos : pos + type_end]) if type_end else 1
            location = int.from_bytes(data[pos + type_end : pos + location_end])
            xref[obj_num] = (
                location
                if entry_type == 1
                else Ref(location) if entry_type == 2 else None
            )
        return stream.entries, xref

    def _read(
        self, offset: int, start_pattern: re.Pattern = _OBJECT_START
    ) -> tuple[bytes, Any, int]:
        """Parse the value after `start_pattern` at `offset`, returning (label, value, end offset).

        The label is the pattern's first group: an object number or a keyword. The value's length
        is not known in advance, so the read window grows until it fits.
        """
        window_size = _WINDOW_BYTES
        while True:
            window = self.data[offset : offset + window_size]
            at_eof = len(window) < window_size
            if not (start_match := start_pattern.match(window)):
                raise PdfError("an offset does not lead to an object")
            try:
                value, end = parse(window, start_match.end())
                if at_eof or end + _LOOKAHEAD_BYTES <= window_size:
                    break
            except TruncatedDataError:
                if at_eof:
                    raise
            window_size *= 8
        if isinstance(value, dict) and (
            stream_match := _STREAM_START.match(window, end)
        ):
            value = Stream(value, offset + stream_match.end())
        return start_match[1], value, offset + end

    def _match_object(self, pattern: re.Pattern, obj_num: int) -> re.Match | None:
        """Match the start of an uncompressed object. Group 1 must capture its object number."""
        location = self._places.get(obj_num)
        if not location or type(location) is Ref:
            return None
        match = pattern.match(self.data[location : location + 2 * _LOOKAHEAD_BYTES])
        return match if match and int(match[1]) == obj_num else None

    def _bare_integer(self, obj_num: int) -> int | None:
        match = self._match_object(_BARE_INTEGER, obj_num)
        return match and int(match[2])

    def _read_trailer(self, offset: int) -> Any:
        if match := _PLAIN_TRAILER.match(self.data[offset : offset + _WINDOW_BYTES]):
            try:
                return parse_plain_dict(match[1], self._plain_values)
            except PdfError:
                pass
        return self._read(offset, _TRAILER_START)[1]

    def _read_object(self, offset: int) -> tuple[bytes, Any]:
        """Read an object's number and value, with a fast path for plain dicts and streams."""
        if match := _PLAIN_OBJECT.match(self.data[offset : offset + _WINDOW_BYTES]):
            raw_obj_num, dict_bytes, is_stream = match.groups()
            try:
                entries = parse_plain_dict(dict_bytes, self._plain_values)
                return raw_obj_num, (
                    Stream(entries, offset + match.end()) if is_stream else entries
                )
            except PdfError:
                pass
        return self._read(offset)[:2]

    def _read_packed(self, data: bytes, start: int) -> Any:
        """Read a value from an object stream, with a fast path for plain dicts."""
        if match := _PLAIN_DICTIONARY.match(data, start):
            try:
                return parse_plain_dict(match[0], self._plain_values)
            except PdfError:
                pass
        return parse(data, start)[0]

    def _load(self, obj_num: int) -> Any:
        if obj_num in self._objects:
            return self._objects[obj_num]
        # Cache a placeholder first, so that a circular reference resolves to null.
        value = self._objects[obj_num] = None
        location = self._places.get(obj_num)
        if isinstance(location, Ref):
            data, offsets = self._unpack(location)
            value = (
                self._read_packed(data, offsets[obj_num])
                if obj_num in offsets
                else None
            )
        elif location:
            raw_obj_num, value = self._read_object(location)
            if int(raw_obj_num) != obj_num:
                raise PdfError(
                    f"object {obj_num} is not where the xref section puts it"
                )
        value = self._objects[obj_num] = (
            self._load(value) if type(value) is Ref else value
        )
        return value

    def _unpack(self, stream_ref: Ref) -> tuple[bytes, dict[int, int]]:
        """Return an object stream's decoded bytes and the offset of each object within them."""
        if stream_ref not in self._containers:
            stream = self.get(stream_ref)
            first = self.get(stream, b"/First")
            if not isinstance(stream, Stream) or not isinstance(first, int):
                raise PdfError("an object stream is missing")
            data = self.decoded(stream)
            tokens = list(map(int, takewhile(bytes.isdigit, data[:first].split())))
            pairs = zip(tokens[::2], tokens[1::2], strict=False)
            self._containers[stream_ref] = data, {
                obj_num: first + offset for obj_num, offset in pairs
            }
        return self._containers[stream_ref]

    def _search_stream_end(self, stream: Stream) -> int:
        for marker in (b"\nendstream", b"endstream"):
            if (end := self.data.find(marker, stream.start)) >= 0:
                return max(stream.start, end - (self.data[end - 1 : end] == b"\r"))
        raise PdfError("a stream is cut off")

    def _find_leaves(self) -> list[tuple[int, dict]]:
        """Return each page's object number and inherited attributes."""
        catalog = self.get(self.trailer, b"/Root")
        if not isinstance(catalog, dict):
            raise PdfError("the catalog is missing")
        return list(self._walk(catalog.get(b"/Pages")))

    def _walk(self, root: Any) -> Iterator[tuple[int, dict]]:
        """Traverse the page tree depth-first, yielding pages. /Count entries are not trusted."""
        stack, visited = [(root, {})], set()
        while stack:
            ref, inherited = stack.pop()
            if not isinstance(ref, Ref):
                self._tree_fault("a node of the page tree is missing")
            elif self._is_simple_page(ref) or self.get(ref, b"/Type") == b"/Page":
                yield ref, inherited
            elif ref in visited:
                self._tree_fault("the page tree has a cycle")
            elif isinstance(kids := self.get(ref, b"/Kids"), list):
                visited.add(ref)
                node = self.get(ref)
                overrides = {
                    key: node[key]
                    for key in INHERITED_KEYS
                    if node.get(key) is not None
                }
                stack.extend(zip(reversed(kids), repeat(inherited | overrides)))
            else:
                self._tree_fault("a node of the page tree is missing")

    def _is_simple_page(self, obj_num: int) -> bool:
        location = self._places.get(obj_num)
        if isinstance(location, Ref):
            data, offsets = self._unpack(location)
            start = offsets.get(obj_num, len(data))
            return bool(_SIMPLE_PAGE.match(data, start, start + _WINDOW_BYTES))
        match = location and _SIMPLE_PAGE.match(
            self.data[location : location + _WINDOW_BYTES]
        )
        return bool(match) and match[1] == b"%d" % obj_num

    def _page(self, obj_num: int, inherited: dict) -> Page:
        entries = {
            key: value
            for key, value in self._load(obj_num).items()
            if value is not None
        }
        for key, value in inherited.items():
            entries.setdefault(key, value)
        return Page(obj_num, entries)

    def _tree_fault(self, message: str) -> None:
        raise PdfError(message)
