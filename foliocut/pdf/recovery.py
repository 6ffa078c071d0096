"""Recover pages from a damaged PDF."""

import re
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from typing import Any

from foliocut.pdf.document import (
    ENCRYPTED_MESSAGE,
    INHERITED_KEYS,
    Document,
    Page,
    Stream,
)
from foliocut.pdf.excerpt import excerpt
from foliocut.pdf.syntax import TruncatedDataError, PdfError, Ref, UnsupportedPdfError

_OBJECT_HEADER = re.compile(rb"(?<!\d)\d{1,10}\s+\d{1,5}\s+obj")
_FONT_OPERATOR = re.compile(rb"(/\w++)\s++[\d.]++\s++Tf\b")
# Defaults for missing attributes: US Letter size and a standard font available in every viewer.
_DEFAULT_MEDIA_BOX = [0, 0, 612, 792]
_DEFAULT_FONT = {
    b"/Type": b"/Font",
    b"/Subtype": b"/Type1",
    b"/BaseFont": b"/Helvetica",
}
# Page content streams have only these keys; images, fonts and other streams have additional ones.
_CONTENT_ENTRIES = {b"/Length", b"/Filter", b"/DecodeParms"}


class RecoveredDocument(Document):
    """A document indexed by scanning its bytes for objects, since its xref cannot be trusted.

    `method` is the most reliable recovery method that found pages, or None if all failed:
    `page_tree` (original page order and count), `page_objects` (page order is inferred) or
    `content_streams` (only text is recovered; each stream becomes a page).
    """

    method: str | None = None
    _incomplete = False

    @property
    def declared_pages(self) -> int | None:
        """The original page count, as declared in the root of the page tree."""
        roots = [
            node
            for node in self._of_type(b"/Pages")
            if b"/Parent" not in self.get(node)
        ]
        count = self.get(roots[-1], b"/Count") if roots else None
        return count if type(count) is int and 0 <= count < 2**31 else None

    def is_whole(self) -> bool:
        """Return whether the page tree, all pages and all objects they reference are intact."""
        # Copy the pages to force a lookup of every object they depend on.
        deque(excerpt(self, self.page_count), maxlen=0)
        missing = self._objects.keys() - self._places.keys()
        return self.method == "page_tree" and not missing and not self._incomplete

    def chunks(self, stream: Stream) -> Iterator[bytes]:
        """Yield the stream's available data, ignoring truncation errors."""
        with suppress(TruncatedDataError):
            yield from super().chunks(stream)

    def _read_index(self) -> None:
        self.data, position = self.data[:], 0
        while header := _OBJECT_HEADER.search(self.data, position):
            position = header.end()
            with suppress(PdfError):
                raw_number, value, position = self._read(header.start())
                number = Ref(raw_number)
                if isinstance(value, Stream):
                    # Skip the stream data: page text and attachments can look like objects.
                    position = len(self.data)
                    position = self.stream_end(value)
                self._define(number, header.start())
                if self.get(value, b"/Type") == b"/ObjStm":
                    for member in self._unpack(number)[1]:
                        self._define(member, number)
        if any(
            self.get(Ref(number), b"/Filter") == b"/Standard" for number in self._places
        ):
            raise UnsupportedPdfError(ENCRYPTED_MESSAGE)

    def _define(self, number: int, location: int) -> None:
        self._places[number] = location
        self._objects.pop(number, None)
        self._containers.pop(number, None)

    def _load(self, number: int) -> Any:
        with suppress(PdfError):
            return super()._load(number)
        return None

    def _search_stream_end(self, stream: Stream) -> int:
        """Find the end offset of a stream that may be truncated.

        A truncated object stream keeps all available data. A truncated, unfiltered content
        stream ends after its last complete text block.
        """
        if self.data.find(b"endstream", stream.start) < 0:
            self._incomplete |= stream.entries.get(b"/Type") != b"/XRef"
            if stream.entries.get(b"/Type") == b"/ObjStm":
                return len(self.data)
            last_text_end = self.data.rfind(b"ET", stream.start)
            if stream.entries.keys() == {b"/Length"} and last_text_end >= 0:
                return last_text_end + 2
        return super()._search_stream_end(stream)

    def _tree_fault(self, message: str) -> None:
        """Mark the document as incomplete and skip the invalid node instead of raising."""
        self._incomplete = True

    def _find_leaves(self) -> list[tuple[int, dict]]:
        for method, find_pages in (
            ("page_tree", self._pages_in_tree),
            ("page_objects", self._loose_pages),
            ("content_streams", self._loose_contents),
        ):
            if leaves := list(find_pages()):
                self.method = method
                return leaves
        return []

    def _of_type(self, type_name: bytes | None) -> list[Ref]:
        return [
            ref
            for ref in map(Ref, sorted(self._places))
            if self.get(ref, b"/Type") == type_name
        ]

    def _pages_in_tree(self) -> Iterator[tuple[int, dict]]:
        for catalog in self._of_type(b"/Catalog")[-1:]:
            yield from self._walk(self.get(catalog).get(b"/Pages"))

    def _loose_pages(self) -> Iterator[tuple[int, dict]]:
        for page in self._of_type(b"/Page"):
            ancestor, inherited, visited = page, {}, set()
            while isinstance(ancestor, Ref) and ancestor not in visited:
                visited.add(ancestor)
                if isinstance(node := self.get(ancestor), dict):
                    inherited = {
                        key: node[key] for key in INHERITED_KEYS if key in node
                    } | inherited
                    ancestor = node.get(b"/Parent")
            yield page, inherited

    def _loose_contents(self) -> Iterator[tuple[int, dict]]:
        for content in filter(self._font_names, self._of_type(None)):
            # Give the synthetic page a negative object number to avoid colliding with real objects.
            self._objects[~content] = {b"/Type": b"/Page", b"/Contents": content}
            yield ~content, {}

    def _font_names(self, content: Any) -> list[bytes]:
        stream = self.get(content)
        if isinstance(stream, Stream) and stream.entries.keys() <= _CONTENT_ENTRIES:
            with suppress(PdfError):
                return _FONT_OPERATOR.findall(self.decoded(stream))
        return []

    def _page(self, number: int, inherited: dict) -> Page:
        entries = (
            super()
            ._page(number, {b"/MediaBox": _DEFAULT_MEDIA_BOX} | inherited)
            .entries
        )
        resolved = self.get(entries, b"/Contents")
        contents = (
            resolved if isinstance(resolved, list) else [entries.get(b"/Contents")]
        )
        contents = [
            content for content in contents if isinstance(self.get(content), Stream)
        ]
        entries[b"/Contents"] = contents or None
        if self.get(entries, b"/Resources") is None:
            font_names = [
                name for content in contents for name in self._font_names(content)
            ]
            entries[b"/Resources"] = {
                b"/Font": dict.fromkeys(font_names, _DEFAULT_FONT)
            }
        return Page(number, entries)


def open_or_repair(data: bytes) -> Document:
    """Open a PDF, falling back to an object scan if its xref is broken but its pages are intact."""
    try:
        return Document(data)
    except UnsupportedPdfError:
        raise
    except Exception:
        recovered = RecoveredDocument(data)
        if not recovered.is_whole():
            raise
        return recovered
