"""A brute-force reference parser for test PDFs.

It is independent of the library's parser: it ignores the xref sections, scans all objects
sequentially, keeps the last definition of each and extracts values with regular expressions.
"""

import hashlib
import re
import zlib
from dataclasses import dataclass
from functools import cache

_OBJECT_HEADER = re.compile(rb"(?m)^(\d+) 0 obj\r?\n([^\r\n]*)\r?\n(stream\r?\n)?")
_INHERITED_PATTERNS = (
    rb"/MediaBox\s*\[([^\]]*)\]",
    rb"/Rotate (-?\d+)",
    rb"/Resources\s*(<<.*)",
)


@dataclass(frozen=True)
class NaivePage:
    number: int
    content: bytes
    width: float
    height: float
    rotation: int
    image_bytes: int
    link_targets: tuple[int, ...]


@dataclass(frozen=True)
class NaiveDocument:
    pages: list[NaivePage]
    has_info: bool
    has_outline: bool
    has_attachments: bool


def page_count(data: bytes) -> int | None:
    document = read(data)
    return len(document.pages) if document else None


def md5(pages: list[NaivePage]) -> str:
    return hashlib.md5(b"".join(page.content for page in pages)).hexdigest()


def is_encrypted(data: bytes) -> bool:
    return b"/Encrypt" in _find_trailer(data)


@cache
def read(data: bytes) -> NaiveDocument | None:
    """Parse a PDF, returning None if it is corrupt or encrypted."""
    trailer = _find_trailer(data)
    if not data.startswith(b"%PDF-") or not trailer or is_encrypted(data):
        return None
    objects, streams = _objects(data)
    try:
        catalog = objects[_parse_references(rb"/Root (\d+ 0 R)", trailer)[0]]
        page_tree_root = _parse_references(rb"/Pages (\d+ 0 R)", catalog)[0]
        pages = _collect_pages(objects, streams, page_tree_root, [None, b"0", b""])
    except (LookupError, RecursionError):
        return None
    flags = b"/Info" in trailer, b"/Outlines" in catalog, b"/EmbeddedFiles" in catalog
    return NaiveDocument(pages, *flags)


def _find_trailer(data: bytes) -> bytes:
    eof_match = re.search(rb"startxref\s+\d+\s+%%EOF\s*\Z", data)
    return re.findall(rb"(?m)^<<.*/Size \d+.*", data)[-1] if eof_match else b""


def _objects(data: bytes) -> tuple[dict, dict]:
    objects, streams, offset = {}, {}, 0
    while match := _OBJECT_HEADER.search(data, offset):
        number = int(match[1])
        body = match[2]
        offset = match.end()
        objects[number] = body
        if match[3]:
            length, indirect = re.search(rb"/Length (\d+)( 0 R)?", body).groups()
            if indirect:
                end_pattern = re.compile(
                    rb"\r?\nendstream\r?\nendobj\r?\n(?=\d+ 0 obj|xref)"
                )
                search_start = (
                    data.find(b"%%EOF", offset) if b"/EmbeddedFile" in body else offset
                )
                length = end_pattern.search(data, search_start).start() - offset
                length += not match[3].endswith(b"\r\n") and data[
                    offset + length
                ] == ord("\r")
            streams[number] = data[offset : offset + int(length)]
            offset += int(length)
        if b"/ObjStm" in body:
            decompressed = zlib.decompress(streams[number])
            first_offset = int(re.search(rb"/First (\d+)", body)[1])
            index = [int(token) for token in decompressed[:first_offset].split()]
            ends = [*index[3::2], len(decompressed)]
            for member, start, end in zip(index[::2], index[1::2], ends, strict=False):
                objects[member] = decompressed[
                    first_offset + start : first_offset + end
                ]
    return objects, streams


def _parse_references(pattern: bytes, text: bytes) -> list[int]:
    match = re.search(pattern, text)
    return (
        [int(number) for number in re.findall(rb"(\d+) 0 R", match[1])] if match else []
    )


def _collect_pages(
    objects: dict, streams: dict, number: int, inherited: list
) -> list[NaivePage]:
    node = objects[number]
    overrides = [re.search(pattern, node) for pattern in _INHERITED_PATTERNS]
    inherited = [
        match[1] if match else value
        for match, value in zip(overrides, inherited, strict=True)
    ]
    if b"/Kids" in node:
        children = _parse_references(rb"/Kids\s*\[([^\]]*)", node)
        return [
            page
            for child in children
            for page in _collect_pages(objects, streams, child, inherited)
        ]
    media_box, rotation, resources = inherited
    left, bottom, right, top = map(float, media_box.split())
    content = b"".join(
        (
            zlib.decompress(streams[ref])
            if b"/FlateDecode" in objects[ref]
            else streams[ref]
        )
        for ref in _parse_references(rb"/Contents\s*(\[[^\]]*|\d+ 0 R)", node)
    )
    xobjects = _parse_references(rb"/XObject\s*<<([^>]*)", resources)
    image_bytes = sum(
        len(streams[ref]) for ref in xobjects if b"/Image" in objects[ref]
    )
    targets = tuple(
        target
        for annotation in _parse_references(rb"/Annots\s*\[([^\]]*)", node)
        for target in _parse_references(
            rb"/Link.*/D(?:est)?\s*\[(\d+ 0 R)", objects[annotation]
        )
    )
    return [
        NaivePage(
            number,
            content,
            right - left,
            top - bottom,
            int(rotation),
            image_bytes,
            targets,
        )
    ]
