"""Write the first pages of a document as a standalone PDF."""

import re
from collections.abc import Iterator
from functools import partial
from typing import Any

from foliocut.pdf.document import Document, Page, Stream
from foliocut.pdf.syntax import (
    WHITESPACE_OR_COMMENTS,
    REGULAR_CHAR,
    PdfError,
    Ref,
    plain_name,
    serialize,
)

# Page entries that reference document-level structures: articles and tagged content.
_DOCUMENT_LINK_KEYS = (b"/B", b"/StructParents")
# Object types that would pull other pages, bookmarks or attachments into the excerpt.
_EXCLUDED_TYPES = (b"/Catalog", b"/Pages", b"/Page", b"/Outlines", b"/EmbeddedFile")
# Keys under which a file specification stores its embedded files.
_EMBEDDED_FILE_KEYS = {b"/F", b"/UF", b"/DOS", b"/Mac", b"/Unix"}
_XOBJECT_NAME = re.compile(rb"(/%b*+)%bDo" % (REGULAR_CHAR, WHITESPACE_OR_COMMENTS))
_XOBJECT_NAME_OVERLAP = 1024
_VERSION = re.compile(rb"%PDF-\d\.\d")
# Objects 1 and 2 are reserved for the excerpt's catalog and page tree.
_FIRST_COPIED_OBJECT_NUMBER = 3


def excerpt(document: Document, max_pages: int) -> Iterator[bytes]:
    """Yield the chunks of a PDF containing the first `max_pages` pages and their resources.

    Streams are copied verbatim, never recompressed. The output is deterministic, so task
    retries are idempotent.
    """
    version = _VERSION.match(document.data[:8])
    header = (version[0] if version else b"%PDF-1.7") + b"\n%\xe2\xe3\xcf\xd3\n"
    yield header
    offset = len(header)
    xref_entries = [b"0000000000 65535 f \n"]
    for obj_num, body in enumerate(
        _iter_object_bodies(document, document.pages(max_pages)), 1
    ):
        chunk = b"%d 0 obj\n%b\nendobj\n" % (obj_num, body)
        xref_entries.append(b"%010d 00000 n \n" % offset)
        offset += len(chunk)
        yield chunk
    yield b"xref\n0 %d\n%b" % (len(xref_entries), b"".join(xref_entries))
    yield b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (
        len(xref_entries),
        offset,
    )


def _iter_object_bodies(document: Document, pages: list[Page]) -> Iterator[bytes]:
    """Yield serialized objects in number order: catalog, page tree, pages, reachable objects."""
    obj_num_map = {
        page.number: obj_num
        for obj_num, page in enumerate(pages, _FIRST_COPIED_OBJECT_NUMBER)
    }
    queue: list[Any] = [_detach_page(document, page, obj_num_map) for page in pages]
    annotations = {
        item for page in queue for item in page.get(b"/Annots", ()) if type(item) is Ref
    }
    fields = _find_ancestor_fields(
        document, [item for page in queue for item in page.get(b"/Annots", ())]
    )
    retained_refs = annotations | fields
    prune = partial(_strip_attachments, document)
    cache = {}

    def renumber(ref: Ref) -> int:
        if ref not in obj_num_map:
            obj_num_map[ref] = _FIRST_COPIED_OBJECT_NUMBER + len(queue)
            if bare_stream := document.bare_stream(ref):
                queue.append(bare_stream)
                return obj_num_map[ref]
            value = document.get(ref)
            if ref in fields:
                children = document.get_list(value, b"/Kids")
                value = value | {
                    b"/Kids": [
                        k for k in children if type(k) is Ref and k in retained_refs
                    ]
                }
            queue.append(
                value
                if ref in retained_refs or not _is_excluded_object(value)
                else None
            )
        return obj_num_map[ref]

    kids = b" ".join(
        b"%d 0 R" % (_FIRST_COPIED_OBJECT_NUMBER + index) for index in range(len(pages))
    )
    yield b"<< /Type /Catalog /Pages 2 0 R >>"
    yield b"<< /Type /Pages /Kids [%b] /Count %d >>" % (kids, len(pages))
    # Serializing an object enqueues the objects it references, so the queue grows during iteration.
    for value in queue:
        if type(value) is tuple:
            dict_bytes, start, end = value
            yield b"%b\nstream\n%b\nendstream" % (dict_bytes, document.data[start:end])
        elif isinstance(value, Stream):
            raw_data = document.data[value.start : document.stream_end(value)]
            entries = _prune_unused_forms(document, value) | {b"/Length": len(raw_data)}
            dict_bytes = serialize(entries, renumber, prune, cache)
            yield b"%b\nstream\n%b\nendstream" % (dict_bytes, raw_data)
        elif isinstance(value, dict):
            yield serialize(
                _prune_unused_forms(document, value), renumber, prune, cache
            )
        else:
            yield serialize(value, renumber, prune)


def _detach_page(
    document: Document, page: Page, retained_pages: dict[int, int]
) -> dict:
    """Return a page's dictionary, reparented and without attachments or links to dropped pages."""

    def should_keep(annotation: Any) -> bool:
        target = document.link_target(annotation)
        is_attachment = document.get(annotation, b"/Subtype") == b"/FileAttachment"
        return not is_attachment and (target is None or target in retained_pages)

    entries = {
        key: value
        for key, value in page.entries.items()
        if key not in _DOCUMENT_LINK_KEYS
    }
    if b"/Annots" in entries:
        entries[b"/Annots"] = list(
            filter(should_keep, document.get_list(entries, b"/Annots"))
        )
    return entries | {b"/Parent": b"2 0 R"}


def _find_ancestor_fields(document: Document, annotations: list) -> set[Ref]:
    """Return the form fields that are ancestors of the widgets in `annotations`."""
    fields = set()
    for node in map(document.get, annotations):
        while isinstance(node, dict) and type(parent := node.get(b"/Parent")) is Ref:
            node = document.get(parent)
            has_kids = isinstance(node, dict) and b"/Kids" in node
            if (
                parent in fields
                or not has_kids
                or node.get(b"/Type") in _EXCLUDED_TYPES
            ):
                break
            fields.add(parent)
    return fields


def _prune_unused_forms(document: Document, owner: dict | Stream) -> dict:
    """Return the entries of a page, form or font, without unused form XObjects in its resources.

    Pages often share a resource dictionary, and a form in it may contain an entire dropped page.
    If the content cannot be decoded, all forms are kept, since the page may need them.
    """
    entries = owner.entries if isinstance(owner, Stream) else owner
    xobjects = (
        document.get(entries, b"/Resources", b"/XObject")
        if b"/Resources" in entries
        else None
    )
    if not isinstance(xobjects, dict):
        return entries
    form_names = (
        name
        for name in xobjects
        if document.get(xobjects, name, b"/Subtype") == b"/Form"
    )
    unused_forms = {plain_name(name): name for name in form_names}
    try:
        pending = _get_content_streams(document, owner) if unused_forms else []
        while pending and unused_forms:
            for name in filter(
                unused_forms.__contains__, _iter_xobject_names(document, pending.pop())
            ):
                form = document.get(xobjects, unused_forms.pop(name))
                # A form without its own /Resources inherits its owner's, so scan it too.
                if (
                    isinstance(form, Stream)
                    and document.get(form, b"/Resources") is None
                ):
                    pending.append(form)
    except PdfError:
        return entries
    if not unused_forms:
        return entries
    retained_xobjects = {
        name: item
        for name, item in xobjects.items()
        if plain_name(name) not in unused_forms
    }
    return entries | {
        b"/Resources": document.get(entries, b"/Resources")
        | {b"/XObject": retained_xobjects}
    }


def _get_content_streams(document: Document, owner: dict | Stream) -> list[Stream]:
    glyphs = document.get(owner, b"/CharProcs")
    candidates = (
        map(document.get, glyphs.values()) if isinstance(glyphs, dict) else [owner]
    )
    return [
        *document.contents(owner),
        *(item for item in candidates if isinstance(item, Stream)),
    ]


def _iter_xobject_names(document: Document, content: Stream) -> Iterator[bytes]:
    buffer = bytearray()
    for chunk in document.chunks(content):
        buffer += chunk
        if len(buffer) > 64 * _XOBJECT_NAME_OVERLAP:
            yield from map(plain_name, _XOBJECT_NAME.findall(buffer))
            del buffer[:-_XOBJECT_NAME_OVERLAP]
    yield from map(plain_name, _XOBJECT_NAME.findall(buffer))


def _strip_attachments(document: Document, entries: dict) -> dict:
    """Remove associated and embedded file entries, keeping resources that only share their keys."""
    if b"/AF" not in entries and b"/EF" not in entries:
        return entries

    def has_embedded_file(value: Any) -> bool:
        files = document.get(value, b"/EF")
        return isinstance(files, dict) and files.keys() <= _EMBEDDED_FILE_KEYS

    keys_to_drop = [b"/EF", b"/RF"] if has_embedded_file(entries) else []
    keys_to_drop += (
        [b"/AF"]
        if any(map(has_embedded_file, document.get_list(entries, b"/AF")))
        else []
    )
    return {key: value for key, value in entries.items() if key not in keys_to_drop}


def _is_excluded_object(value: Any) -> bool:
    """Return whether an object is an annotation, a form field or one of `_EXCLUDED_TYPES`."""
    entries = value.entries if isinstance(value, Stream) else value
    if not isinstance(entries, dict):
        return False
    is_annotation = b"/Rect" in entries and b"/Subtype" in entries
    is_named_field = type(entries.get(b"/T")) is bytes and (
        b"/V" in entries or b"/Kids" in entries
    )
    is_field = is_named_field or type(entries.get(b"/FT")) is bytes
    return is_annotation or is_field or entries.get(b"/Type") in _EXCLUDED_TYPES
