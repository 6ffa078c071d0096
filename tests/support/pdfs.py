"""Build small PDFs with known, synthetic content for tests."""

import zlib

LAYOUTS = ("table", "stream", "hybrid")


def page_text(number: int) -> bytes:
    return b"BT /F1 12 Tf 72 700 Td (text of page %d.) Tj ET" % number


def stream(data: bytes, entries: bytes = b"", deflate: bool = False) -> bytes:
    if deflate:
        data = zlib.compress(data)
        entries = entries + b" /Filter /FlateDecode"
    return b"<< %b /Length %d >>\nstream\n%b\nendstream" % (entries, len(data), data)


def page_object(number: int) -> int:
    """Return a page's object number in `make_objects`. Its content stream uses the next number."""
    return 100 + 2 * number


def make_kids_array(object_numbers) -> bytes:
    return b"[" + b" ".join(b"%d 0 R" % number for number in object_numbers) + b"]"


def make_objects(page_count: int, deflate: bool = False) -> dict[int, bytes]:
    """Build the objects of a PDF with a flat page tree. Pages inherit size and font from the root."""
    page_numbers = range(1, page_count + 1)
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: root(map(page_object, page_numbers), page_count),
        3: b"<< /Type /Font /Subtype /Type1 /BaseFont /Courier >>",
    }
    for number in page_numbers:
        object_number = page_object(number)
        objects[object_number] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            object_number + 1
        )
        objects[object_number + 1] = stream(page_text(number), deflate=deflate)
    return objects


def root(children, page_count: int) -> bytes:
    return (
        b"<< /Type /Pages /Kids %b /Count %d /MediaBox [0 0 600 800] "
        b"/Resources << /Font << /F1 3 0 R >> >> >>"
        % (make_kids_array(children), page_count)
    )


def with_entries(dictionary: bytes, entries: bytes) -> bytes:
    return dictionary.removesuffix(b">>") + entries + b" >>"


def assemble_pdf(
    objects: dict[int, bytes | None],
    layout: str = "table",
    trailer: bytes = b"",
    onto: bytes = b"%PDF-1.7\n",
    predictor: int = 2,
) -> bytes:
    """Serialize objects as a new PDF, or as an incremental update to the PDF `onto`.

    An object whose value is None is marked as free.
    """
    output = bytearray(onto)
    if b"startxref" in onto:
        trailer += b" /Prev " + onto.rpartition(b"startxref")[2].split()[0]
    objstm_number = 90_000 + 2 * onto.count(b"startxref")
    trailer = b"/Size %d /Root 1 0 R %b" % (objstm_number + 2, trailer)
    xref_entries = {
        number: (0, 0, 0) for number, body in objects.items() if body is None
    }

    def write_object(number: int, body: bytes) -> int:
        xref_entries[number] = (1, len(output), 0)
        output.extend(b"%d 0 obj\n%b\nendobj\n" % (number, body))
        return xref_entries[number][1]

    index_entries, bodies = [], b""
    for number, body in objects.items():
        if body is not None and (layout == "table" or body.endswith(b"endstream")):
            write_object(number, body)
        elif body is not None:
            xref_entries[number] = (2, objstm_number, len(index_entries))
            index_entries.append(b"%d %d " % (number, len(bodies)))
            bodies += body + b"\n"
    if layout != "table":
        index = b"".join(index_entries)
        entries = b"/Type /ObjStm /N %d /First %d" % (len(index_entries), len(index))
        write_object(objstm_number, stream(index + bodies, entries, deflate=True))
        xref_offset = write_object(
            objstm_number + 1,
            _make_xref_stream(dict(sorted(xref_entries.items())), trailer, predictor),
        )
        trailer += b" /XRefStm %d" % xref_offset
    if layout != "stream":
        xref_offset = len(output)
        output.extend(b"xref\n0 1\n0000000000 65535 f \n")
        for number, (entry_type, offset, _) in sorted(xref_entries.items()):
            entry = (
                b"%010d 00000 n" % offset if entry_type == 1 else b"0000000000 00001 f"
            )
            output.extend(b"%d 1\n%b \n" % (number, entry))
        output.extend(b"trailer\n<< %b >>\n" % trailer)
    return bytes(output) + b"startxref\n%d\n%%%%EOF\n" % xref_offset


def _make_xref_stream(
    xref_entries: dict[int, tuple], trailer: bytes, predictor: int
) -> bytes:
    data, previous_row = b"", bytes(7)
    for entry_type, location, position in xref_entries.values():
        row = bytes([entry_type]) + location.to_bytes(4) + position.to_bytes(2)
        data += bytes([predictor])
        for byte, a, b, c in zip(
            row, b"\0" + row, previous_row, b"\0" + previous_row, strict=False
        ):
            distances = [abs(b - c), abs(a - c), abs(a + b - 2 * c)]
            predicted = [
                0,
                a,
                b,
                (a + b) // 2,
                [a, b, c][distances.index(min(distances))],
            ][predictor]
            data += bytes([(byte - predicted) % 256])
        previous_row = row
    index = b" ".join(b"%d 1" % number for number in xref_entries)
    entries = b"/Type /XRef /W [1 4 2] /Index [%b] /DecodeParms << /Predictor 15 /Columns 7 >> %b"
    return stream(data, entries % (index, trailer), deflate=True)


def make_pdf(page_count: int, layout: str = "table") -> bytes:
    return assemble_pdf(make_objects(page_count), layout)


def rich(page_count: int = 12, layout: str = "table") -> bytes:
    """Build a PDF with a nested page tree, image, links, form, outline, attachments and metadata."""
    objects = make_objects(page_count)
    first = page_object(1)
    second = page_object(2)
    last = page_object(page_count)
    objects[2] = root([4, *map(page_object, range(3, page_count + 1))], page_count)
    objects[4] = (
        b"<< /Type /Pages /Parent 2 0 R /Kids %b /Count 2 /Rotate 90 "
        % make_kids_array([first, second])
    )
    objects[4] += b"/MediaBox [10 20 310.5 420] >>"
    objects[5] = stream(
        b"\xff" * 40, b"/Type /XObject /Subtype /Image /Width 8 /Height 5"
    )
    link = b"<< /Type /Annot /Subtype /Link /Rect [0 0 9 9] /P %d 0 R " % first
    objects[6] = link + b"/Dest [%d 0 R /Fit] >>" % last
    objects[7] = link + b"/A << /S /GoTo /D [%d 0 R /Fit] >> >>" % last
    objects[8] = link + b"/Dest [%d 0 R /Fit] >>" % second
    objects[9] = b"<< /Type /Outlines /First 10 0 R /Last 10 0 R >>"
    objects[10] = b"<< /Title (a bookmark) /Parent 9 0 R /Dest [%d 0 R /Fit] >>" % first
    objects[11] = stream(b"an attachment " + make_pdf(3), b"/Type /EmbeddedFile")
    objects[12] = b"<< /Type /Filespec /F (inner.pdf) /EF << /F 11 0 R >> >>"
    objects[13] = b"<< /Title (document information) >>"
    objects[14] = (
        b"<< /Type /Annot /Subtype /FileAttachment /Rect [0 0 9 9] /FS 12 0 R >>"
    )
    objects[15] = b"<< /FT /Tx /Kids [16 0 R 17 0 R] >>"
    widget = b"<< /Subtype /Widget /Rect [0 0 9 9] /Parent 15 0 R "
    objects[16] = widget + b"/P %d 0 R >>" % first
    objects[17] = widget + b"/P %d 0 R /TU (a widget on the last page) >>" % last
    objects[18] = stream(b" q Q", deflate=True)
    objects[first] = (
        b"<< /Type /Page /Parent 4 0 R /Contents [%d 0 R 18 0 R] /Annots %b /Resources "
        b"<< /XObject << /Im1 5 0 R >> >> >>"
        % (first + 1, make_kids_array([6, 7, 8, 14, 16]))
    )
    objects[second] = b"<< /Type /Page /Parent 4 0 R /Rotate 180 >>"
    catalog_entries = (
        b"/Outlines 9 0 R /Names << /EmbeddedFiles << /Names [(inner.pdf) 12 0 R] >> >>"
    )
    objects[1] = with_entries(objects[1], catalog_entries)
    return assemble_pdf(objects, layout, b"/Info 13 0 R")


def make_shortened_pdf(
    page_count: int, pages_to_keep: list[int], layout: str = "table"
) -> bytes:
    """Build a PDF with an incremental update that retains only `pages_to_keep`, in that order."""
    return assemble_pdf(
        {2: root(map(page_object, pages_to_keep), len(pages_to_keep))},
        layout,
        onto=make_pdf(page_count, layout),
    )


def encrypted() -> bytes:
    handler = b"<< /Filter /Standard /V 2 /R 3 /O <00> /U <00> /P -4 >>"
    return assemble_pdf(make_objects(2) | {9: handler}, trailer=b"/Encrypt 9 0 R")


def cyclic() -> bytes:
    cyclic_nodes = {
        2: root([page_object(1), 4], 2),
        4: b"<< /Type /Pages /Kids [2 0 R] /Count 1 >>",
    }
    return assemble_pdf(make_objects(1) | cyclic_nodes)


def make_truncated_pdf(page_count: int = 4) -> bytes:
    """Build a PDF that is deliberately truncated just before its xref table."""
    return make_pdf(page_count).partition(b"xref")[0]
