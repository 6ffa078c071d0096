"""Tests for the per-file PDF helper. All damaged input here is corrupted on purpose."""

import base64
import re
import zlib
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliocut.functions.files import examine_file
from foliocut.operators import inspection
from foliocut.pdf import syntax
from foliocut.pdf.document import Document
from foliocut.pdf.excerpt import excerpt
from foliocut.pdf.recovery import RecoveredDocument
from tests.support import naive_pdf, pdfs

parametrize_layouts = pytest.mark.parametrize("layout", pdfs.LAYOUTS)


def cut(data: bytes, max_pages: int, reader=Document) -> bytes:
    return b"".join(excerpt(reader(data), max_pages))


def texts(data: bytes) -> list[bytes]:
    return [page.content for page in naive_pdf.read(data).pages]


@parametrize_layouts
@pytest.mark.parametrize("pages", [0, 1, 10, 700])
def test_counts_pages(layout, pages):
    assert Document(pdfs.make_pdf(pages, layout)).page_count == pages


@pytest.mark.parametrize("predictor", range(5))
def test_reads_every_png_predictor(predictor):
    assert (
        Document(
            pdfs.assemble_pdf(pdfs.make_objects(40), "stream", predictor=predictor)
        ).page_count
        == 40
    )


@parametrize_layouts
def test_incremental_update_determines_pages_and_order(layout):
    assert texts(cut(pdfs.make_shortened_pdf(6, [5, 2], layout), 10)) == [
        pdfs.page_text(5),
        pdfs.page_text(2),
    ]


def test_page_count_ignores_stream_content_and_incorrect_count_entry():
    objects = pdfs.make_objects(2)
    objects[2] = objects[2].replace(b"/Count 2", b"/Count 99")
    objects[103] = pdfs.stream(
        b"endstream\nendobj\n7 0 obj << /Type /Page >> trailer /Encrypt"
    )
    assert Document(pdfs.assemble_pdf(objects)).page_count == 2


def test_traverses_deeply_nested_page_tree():
    chain = {
        n: b"<< /Type /Pages /Kids [%d 0 R] >>" % (n + 1) for n in range(1000, 6000)
    }
    objects = (
        pdfs.make_objects(1)
        | chain
        | {2: pdfs.root([1000], 1), 6000: pdfs.root([102], 1)}
    )
    assert texts(cut(pdfs.assemble_pdf(objects), 1)) == [pdfs.page_text(1)]


def test_parses_all_value_types():
    text = (
        rb"<</T#79pe/A#20b%note"
        + b"\n"
        + rb"/K[1 -2 .5 3 0 R(a(b)\))<4f>true null[]]>> rest"
    )
    value, end = syntax.parse(text)
    items = [1, -2, b".5", 3, rb"(a(b)\))", b"<4f>", b"true", None, []]
    assert (value, text[end:]) == ({b"/Type": b"/A#20b", b"/K": items}, b" rest")
    assert syntax.parse(syntax.serialize(value, int))[0] == value


SIMPLE_VALUES = [
    b"/N",
    b"7",
    b"7 0 R",
    b"-1.5",
    b"null",
    b"[0 0 5.5 8.]",
    b"[7 0 R]",
    b"<</A 1>>",
]
NOISE_TOKENS = [b"/K", b"R", b"[", b"]", b"[1.2.3]", b"[[1]]", b"1x", b"\0", b""]


def test_plain_dict_parser_matches_general_parser():
    cache, separators = {}, [b"", b" ", b"/B "]
    for first, separator, second in product(
        SIMPLE_VALUES, separators, SIMPLE_VALUES + NOISE_TOKENS
    ):
        text = b"<< /A %b%b%b >>" % (first, separator, second)
        assert re.fullmatch(syntax.PLAIN_DICT_PATTERN, text)
        try:
            entries = syntax.parse_plain_dict(text, cache)
        except syntax.PdfError:
            assert separator != b"/B " or second in NOISE_TOKENS
        else:
            assert syntax.serialize(entries, int) == syntax.serialize(
                syntax.parse(text)[0], int
            )


def test_shared_page_attributes_are_computed_once(monkeypatch):
    objects = pdfs.make_objects(6)
    calls = []
    original_describe = inspection._describe_page
    for page_number, rotation in enumerate([0, 0, 90, 0, 90, 0], 1):
        object_number = pdfs.page_object(page_number)
        objects[object_number] = pdfs.with_entries(
            objects[object_number], b"/MediaBox [0 0 5.5 8] /Rotate %d" % rotation
        )

    def describe_page_spy(document, page):
        calls.append(page)
        return original_describe(document, page)

    monkeypatch.setattr(inspection, "_describe_page", describe_page_spy)
    pages = inspection._describe_pages(Document(cut(pdfs.assemble_pdf(objects), 5)))[
        "pages"
    ]
    assert [(page["width"], page["rotation"]) for page in pages] == [
        (5.5, rotation) for rotation in (0, 0, 90, 0, 90)
    ]
    assert len({page["content_md5"] for page in pages}) == 5 and len(calls) == 2


@pytest.mark.parametrize(
    "entries, is_bare",
    [
        (b"/Length %d", True),
        (b"/Filter/FlateDecode/Length %d", True),
        (b"/Length %d /Filter /FlateDecode", True),
        (b"/Length 9 %d R /Filter /FlateDecode", True),
        (b"/Length 1%d /Filter /FlateDecode", False),
        (b"/Length %d /Filter [/FlateDecode]", False),
        (b"/Length %d /Note 3 0 R", False),
    ],
)
def test_bare_stream_fast_path_matches_general_path(monkeypatch, entries, is_bare):
    compressed = zlib.compress(b"drawn")
    content = b"<<%b>>\nstream\n%b\nendstream" % (entries % len(compressed), compressed)
    data = pdfs.assemble_pdf(
        pdfs.make_objects(1) | {103: content, 9: b"%d" % len(compressed)}
    )
    document, trimmed = Document(data), cut(data, 1)
    assert bool(document.bare_stream(syntax.Ref(103))) == is_bare
    decoded = b"".join(document.content_chunks(document.pages()[0].entries))
    assert decoded == (b"drawn" if b"/Filter" in entries else compressed)
    monkeypatch.setattr(Document, "bare_stream", lambda document, number: None)
    assert trimmed == cut(data, 1)


def test_unindexed_stream_is_not_treated_as_bare():
    document = RecoveredDocument(b"7 0 obj\n%b\nendobj\n" % pdfs.stream(b"drawn"))
    assert (
        document.get(syntax.Ref(7)) is None
        and document.bare_stream(syntax.Ref(7)) is None
    )


def test_trim_raises_first_of_two_errors():
    objects = pdfs.make_objects(1) | {9: b"<< /A ) >>"}
    objects[3] = b"<< 1 /NotKeyedByAName /Next 9 0 R >>"
    with pytest.raises(TypeError):
        cut(pdfs.assemble_pdf(objects), 1)


def test_parses_object_spanning_initial_read_window_boundary():
    values = b"/A [1 0 R 2 0 R] /B false /C <4f4f4f4f> /D (a(b)c) /E -1.5 /F << /G 3 0 R >> %note\n"
    for padding in range(1900, 2060):
        page = b"<< /Pad (%b) %b /Type /Page >>" % (b"x" * padding, values)
        document = Document(
            pdfs.assemble_pdf(
                pdfs.make_objects(1) | {102: page, 9: pdfs.stream(bytes(3000))}
            )
        )
        assert (
            document.get(document.pages()[0].entries, b"/F", b"/G", b"/Type")
            == b"/Font"
        )


def test_page_detection_ignores_nested_type_entries():
    branch = b"<< /Note << /Type /Page >> /Type /Pages /Kids [102 0 R 104 0 R] >>"
    assert (
        Document(pdfs.assemble_pdf(pdfs.make_objects(2) | {2: branch})).page_count == 2
    )


def test_decodes_chained_filters():
    data = base64.a85encode(zlib.compress(b"drawn")) + b"~>"
    content = pdfs.stream(data, b"/Filter [/ASCII85Decode /FlateDecode]")
    document = Document(pdfs.assemble_pdf(pdfs.make_objects(1) | {103: content}))
    assert (
        document.decoded(document.get(document.pages()[0].entries, b"/Contents"))
        == b"drawn"
    )


DAMAGED_PDFS = {
    "empty": b"",
    "no header": b" " + pdfs.make_pdf(1),
    "cut off": pdfs.make_truncated_pdf(),
    "cycle": pdfs.cyclic(),
    "missing page": pdfs.assemble_pdf(pdfs.make_objects(2) | {104: None}),
    "page freed by an update": pdfs.assemble_pdf(
        {104: None}, "stream", onto=pdfs.make_pdf(2, "stream")
    ),
    "missing tree": pdfs.assemble_pdf({1: b"<< /Type /Catalog >>"}),
    "font as page": pdfs.assemble_pdf(pdfs.make_objects(0) | {2: pdfs.root([3], 1)}),
    "object defined as itself": pdfs.assemble_pdf(pdfs.make_objects(1) | {2: b"2 0 R"}),
    "shifted offsets": pdfs.make_pdf(2).replace(
        b"1.7\n", b"1.7\n% pushes everything back\n"
    ),
    "circular sections": b"%PDF-1.4\nxref\n0 0\ntrailer\n<< /Prev 9 >>\nstartxref\n9\n%%EOF",
    "negative table size": b"%PDF-1.4\nxref\n0 -1\ntrailer\n<< >>\nstartxref\n9\n%%EOF",
}


@pytest.mark.parametrize("data", DAMAGED_PDFS.values(), ids=DAMAGED_PDFS)
def test_damaged_file_reports_size_and_error(data):
    result = examine_file(data)
    assert result.pop("error").startswith("Unreadable PDF: ")
    assert result == {"size_bytes": len(data)}


def test_encrypted_file_is_unsupported():
    assert (
        examine_file(pdfs.encrypted())["error"]
        == "Unsupported PDF: the file is encrypted"
    )


def test_index_exceeding_decompression_limit_reports_file_error(monkeypatch):
    monkeypatch.setattr("foliocut.pdf.document.MAX_INDEX_BYTES", 500)
    assert examine_file(pdfs.make_pdf(50, "stream"))["error"].startswith(
        "Unsupported PDF: "
    )


def test_truncated_incremental_update_falls_back_to_previous_version():
    updated_pdf = pdfs.make_shortened_pdf(5, [1])
    assert Document(updated_pdf[: len(pdfs.make_pdf(5)) + 30]).page_count == 5


@parametrize_layouts
def test_trimmed_pdf_contains_only_retained_pages(layout):
    original = pdfs.rich(12, layout)
    trimmed = cut(original, 3)
    page_pairs = zip(
        naive_pdf.read(trimmed).pages, naive_pdf.read(original).pages[:3], strict=True
    )
    for trimmed_page, source_page in page_pairs:
        for name in ("content", "width", "height", "rotation", "image_bytes"):
            assert getattr(trimmed_page, name) == getattr(source_page, name)
    excluded_markers = (
        b"page 12.",
        b"page 4.",
        b"bookmark",
        b"attachment",
        b"information",
        b"last page",
    )
    for marker in excluded_markers:
        assert marker not in trimmed
    first, second, _ = naive_pdf.read(trimmed).pages
    assert first.link_targets == (second.number,)


@parametrize_layouts
def test_trim_drops_unused_form_xobjects(layout):
    objects = pdfs.make_objects(12)
    form_entries = b"/Subtype /Form /BBox [0 0 9 9] "
    xobject_entries = b" ".join(
        b"/P%d %d 0 R" % (number, 200 + number) for number in range(1, 13)
    )
    objects[2] = pdfs.with_entries(objects[2], b"/Resources 4 0 R")
    objects[4] = (
        b"<< /Font << /F1 3 0 R >> /XObject << %b /Im 5 0 R /Lo-go 6 0 R >> >>"
        % xobject_entries
    )
    objects[5] = pdfs.stream(b"\xff" * 40, b"/Subtype /Image /Width 8 /Height 5")
    objects[6] = pdfs.stream(b"(a logo) Tj", form_entries + b"/Resources 4 0 R")
    for number in range(1, 13):
        content = b"(/P11) Tj /P%d %% a comment\nDo" % number
        objects[pdfs.page_object(number) + 1] = pdfs.stream(content, deflate=True)
        objects[200 + number] = pdfs.stream(
            pdfs.page_text(number) + b" /Lo#2Dgo Do", form_entries
        )
    original = pdfs.assemble_pdf(objects, layout)
    trimmed = cut(original, 10)
    assert [number for number in range(1, 13) if pdfs.page_text(number) in trimmed] == [
        *range(1, 11)
    ]
    assert b"a logo" in trimmed and texts(trimmed) == texts(original)[:10]
    assert [page.image_bytes for page in naive_pdf.read(trimmed).pages] == [40] * 10


def test_trim_excludes_form_field_values_of_dropped_pages():
    objects = pdfs.make_objects(2)
    widget = b"<< /Subtype /Widget /Rect [0 0 9 9] /Parent %d 0 R %b >>"
    objects[4] = b"<< /T (person) /Kids [5 0 R 6 0 R] >>"
    objects[5] = (
        b"<< /T (name) /FT /Tx /V (a kept value) /Parent 4 0 R /Kids [7 0 R] >>"
    )
    objects[6] = (
        b"<< /T (income) /FT /Tx /V (a dropped value) /Parent 4 0 R /Kids [8 0 R] >>"
    )
    objects[7] = widget % (5, b"/A << /S /ResetForm /Fields [6 0 R] >>")
    objects[8] = widget % (6, b"")
    for number, annotation in ((102, 7), (104, 8)):
        objects[number] = pdfs.with_entries(
            objects[number], b"/Annots [%d 0 R]" % annotation
        )
    trimmed = cut(pdfs.assemble_pdf(objects), 1)
    assert (
        b"a kept value" in trimmed
        and b"dropped" not in trimmed
        and texts(trimmed) == [pdfs.page_text(1)]
    )


def test_trim_drops_associated_files_but_keeps_resources_with_same_keys():
    objects = pdfs.make_objects(1) | {4: pdfs.stream(b"an untyped attachment")}
    objects[5] = b"<< /F (notes.txt) /EF << /F 4 0 R >> >>"
    launch_link = b"<< /Subtype /Link /Rect [0 0 9 9] /A << /S /Launch /F 5 0 R >> >>"
    entries = (
        b"/AF [5 0 R] /Annots [%b] /Resources << /Font << /AF 3 0 R /EF 3 0 R >> >>"
        % launch_link
    )
    trimmed = cut(
        pdfs.assemble_pdf(objects | {102: pdfs.with_entries(objects[102], entries)}), 1
    )
    assert b"attachment" not in trimmed and (
        trimmed.count(b"/AF"),
        trimmed.count(b"/EF"),
    ) == (1, 1)


def test_trimmed_pdf_has_valid_xref_table():
    trimmed = cut(pdfs.rich(), 10)
    xref_lines = trimmed[
        int(trimmed.rpartition(b"startxref")[2].split()[0]) :
    ].splitlines(keepends=True)
    assert xref_lines[0] == b"xref\n"
    for number in range(1, int(xref_lines[1].split()[1])):
        entry = xref_lines[2 + number]
        assert len(entry) == 20 and trimmed.startswith(
            b"%d 0 obj" % number, int(entry[:10])
        )


def test_tolerates_incorrect_stream_length():
    content = b"<< /Length 3 >>\nstream\n%b\r\nendstream" % pdfs.page_text(1)
    assert texts(cut(pdfs.assemble_pdf(pdfs.make_objects(1) | {103: content}), 1)) == [
        pdfs.page_text(1)
    ]


@settings(deadline=None, database=None)
@given(
    st.integers(0, 30), st.integers(1, 35), st.sampled_from(pdfs.LAYOUTS), st.booleans()
)
def test_trim_keeps_first_pages_and_is_idempotent(
    page_count, max_pages, layout, deflate
):
    trimmed = cut(
        pdfs.assemble_pdf(pdfs.make_objects(page_count, deflate), layout), max_pages
    )
    assert texts(trimmed) == [
        pdfs.page_text(n) for n in range(1, min(page_count, max_pages) + 1)
    ]
    assert cut(trimmed, max_pages) == trimmed


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.sampled_from([pdfs.rich(4, layout) for layout in pdfs.LAYOUTS]),
    st.lists(st.tuples(st.floats(0, 1), st.binary(max_size=6)), max_size=5),
    st.sampled_from([Document, RecoveredDocument]),
)
def test_random_corruption_yields_valid_output_or_error(data, edits, reader):
    for relative_offset, patch in edits:
        offset = int(relative_offset * len(data))
        data = data[:offset] + patch + data[offset + len(patch) :]
    result = examine_file(
        data, visit=lambda d: {"copy": b"".join(excerpt(d, 2))}, reader=reader
    )
    assert result["size_bytes"] == len(data)
    assert result.get("error") or Document(result["copy"]).page_count == min(
        2, result["total_pages"]
    )


def make_pdf_without_objects(objects: dict, *excluded_numbers: int) -> bytes:
    remaining = {
        number: body
        for number, body in objects.items()
        if number not in excluded_numbers
    }
    return pdfs.assemble_pdf(remaining).partition(b"xref")[0]


RECOVERABLE_PDFS = {
    "no xref": (pdfs.make_truncated_pdf(3), "page_tree", [1, 2, 3]),
    "text before the header": (
        b"HTTP/1.1 200 OK\n\n" + pdfs.make_pdf(2, "stream"),
        "page_tree",
        [1, 2],
    ),
    "cycle": (pdfs.cyclic(), "page_tree", [1]),
    "lost page": (
        make_pdf_without_objects(pdfs.make_objects(3), 104),
        "page_tree",
        [1, 3],
    ),
    "updated": (
        pdfs.make_shortened_pdf(4, [3, 1]).replace(b"startxref", b"lost"),
        "page_tree",
        [3, 1],
    ),
    "cut after the text": (
        pdfs.make_pdf(3).partition(b"\nendstream")[0],
        "page_tree",
        [1],
    ),
    "corrupt object stream": (
        make_pdf_without_objects(
            pdfs.make_objects(1) | {7: pdfs.stream(b"x y z", b"/Type /ObjStm /First 4")}
        ),
        "page_tree",
        [1],
    ),
    "lost catalog": (
        make_pdf_without_objects(pdfs.make_objects(2), 1),
        "page_objects",
        [1, 2],
    ),
    "only text": (
        make_pdf_without_objects(pdfs.make_objects(2, True), 1, 2, 3, 102, 104),
        "content_streams",
        [1, 2],
    ),
}


@pytest.mark.parametrize(
    ("data", "method", "pages"), RECOVERABLE_PDFS.values(), ids=RECOVERABLE_PDFS
)
def test_recovers_remaining_pages(data, method, pages):
    assert RecoveredDocument(data).method == method
    assert texts(cut(data, 10, RecoveredDocument)) == [pdfs.page_text(n) for n in pages]


def test_recovery_ignores_embedded_attachment():
    assert RecoveredDocument(pdfs.rich(5).rpartition(b"\nxref")[0]).page_count == 5


def test_recovery_rejects_encrypted_file():
    with pytest.raises(syntax.UnsupportedPdfError):
        RecoveredDocument(pdfs.encrypted().partition(b"xref")[0])
