"""Decode PDF stream filters in chunks, so memory usage does not grow with stream size."""

import base64
import binascii
import zlib
from collections.abc import Iterable, Iterator

import numpy as np

from foliocut.pdf.syntax import TruncatedDataError, PdfError, UnsupportedPdfError

CHUNK_BYTES = 2**18

_WHITE_SPACE = b"\0\t\n\f\r "
_LZW_CLEAR, _LZW_END = 256, 257


def decode(
    chunks: Iterable[bytes], filter_name: bytes, parameters: dict
) -> Iterator[bytes]:
    """Decode one filter. If the input is truncated, yield the available data before raising."""
    if filter_name in _DECODERS:
        decoded = _DECODERS[filter_name](chunks)
    elif filter_name == b"/LZWDecode":
        decoded = _decode_lzw(chunks, parameters.get(b"/EarlyChange", 1))
    else:
        raise UnsupportedPdfError(f"stream filter {filter_name.decode('latin-1')}")
    try:
        yield from (
            _undo_png_prediction(decoded, parameters)
            if parameters.get(b"/Predictor", 1) > 1
            else decoded
        )
    except (zlib.error, ValueError, IndexError) as error:
        raise PdfError("an encoded stream is corrupt") from error


def _inflate(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj()
    is_empty = True
    for chunk in filter(None, chunks):
        is_empty = False
        while not decompressor.eof and (
            decoded := decompressor.decompress(chunk, CHUNK_BYTES)
        ):
            yield decoded
            chunk = decompressor.unconsumed_tail
    if not decompressor.eof and not is_empty:
        raise TruncatedDataError("a compressed stream is cut off")


def _decode_lzw(chunks: Iterable[bytes], early_change: int) -> Iterator[bytes]:
    table = [bytes([byte]) for byte in range(256)] + [b"", b""]
    bit_buffer, bit_count, previous = 0, 0, b""
    for byte in (byte for chunk in chunks for byte in chunk):
        bit_buffer = bit_buffer << 8 | byte
        bit_count = bit_count + 8
        code_width = min((len(table) + early_change).bit_length(), 12)
        if bit_count < code_width:
            continue
        bit_count -= code_width
        code, bit_buffer = divmod(bit_buffer, 1 << bit_count)
        if code == _LZW_END:
            return
        if code == _LZW_CLEAR:
            del table[_LZW_END + 1 :]
        elif previous and len(table) < 2**12:
            table.append(
                previous + (previous if code == len(table) else table[code])[:1]
            )
        previous = table[code]
        yield previous
    if previous or bit_count:
        raise TruncatedDataError("a compressed stream is cut off")


def _decode_run_length(chunks: Iterable[bytes]) -> Iterator[bytes]:
    buffer = b""
    for chunk in chunks:
        buffer, offset = buffer + chunk, 0
        while offset < len(buffer):
            count = buffer[offset]
            if count == 128:
                return
            end = offset + 2 + (count if count < 128 else 0)
            if end > len(buffer):
                break
            yield buffer[offset + 1 : end] * (1 if count < 128 else 257 - count)
            offset = end
        buffer = buffer[offset:]
    if buffer:
        raise TruncatedDataError("a run-length stream is cut off")


def _decode_ascii_hex(chunks: Iterable[bytes]) -> Iterator[bytes]:
    for digits in _align_chunks(_read_until_marker(b">", chunks), 2):
        yield binascii.unhexlify(digits + b"0" * (len(digits) % 2))


def _decode_ascii85(chunks: Iterable[bytes]) -> Iterator[bytes]:
    expanded = (
        text.replace(b"z", b"!!!!!") for text in _read_until_marker(b"~", chunks)
    )
    return map(base64.a85decode, _align_chunks(expanded, 5))


_DECODERS = {
    b"/FlateDecode": _inflate,
    b"/RunLengthDecode": _decode_run_length,
    b"/ASCIIHexDecode": _decode_ascii_hex,
    b"/ASCII85Decode": _decode_ascii85,
}


def _read_until_marker(end_marker: bytes, chunks: Iterable[bytes]) -> Iterator[bytes]:
    for chunk in chunks:
        text, found_marker, _ = chunk.partition(end_marker)
        yield text.translate(None, _WHITE_SPACE)
        if found_marker:
            return


def _align_chunks(chunks: Iterable[bytes], block_size: int) -> Iterator[bytes]:
    """Yield the input in multiples of `block_size` bytes, followed by the remainder."""
    buffer = b""
    for chunk in chunks:
        buffer += chunk
        if aligned_length := len(buffer) // block_size * block_size:
            yield buffer[:aligned_length]
            buffer = buffer[aligned_length:]
    yield buffer


def _undo_png_prediction(chunks: Iterable[bytes], parameters: dict) -> Iterator[bytes]:
    """Reverse PNG prediction for one-byte samples, the format used by xref streams."""
    sample_bits = parameters.get(b"/Colors", 1) * parameters.get(
        b"/BitsPerComponent", 8
    )
    width = parameters.get(b"/Columns", 1) + 1
    if (
        parameters[b"/Predictor"] < 10
        or sample_bits != 8
        or not 1 < width <= CHUNK_BYTES
    ):
        raise UnsupportedPdfError(
            "a predictor other than PNG over rows of single bytes"
        )
    prev_row = [0] * width
    for data in _align_chunks(chunks, width):
        rows = np.frombuffer(data, np.uint8, len(data) // width * width).reshape(
            -1, width
        )
        if len(rows) and (rows[:, 0] == 2).all():
            decoded = rows[:, 1:].cumsum(axis=0, dtype=np.uint8) + np.array(
                prev_row[1:], np.uint8
            )
            prev_row = [0, *decoded[-1].tolist()]
            yield decoded.tobytes()
            continue
        for filter_type, *deltas in map(np.ndarray.tolist, rows):
            row = [0]
            for delta, upper_left, up in zip(
                deltas, prev_row, prev_row[1:], strict=False
            ):
                row.append(
                    (delta + _png_predictions(row[-1], up, upper_left)[filter_type])
                    % 256
                )
            prev_row = row
            yield bytes(row[1:])


def _png_predictions(left: int, up: int, upper_left: int) -> tuple[int, ...]:
    """Return the predicted byte for each PNG filter type: None, Sub, Up, Average and Paeth."""
    paeth = min(
        left,
        up,
        upper_left,
        key=lambda neighbor: abs(left + up - upper_left - neighbor),
    )
    return 0, left, up, (left + up) // 2, paeth
