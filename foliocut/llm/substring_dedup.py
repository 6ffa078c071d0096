"""Substring deduplication: remove repeated passages from a corpus using fixed-block anchors."""

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    least,
    length,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from foliocut.llm.bloom import split_by_bloom_filter, bloom_left_join
from foliocut.llm.columns import null_to_empty
from foliocut.llm.hash_index import Arrays, HashIndex
from foliocut.llm.tasks import map_text_slices

# A false-positive anchor only costs a failed extension, so anchors use short hashes and rows with
# the same id may share them. Windows determine what is removed, so they use 128-bit hashes and an
# exact owner key.
_BLOCK_INDEX = HashIndex("<u8", "<u4", owner=("document",))
_WINDOW_INDEX = HashIndex("S16", "S12", owner=("document", "content"))
# Base of the polynomial rolling hash: 2 ** 64 divided by the golden ratio.
_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start int, end int>>"
)
_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeated_passages(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every window of `min_words` words that occurs more than once in the corpus.

    All occurrences are removed, including those within a single text. Repeats are always detected
    on the original input.

    1. Split each text into blocks of half a window, so every window contains a whole block. Index
       these blocks, then probe the index with a block-sized rolling hash at every word.
    2. Extend each hit left and right, word by word, to every full window that contains it.
       Extensions with the same 128-bit hash are repeats. They are matched by grouping rather than
       pairwise, so a passage with a million copies costs a million extensions.
    3. Merge overlapping repeats into maximal ranges and remove them from the text.

    Returns one row per input row: `doc_id`, the remaining `text` with its whitespace preserved,
    `n_words`, `n_removed`, and `removed`, the ranges as word offsets (`start`, `end`).
    Only texts that may have a hit are shuffled.

    A null text is returned as empty. Texts shorter than a window are never changed. Duplicate rows
    count as repeats of each other, so all their words are removed.
    """
    if min_words < 1:
        raise ValueError("a window needs at least one word")
    sizes = {"window": min_words, "block": (min_words + 1) // 2}
    text = null_to_empty("text").cast("binary")
    doc_id = col("doc_id").cast("long")
    texts = docs.select(
        doc_id,
        coalesce(doc_id, xxhash64(text)).alias("document"),
        xxhash64(text).alias("content"),
        text.alias("text"),
    )
    max_total_words = (texts.agg(F.sum(length("text") + 1)).first()[0] or 0) // 2
    anchors = _BLOCK_INDEX.find_hits(
        texts.select("document", "text"),
        partial(_hash_rolling_blocks, **sizes),
        max_total_words // sizes["block"],
    )

    windows_per_hit = min_words - sizes["block"] + 1
    windows_in_span = array_max("positions") - array_min("positions") + windows_per_hit
    max_extensions = least(
        F.size("positions").cast("long") * windows_per_hit, windows_in_span
    )
    candidates, _ = split_by_bloom_filter(
        texts, col("document"), anchors.selectExpr("document AS key")
    )
    repeats = _WINDOW_INDEX.find_hits(
        candidates.join(anchors, "document").sortWithinPartitions(*_WINDOW_INDEX.owner),
        partial(_hash_candidate_windows, **sizes),
        anchors.agg(F.sum(max_extensions)).first()[0] or 0,
    )

    join_key = struct(*_WINDOW_INDEX.owner)
    with_repeats = bloom_left_join(
        texts, join_key, repeats.select(join_key.alias("key"), "positions"), "repeats"
    )
    rows = with_repeats.select("doc_id", "text", "repeats.positions")
    return map_text_slices(
        rows, partial(_remove_repeats_from_batch, window=min_words), _RESULT_SCHEMA
    )


def _hash_rolling_blocks(rows: pa.RecordBatch, window: int, block: int) -> Arrays:
    """Hash `block` words at every word offset. Only block-aligned offsets are indexed."""
    word_lists = [text.split() for text in rows["text"].to_pylist()]
    lengths = np.array([len(words) for words in word_lists])
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, chain(*word_lists, [b""] * block)), np.uint64
    )
    rolling_hashes = np.zeros(lengths.sum(), np.uint64)
    for offset in range(block):
        rolling_hashes *= _ROLLING_HASH_BASE
        rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]
    row = np.repeat(np.arange(len(word_lists)), lengths)
    position = np.arange(len(row)) - (np.cumsum(lengths) - lengths)[row]
    in_bounds = position <= np.where(lengths >= window, lengths - block, -1)[row]
    row = row[in_bounds]
    position = position[in_bounds]
    is_aligned = position % block == 0
    return {
        "row": row,
        "position": position,
        "hash": rolling_hashes[in_bounds],
        "indexed": is_aligned,
    }


def _hash_candidate_windows(rows: pa.RecordBatch, window: int, block: int) -> Arrays:
    """Hash every full window that contains a matched block."""
    starts_by_row, digests = [], bytearray()
    for text, hits in zip(rows["text"].to_pylist(), rows["positions"]):
        words, hits = text.split(), hits.values.to_numpy()
        num_windows = max(len(words) - window + 1, 0)
        starts = np.flatnonzero(
            _coverage_mask(hits - (window - block), hits + 1, num_windows)
        )
        normalized = b" ".join(words)
        offsets = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
        bounds = zip(offsets[starts].tolist(), (offsets[starts + window] - 1).tolist())
        digests += b"".join(
            [xxh3_128_digest(normalized[start:end]) for start, end in bounds]
        )
        starts_by_row.append(starts)
    position = np.concatenate(starts_by_row)
    return {
        "row": np.repeat(
            np.arange(len(rows)), [len(starts) for starts in starts_by_row]
        ),
        "position": position,
        "hash": np.frombuffer(digests, _WINDOW_INDEX.hash_type),
        "indexed": np.ones(len(position), bool),
    }


def _remove_repeats_from_batch(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    results = map(
        partial(_remove_repeats_from_text, window=window),
        rows["text"].to_pylist(),
        rows["positions"],
    )
    texts, word_counts, removed = zip(*results)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": word_counts,
            "n_removed": [
                sum(end - start for start, end in ranges) for ranges in removed
            ],
            "removed": pa.array(removed, _RANGES_TYPE),
        }
    )


def _remove_repeats_from_text(
    text: bytes, repeats: pa.ListScalar, window: int
) -> tuple[bytes, int, list[tuple]]:
    """Remove the windows that start at `repeats`.

    Returns the remaining text, the original word count and the removed word ranges.
    """
    if not repeats.is_valid:
        return text, len(text.split()), []
    starts = repeats.values.to_numpy()
    word_starts = _runs(_IS_WORD_BYTE[np.frombuffer(text, np.uint8)])[:, 0]
    removed = _runs(_coverage_mask(starts, starts + window, len(word_starts)))
    bounds = [
        0,
        *np.append(word_starts, len(text))[removed.ravel()].tolist(),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return remaining_text, len(word_starts), list(map(tuple, removed.tolist()))


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside any of the half-open ranges."""
    start_counts, end_counts = (
        np.bincount(indices.clip(0, size), minlength=size + 1)
        for indices in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
