"""Tokenize documents on the executors and split the token ids into pieces that fit a sequence."""

import os
from array import array
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from foliocut.llm.columns import null_to_empty
from foliocut.llm.tasks import map_text_slices, pack_binary_column, unpack_binary_column

ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
# Word cache size per Python worker: about 15 MB in Arrow, a fifth of what a dict would use.
_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_CHARS = 40
_WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_LATIN_WORD_PATTERN = f"^[{_LETTERS}]+[.,]?$"
_PROBE_TEXT = " It's TWO  Words,\tthree\n\nunwordlike lines and 42 Öre. Café, "


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `end_id` and split every `max_length` ids, without a shuffle.

    Returns one row per piece: `doc_id`, `start` (token offset within the document), `length`,
    `doc_tokens` and `ids`, as little-endian unsigned 32-bit integers. A null or empty text yields
    one piece containing only `end_id`. Duplicate rows yield duplicate pieces.

    `tokenizer_path` points to a JSON file in the `tokenizers` format, which is read on the driver
    and sent to the executors. `by_word` tokenizes each distinct word only once, which is several
    times faster. It is only correct for tokenizers that ignore case, drop whitespace and split
    punctuation from letters. A tokenizer that fails this check on a probe text is rejected.
    """
    if max_length < 1:
        raise ValueError("a piece needs room for at least one id")
    definition = Path(tokenizer_path).read_text("utf-8")
    if by_word and not _Encoder(definition).works_by_word():
        raise ValueError(f"{tokenizer_path} gives other ids when it works word by word")
    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    return map_text_slices(
        texts,
        partial(_tokenize_batch, definition, end_id, max_length, by_word),
        _PIECE_SCHEMA,
    )


class _Encoder:
    """A tokenizer with a cache of token ids by word."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._as_the_model_sees = {
            ord(letter): self._prepared(letter) for letter in _LETTERS
        }
        self._known = _WORD_IDS_SCHEMA.empty_table()

    def works_by_word(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        return self.word_by_word(probe) == self.whole_texts(probe)

    def whole_texts(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        return pa.array(self._encode(texts.to_pylist()), pa.binary())

    def word_by_word(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, encoding each distinct word only once."""
        return _encode_by_distinct_word(texts, self._spellings)

    def _spellings(self, words: pa.Array) -> pa.Array:
        """Normalize "Word," to "word ," before encoding, leaving far fewer distinct words."""
        separated = pc.replace_substring_regex(pc.ascii_lower(words), "[.,]$", r" \0")
        normalized = pc.if_else(
            pc.match_substring_regex(words, _LATIN_WORD_PATTERN), separated, words
        )
        return _encode_by_distinct_word(normalized, self._remembered)

    def _remembered(self, distinct_words: pa.Array) -> pa.Array:
        cache_hits = self._known.filter(pc.is_in(self._known["word"], distinct_words))
        cache_misses = distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, cache_hits["word"]))
        )
        ids = [
            self._word_ids(word) for word in cache_misses.to_numpy(zero_copy_only=False)
        ]
        new_entries = pa.table({"word": cache_misses, "ids": ids}, _WORD_IDS_SCHEMA)
        self._remember(
            new_entries.filter(
                pc.less_equal(pc.utf8_length(cache_misses), _MAX_CACHED_WORD_CHARS)
            )
        )
        lookup = pa.concat_tables([cache_hits, new_entries])
        return (
            lookup["ids"]
            .take(pc.index_in(distinct_words, lookup["word"]))
            .combine_chunks()
        )

    def _remember(self, new_entries: pa.Table) -> None:
        """Add cache entries. When full, evict the newest, as frequent words tend to come early."""
        cache = pa.concat_tables([self._known, new_entries]).combine_chunks()
        self._known = (
            cache[: _CACHED_WORDS * 3 // 4] if len(cache) > _CACHED_WORDS else cache
        )

    def _word_ids(self, word: str) -> bytes:
        """Encode one word. Letter-only words skip the costly normalizer and pre-tokenizer."""
        if word.strip(_LETTERS):
            return self._encode([word])[0]
        tokens = self._model.tokenize(word.translate(self._as_the_model_sees))
        return array("I", [token.id for token in tokens]).tobytes()

    def _prepared(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return pre_tokenizer.pre_tokenize_str(letter)[0][0] if pre_tokenizer else letter

    def _encode(self, strings: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def _encode_by_distinct_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct word in `texts` once, then concatenate the ids for each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    word_ids = encode(words.dictionary).take(words.indices)
    return pc.binary_join(
        pa.ListArray.from_arrays(word_lists.offsets, word_ids), pa.scalar(b"")
    )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> _Encoder:
    """Return this Python worker's encoder, cached across tasks.

    Tokenizer parallelism is off by default because each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition)


def _tokenize_batch(
    definition: str, end_id: int, max_length: int, by_word: bool, rows: pa.RecordBatch
) -> pa.RecordBatch:
    encoder = _get_worker_encoder(definition)
    encoded = (encoder.word_by_word if by_word else encoder.whole_texts)(rows["text"])
    text_tokens = (
        pc.binary_length(encoded).to_numpy().astype(np.int64) // ID_TYPE.itemsize
    )
    ids = np.insert(
        unpack_binary_column(encoded, ID_TYPE), np.cumsum(text_tokens), end_id
    )
    doc_tokens = text_tokens + 1
    piece_counts = -(-doc_tokens // max_length)
    row = np.repeat(np.arange(len(rows)), piece_counts)
    start = (
        np.arange(len(row)) - (np.cumsum(piece_counts) - piece_counts)[row]
    ) * max_length
    length = np.minimum(doc_tokens[row] - start, max_length)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].take(row),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[row],
            "ids": pack_binary_column(ids, np.append(0, np.cumsum(length))),
        }
    )
