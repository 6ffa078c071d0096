"""Compression-based language ID: a text compresses best with its own language's dictionary."""

import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, pmod, substring, when, xxhash64

from foliocut.llm.columns import null_to_empty
from foliocut.llm.tasks import Batches, map_batches, iter_text_slices

UNDETERMINED = "und"

# Texts are compressed in blocks of this many bytes. Compressed whole, a long text would mostly
# match against itself, and the dictionary would have little effect.
_BLOCK_BYTES = 4096
_COMPRESSION_LEVEL = 5
_MIN_MATCH = 4
_NON_LETTERS = (string.digits + string.punctuation).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))


def train_dictionaries(
    labelled_docs: DataFrame,
    samples_per_language: int = 256,
    dictionary_bytes: int = 2**16,
    max_languages: int = 256,
    excerpt_chars: int = 2048,
) -> dict[str, bytes]:
    """Build a raw-content dictionary from the `text` of each `lang`, most common language first.

    Each dictionary uses the first `excerpt_chars` of at most `samples_per_language` documents,
    sampled from all rows by text hash. Partitioning and duplicates do not affect the sample.
    Rows with a null label or no letters are ignored. The model size is at most `max_languages`
    times `dictionary_bytes`; more languages raise a ValueError.
    """
    text_hash = xxhash64("text")
    excerpt = min_by(substring("text", 1, excerpt_chars), text_hash)
    samples = (
        labelled_docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .groupBy("lang", pmod(text_hash, lit(samples_per_language)))
        .agg(excerpt.alias("excerpt"), F.count("*").alias("documents"))
        .take(max_languages * samples_per_language + 1)
    )
    excerpts = defaultdict(list)
    doc_counts = Counter()
    for language, _, text, count in sorted(samples):
        excerpts[language].append(_normalize_text(text))
        doc_counts[language] += count
    if len(doc_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    return {
        language: _concat_balanced_excerpts(excerpts[language], dictionary_bytes)
        for language, _ in doc_counts.most_common()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Classify each text by the dictionary that best compresses all of it, without a shuffle.

    Returns one row per input row: `doc_id`; `closest`, the language with the smallest compressed
    size; `margin`, the relative size reduction over the runner-up, from 0 to 1; and `language`,
    which is `closest`, or `und` if the margin is below `min_margin`.

    Ties go to the first language in `dictionaries`, with a margin of 0. With a single dictionary,
    the margin is 1. If there are no dictionaries, or the text is null or has no letters, both
    `closest` and `language` are `und` and the margin is 0.
    """
    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    classify = partial(_classify_batches, dictionaries=dict(dictionaries))
    scored = map_batches(texts, classify, "doc_id long, closest string, margin double")
    confident_language = when(col("margin") >= min_margin, col("closest"))
    return scored.withColumn("language", confident_language.otherwise(UNDETERMINED))


def _classify_batches(
    batches: Batches, dictionaries: dict[str, bytes]
) -> Iterator[pa.RecordBatch]:
    compressors = {
        language: _build_compressor(content)
        for language, content in dictionaries.items()
    }
    for batch in iter_text_slices(batches):
        closest, margin = zip(
            *(
                _find_closest_language(text, compressors)
                for text in batch["text"].to_pylist()
            )
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "closest": closest, "margin": margin}
        )


def _find_closest_language(
    text: str, compressors: dict[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    normalized = memoryview(_normalize_text(text))
    blocks = [
        normalized[start : start + _BLOCK_BYTES]
        for start in range(0, len(normalized), _BLOCK_BYTES)
    ]
    sizes = {
        language: sum(len(compressor.compress(block)) for block in blocks)
        for language, compressor in compressors.items()
    }
    best, *others = sorted(sizes, key=sizes.get)
    return best, 1 - sizes[best] / sizes[others[0]] if others else 1.0


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        min_match=_MIN_MATCH,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _normalize_text(text: str) -> bytes:
    """Keep only lowercased words, since case, digits and punctuation reflect style, not language."""
    return b" %b " % b" ".join(
        text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()
    )


def _concat_balanced_excerpts(excerpts: list[bytes], max_bytes: int) -> bytes:
    """Concatenate up to `max_bytes` bytes, taken evenly from all excerpts.

    Any budget that short excerpts leave unused goes to the longer ones.
    """
    content = bytearray()
    for i, excerpt in enumerate(sorted(excerpts, key=len)):
        content += excerpt[: (max_bytes - len(content)) // (len(excerpts) - i)]
    return bytes(content)
