"""Quality filtering based on per-document text metrics and per-host boilerplate lines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    md5,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from foliocut.llm.bloom import bloom_left_join
from foliocut.llm.columns import (
    WORD_PATTERN,
    unique_column_name,
    bind_once,
    null_to_empty,
    row_key,
    split_words,
)
from foliocut.operators.groups import broadcast_if_small, skew_safe_left_join
from foliocut.session import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A text fails the base rules if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of its words are in repeated word trigrams.

    A line is boilerplate on a host if it appears in more than `max_line_share` of the host's
    distinct documents. That threshold is clamped to `line_limit_range`, since a few documents are
    weak evidence on a small host and many thousands are enough on any host. Lines shorter than
    `min_line_chars` repeat by chance and are ignored. A document is flagged as `depleted` if more
    than `max_removed_share` of it is boilerplate.

    `host` names the column that identifies a document's origin.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    host: str = "source"
    max_line_share: float = 0.02
    line_limit_range: tuple[int, int] = (5, 10_000)
    min_line_chars: int = 10
    max_removed_share: float = 0.5


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics and pass/fail flags for each input row. No text is shuffled.

    The columns are `doc_id`; the fields of `compute_text_metrics`; `base_failed`; `kept`; and
    `n_boilerplate_lines`, `boilerplate_chars` and `depleted`.

    Lines are compared after lowercasing and normalizing runs of digits and whitespace. Duplicate
    texts, including duplicate rows, count as one document, so they don't turn their own lines into
    boilerplate. They also lose the same lines, those flagged on any of their hosts, and so remain
    duplicates for downstream deduplication. Null hosts are treated as one host. Null and empty
    texts have no words and fail.
    """
    return _apply_quality_rules(docs, rules).select(
        "key.doc_id",
        "measures.*",
        "base_failed",
        "kept",
        zeroifnull(array_size("line_numbers"))
        .cast("long")
        .alias("n_boilerplate_lines"),
        "boilerplate_chars",
        "depleted",
    )


def filter_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with boilerplate lines removed from `text`.

    Other lines and all other columns are unchanged. Unmodified documents, which are the majority,
    are not shuffled.
    """
    affected = _apply_quality_rules(docs, rules).filter(
        "NOT kept OR line_numbers IS NOT NULL"
    )
    changes = materialize(affected.select("key", "kept", "line_numbers").distinct())
    change_col = unique_column_name(docs, "change")
    change, text = col(change_col), col("text")
    cleaned_text = when(change.isNull(), text).otherwise(
        _remove_lines(text, change.line_numbers)
    )
    joined = bloom_left_join(docs, row_key(rules.host), changes, change_col)
    return (
        joined.filter(change.isNull() | change.kept)
        .withColumn("text", cleaned_text)
        .drop(change_col)
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of text metrics, each computed in near-linear time in the text length.

    The fields are `n_words`; `word_chars`, the code points in those words; `n_symbols`, the
    characters matching `SYMBOL_PATTERN`; `n_dup_lines`, the lines that contain a word and
    duplicate an earlier line; and `n_repeat_words`, the words in trigrams that occur at least twice.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind_once(split_words(text), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting so that duplicates are adjacent."""

    def build_trigram(start: Column) -> Column:
        content = concat_ws(" ", *(get(words, start + offset) for offset in range(3)))
        return struct(content.alias("content"), start.alias("start"))

    def find_duplicates(sorted_trigrams: Column) -> Column:
        return F.filter(
            sorted_trigrams,
            lambda trigram, i: (trigram.content == get(sorted_trigrams, i - 1).content)
            | (trigram.content == get(sorted_trigrams, i + 1).content),
        )

    trigrams = transform(sequence(lit(0), size(words) - 3), build_trigram)
    repeated = bind_once(sort_array(trigrams), find_duplicates)
    word_positions = transform(
        repeated, lambda trigram: sequence(trigram.start, trigram.start + 2)
    )
    return size(array_distinct(flatten(word_positions)))


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    metrics = docs.select(
        row_key(rules.host).alias("key"),
        length(null_to_empty("text")).alias("chars"),
        compute_text_metrics(null_to_empty("text")).alias("measures"),
    )
    n_words = col("measures.n_words")
    n_repeat_words = col("measures.n_repeat_words")
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    exceeds_boilerplate_limit = col(
        "boilerplate_chars"
    ) > rules.max_removed_share * col("chars")
    return (
        metrics.join(_find_boilerplate(docs, rules), "key", "left")
        .fillna({"boilerplate_chars": 0})
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn("depleted", exceeds_boilerplate_limit)
        .withColumn("kept", ~col("base_failed") & ~col("depleted"))
    )


def _find_boilerplate(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return `key`, sorted `line_numbers` and `boilerplate_chars` for documents with boilerplate."""
    lines = materialize(_hash_lines(docs, rules))
    min_limit, max_limit = rules.line_limit_range
    host_limits = (
        lines.filter("number = 0")
        .groupBy("host")
        .agg((count_distinct("document") * rules.max_line_share).alias("limit"))
    )
    frequent_lines = (
        lines.filter("line IS NOT NULL")
        .groupBy("host", "line")
        .agg(count_distinct("document").alias("documents"))
        .filter(col("documents") > min_limit)
    )
    boilerplate_lines = materialize(
        skew_safe_left_join(frequent_lines, host_limits, ["host"], spread_by=["line"])
        .filter(col("documents") > least("limit", lit(max_limit)))
        .select("host", "line")
    )
    boilerplate_by_doc = (
        lines.join(broadcast_if_small(boilerplate_lines), ["host", "line"], "left_semi")
        .groupBy("document", "number")
        .agg(F.max("chars").alias("chars"))
        .groupBy("document")
        .agg(
            sort_array(collect_list("number")).alias("line_numbers"),
            F.sum("chars").alias("boilerplate_chars"),
        )
    )
    doc_keys = lines.filter("number = 0").select("key", "document").distinct()
    joined = skew_safe_left_join(
        doc_keys, boilerplate_by_doc, ["document"], spread_by=["key"]
    )
    return joined.filter("line_numbers IS NOT NULL").drop("document")


def _hash_lines(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return one narrow row per line. `line` is the normalized line's hash, or null if too short."""
    text = null_to_empty("text")
    keyed_docs = docs.select(
        row_key(rules.host).alias("key"),
        xxhash64(rules.host).alias("host"),
        unhex(md5(lower(text))).alias("document"),
        split(text, "\n").alias("lines"),
    )
    single_spaced = regexp_replace(
        lower("line"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    normalized = trim(regexp_replace(single_spaced, "[0-9]+", "0"))
    meets_min_length = length("normal") >= max(rules.min_line_chars, 1)
    return (
        keyed_docs.select(
            "key", "host", "document", posexplode("lines").alias("number", "line")
        )
        .withColumns({"chars": length("line"), "normal": normalized})
        .withColumn("line", when(meets_min_length, xxhash64("normal")))
        .drop("normal")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the sorted `line_numbers` by concatenating the slices between them."""

    def slice_retained_lines(lines: Column) -> Column:
        return zip_with(
            concat(array(lit(-1)), line_numbers),
            concat(line_numbers, array(size(lines))),
            lambda prev_index, next_index: F.slice(
                lines, prev_index + 2, next_index - prev_index - 1
            ),
        )

    return array_join(flatten(bind_once(split(text, "\n"), slice_retained_lines)), "\n")
