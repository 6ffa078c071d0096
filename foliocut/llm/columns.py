"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(name).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split `text` on ASCII whitespace, matching the behavior of `bytes.split`."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark otherwise re-evaluates an expression at each use inside a lambda, once per array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def row_key(*extra_cols: str) -> Column:
    """Build a document key from its id and a content hash, to handle null or duplicate ids."""
    return struct(
        "doc_id", xxhash64(null_to_empty("text"), *extra_cols).alias("content")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def stash_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Add `temp_cols` to `df`, renaming the original columns to avoid name collisions."""
    extended = df.select("*", *temp_cols.values())
    return extended.toDF(
        *(f"own_{index}" for index in range(len(df.columns))), *temp_cols
    )


def restore_columns(original: DataFrame, **result_cols: Column) -> list[Column]:
    """Restore the columns renamed by `stash_columns` and append `result_cols`.

    A result column replaces any original column with the same name.
    """
    restored = [
        col(f"own_{index}").alias(name)
        for index, name in enumerate(original.columns)
        if name.lower() not in result_cols
    ]
    return [*restored, *(column.alias(name) for name, column in result_cols.items())]
