"""The only stage that opens files: a `mapInArrow` that derives columns from each file.

A scalar UDF is avoided because Spark may skip or re-evaluate it, and buffers every input row,
including the file bytes, while it runs. `mapInArrow` processes each row once.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliocut.functions.files import PROFILE_FIELDS, examine_file
from foliocut.functions.paths import is_pdf, plain_path
from foliocut.pdf.document import Document
from foliocut.records import NOT_A_PDF, NOT_FOUND
from foliocut.session import ship_package
from foliocut.sources.store import read_stored_contents

_BYTE_COLUMNS = ("content", "stored_at")


def map_documents(
    files: DataFrame,
    visit: Callable[..., dict] | None = None,
    fields: Sequence[str] = (),
    arguments: Sequence[Column] = (),
    *,
    any_name: bool = False,
    reader: Callable[[bytes], Document] = Document,
) -> DataFrame:
    """Open each row's file once and add `size_bytes`, `total_pages`, `error` and `fields`.

    `files` is a batch or streaming DataFrame with a `path` column. Bytes come from its `content`
    column, or from the file store location in `stored_at`. Both are null for a missing file and
    are dropped from the output. If neither column exists, tasks read the file at `path`.
    `visit(document, *arguments)` returns the values of `fields` for a readable file.

    Returns one row per input row. The first failure is recorded in `error`, and values computed
    before it are retained. A name that does not end in ".pdf" is an error unless `any_name` is set.
    """
    ship_package(files.sparkSession)
    has_valid_name = lit(True) if any_name else is_pdf("path")
    source_column = next(
        (name for name in _BYTE_COLUMNS if name in files.columns), "path"
    )
    added_schema = StructType.fromDDL(", ".join([*PROFILE_FIELDS, *fields]))
    passthrough_fields = [
        field
        for field in files.schema
        if field.name not in (*_BYTE_COLUMNS, *added_schema.names)
    ]
    inputs = [when(has_valid_name, col(source_column)), *arguments]
    aliased_inputs = (
        value.alias(f"_input_{index}") for index, value in enumerate(inputs)
    )
    processed = files.select(
        *(field.name for field in passthrough_fields), *aliased_inputs
    ).mapInArrow(
        partial(
            _process_batches,
            examine=partial(examine_file, visit=visit, reader=reader),
            kept=len(passthrough_fields),
            added=to_arrow_schema(added_schema),
        ),
        StructType([*passthrough_fields, *added_schema]),
    )
    error = (
        when(~has_valid_name, NOT_A_PDF)
        .when(col("error") == NOT_FOUND, concat(lit(NOT_FOUND), plain_path("path")))
        .otherwise(col("error"))
    )
    return processed.withColumn("error", error)


def _process_batches(
    batches: Iterable[pa.RecordBatch],
    examine: Callable[..., dict],
    kept: int,
    added: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sources, *arguments = (
            (item.as_py() for item in column) for column in batch.columns[kept:]
        )
        if pa.types.is_struct(batch.column(kept).type):
            sources = read_stored_contents(list(sources))
        rows = list(map(examine, sources, *arguments))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:kept], *pa.RecordBatch.from_pylist(rows, added).columns],
            [*batch.schema.names[:kept], *added.names],
        )
