"""Tests for the size of the Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from foliocut.llm.tasks import (
    BATCH_BYTES_SETTING,
    SLICE_BYTES,
    map_batches,
    materialize_mapped,
)
from foliocut.session import default_settings

TEXTS, TEXT_BYTES = 100, 2**17


def get_batch_sizes(spark) -> list[int]:
    """Return the row count of each batch that a single task receives."""

    def count_batch_rows(batches):
        return (pa.record_batch({"texts": [len(batch)]}) for batch in batches)

    texts_df = spark.range(TEXTS, numPartitions=1).select(repeat(lit("a"), TEXT_BYTES))
    return [
        row.texts
        for row in materialize_mapped(
            map_batches(texts_df, count_batch_rows, "texts long")
        ).collect()
    ]


def test_batches_cover_all_rows_and_exceed_slice_size_by_at_most_one_row(spark):
    sizes = get_batch_sizes(spark)
    assert sum(sizes) == TEXTS and (max(sizes) - 1) * TEXT_BYTES <= SLICE_BYTES
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_session_config_overrides_default_batch_size(spark):
    with default_settings(spark, {BATCH_BYTES_SETTING: "32m"}):
        assert get_batch_sizes(spark) == [TEXTS]
