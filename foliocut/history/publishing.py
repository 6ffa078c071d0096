"""Publish records as persistent named tables. Publishing is idempotent."""

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2

from foliocut.operators.groups import broadcast_if_small
from foliocut.records import RECORD_SCHEMA, TABLE_SCHEMA
from foliocut.sources.tables import AppendTable

UNASSIGNED = "unassigned"


def publish(records_df: DataFrame, table_name: str, location: str) -> DataFrame:
    """Append missing records to the catalog table `table_name` at `location` and return it."""
    table = AppendTable(records_df.sparkSession, location, RECORD_SCHEMA)
    table.register(table_name)
    table.append(_find_missing_rows(table, records_df), unless_empty=True)
    records_df.sparkSession.catalog.refreshTable(table_name)
    return records_df.sparkSession.read.table(table_name)


def open_published(spark: SparkSession, table_name: str, location: str) -> DataFrame:
    """Read a published table by name, registering it in the catalog first if needed."""
    return AppendTable(spark, location, RECORD_SCHEMA).read_as(table_name)


def with_table_names(history_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Add `table_name`: the job's fully qualified table name, or `UNASSIGNED` if it has none."""
    name_cols = ("catalog", "dest_schema", "dest_metadata_table")
    complete_settings_df = settings_df.filter(
        " AND ".join(f"{column} != ''" for column in name_cols)
    )
    table_names_df = complete_settings_df.select(
        "job_id", concat_ws(".", *name_cols).alias("table_name")
    )
    joined_df = history_df.join(broadcast_if_small(table_names_df), "job_id", "left")
    return joined_df.fillna({"table_name": UNASSIGNED})


class PublishedTables:
    """A collection of metadata tables stored in one folder. Readers only need its location.

    Table names are stored with the rows and matched exactly, so they need no catalog and can be
    any string. Each publish is atomic: it runs as a single Spark job with a single commit.
    """

    def __init__(self, spark: SparkSession, location: str):
        schema = f"{TABLE_SCHEMA}, table_name string, table_key string"
        self._table = AppendTable(spark, location, schema, partition_by=["table_key"])

    def publish(self, records_df: DataFrame) -> None:
        """Append each record to the table given by its `table_name`, unless already present."""
        renamed_df = records_df.withColumnRenamed(
            "modification_time", "modificationTime"
        )
        missing_df = _find_missing_rows(
            self._table, renamed_df.withColumn("table_key", sha2("table_name", 256))
        )
        self._table.append(missing_df.hint("rebalance", "table_key"), unless_empty=True)

    def names(self) -> Iterator[str]:
        """Return the names of all non-empty tables."""
        table_names_df = self._table.read().select("table_name").distinct()
        return (row.table_name for row in table_names_df.toLocalIterator())

    def read(self, *table_names: str) -> DataFrame:
        """Read the given tables, including `table_name`. Other tables' partitions are pruned."""
        partition_keys = [
            hashlib.sha256(name.encode()).hexdigest() for name in table_names
        ]
        return (
            self._table.read()
            .filter(col("table_key").isin(partition_keys))
            .drop("table_key")
        )


def _find_missing_rows(table: AppendTable, df: DataFrame) -> DataFrame:
    """Return the rows of `df` missing from `table`, respecting duplicate counts (EXCEPT ALL)."""
    df = df.to(table.schema)
    return df.exceptAll(table.read()) if table.commits() else df
