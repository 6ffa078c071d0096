"""Reports on a dataset's files and history."""

from pyspark.sql import DataFrame, SparkSession

from foliocut.operators.process import profile
from foliocut.reports import distributions, totals
from foliocut.sources.dataset import read_history, read_table
from foliocut.sources.store import FileStore


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate files, failures, bytes and pages per volume, schema and catalog, and overall."""
    volumes = read_table(spark, data_dir, "storage_volumes")
    return totals.aggregate_by_catalog(read_history(spark, data_dir), volumes)


def folder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source files and roll up totals through the folder hierarchy."""
    return totals.aggregate_by_folder(
        profile(FileStore.sources(spark, data_dir).files())
    )


def page_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of page counts for each volume."""
    return distributions.compute_page_histogram(read_history(spark, data_dir))


def largest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest files in each volume."""
    return distributions.get_largest_files_per_volume(read_history(spark, data_dir))


def approx_size_page_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of file size and page count per volume."""
    return distributions.estimate_percentiles(read_history(spark, data_dir))


def approx_distinct_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct files and versions per volume and month."""
    return distributions.estimate_distinct(read_history(spark, data_dir))
