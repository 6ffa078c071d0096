"""Read the Parquet tables of a document dataset with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from foliocut.records import HISTORY_SCHEMA
from foliocut.sources.hadoop import HadoopPath

STORED_FILE_SCHEMA = "path string, volume string, modification_time timestamp, length bigint, content binary"
_SETTINGS_SCHEMA = (
    "job_id bigint, catalog string, source_schema string, source_volume string, "
    "dest_schema string, dest_volume string, dest_subfolder string, "
    "dest_metadata_table string, trim_to_pages string, mode string"
)
SCHEMAS = {
    "source_files": STORED_FILE_SCHEMA,
    "trimmed_copies": STORED_FILE_SCHEMA,
    "profile_history": HISTORY_SCHEMA,
    "file_notices": (
        "notice_id bigint, noticed_at timestamp, volume string, path string, "
        "modification_time timestamp, length bigint"
    ),
    "job_settings": _SETTINGS_SCHEMA,
    "planned_jobs": _SETTINGS_SCHEMA,
    "storage_volumes": (
        "volume string, catalog_name string, schema_name string, volume_name string, "
        "read_only boolean"
    ),
}
# By default, Spark ignores new files that are a week older than the newest file it has seen.
# Copied archives keep their original modification times, so effectively disable that limit.
_MAX_FILE_AGE = "36500d"


def table_location(data_dir: str, name: str) -> str:
    """Return the path of a dataset table, either one Parquet file or a folder of part files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS` as a batch DataFrame."""
    location = HadoopPath(spark, table_location(data_dir, name))
    return spark.read.schema(SCHEMAS[name]).parquet(location.pattern)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the profile history of all jobs and runs."""
    return read_table(spark, data_dir, "profile_history")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS` as a streaming DataFrame."""
    return stream_parquet(spark, table_location(data_dir, name), SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, location: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream, from a growing folder of part files or a single file."""
    table = HadoopPath(spark, location)
    if not table.exists():
        raise FileNotFoundError(table.uri)
    # The file source requires a folder or a glob, so wrap a single file's name in a glob.
    folder, _, name = table.pattern.rpartition("/")
    pattern = table.pattern if table.is_folder() else f"{folder}/{{{name}}}"
    return create_file_stream_reader(spark, max_files).schema(schema).parquet(pattern)


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a stream reader that accepts new files of any age, up to `max_files` per batch."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
