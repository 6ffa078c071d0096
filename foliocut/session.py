"""Spark session helpers for shared scratch storage, package distribution and default settings."""

import io
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from foliocut.sources.hadoop import HadoopPath

_ship_lock = threading.Lock()
_shipped_contexts: WeakSet = WeakSet()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that all executors can access. It is deleted when Spark exits."""
    return HadoopPath(spark, _get_shared_root(spark)).child_until_exit(label).uri


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a shared folder that is deleted after the block, for repeated work in long runs."""
    with HadoopPath(spark, _get_shared_root(spark)).temporary_child(label) as folder:
        yield folder.uri


def output_folder(spark: SparkSession, path: str | None) -> str:
    """Return the absolute URI of `path`, or of a new scratch folder if no path is given."""
    return (
        HadoopPath(spark, path).uri if path else create_scratch_folder(spark, "output")
    )


def generate_unique_name(label: str) -> str:
    """Generate a folder or table name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def table_name_for(folder: str) -> str:
    """Return a deterministic catalog table name, unique to `folder`, for its records."""
    return f"records_{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex[:16]}"


def materialize(df: DataFrame, location: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet table, in scratch storage by default, and read it back.

    This truncates the lineage, so files are not parsed or written again when the result is reused
    or an executor is lost. Fails if `location` already exists; nothing is overwritten.
    """
    spark = df.sparkSession
    target = HadoopPath(
        spark, location or f"{create_scratch_folder(spark, 'table')}/rows"
    )
    df.write.parquet(target.uri)
    return spark.read.schema(df.schema).parquet(target.pattern)


def write_version(df: DataFrame, location: str, *partition_by: str) -> DataFrame:
    """Write `df` as the next version of the table at `location`, and return that version.

    Versions are immutable subfolders (v000001, v000002, ...), each published atomically.
    """
    table = HadoopPath(df.sparkSession, location)
    with table.temporary_child(".draft") as staging_dir:
        df.write.parquet(staging_dir.uri, partitionBy=[*partition_by] or None)
        versions = (
            int(name[1:]) for name in table.children() if re.fullmatch("v[0-9]+", name)
        )
        version_dir = table / f"v{max(versions, default=0) + 1:06d}"
        staging_dir.rename(version_dir)
    return df.sparkSession.read.schema(df.schema).parquet(version_dir.pattern)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, without overriding keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    context = spark.sparkContext
    package = Path(__file__).parent
    with _ship_lock:
        # If the package is not a folder, spark-submit has already distributed it as an archive.
        if context in _shipped_contexts or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package.rglob("*.py"):
                archive.write(module, module.relative_to(package.parent))
        target = (
            HadoopPath(spark, create_scratch_folder(spark, "package"))
            / f"{package.name}.zip"
        )
        target.write_bytes(buffer.getvalue())
        context.addPyFile(target.uri)
        _shipped_contexts.add(context)


def _get_shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="foliocut-"))
    return context.getCheckpointDir()
