"""Planning jobs that run on a dataset."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from foliocut.functions.paths import is_pdf
from foliocut.history.attempts import current_profiles, deduplicate_attempts
from foliocut.operators.process import profile
from foliocut.plans import handoff, page_limits, sampling
from foliocut.plans.forecasts import PageModel, RiskModel
from foliocut.session import output_folder, write_version
from foliocut.sources.dataset import read_history, read_table
from foliocut.sources.store import FileStore

BACKTEST_START = datetime(2025, 1, 1, tzinfo=UTC)


def compare_page_limit_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source files once and compare the savings of the default page limits."""
    return page_limits.compare_limits(
        profile(FileStore.sources(spark, data_dir).files())
    )


def find_page_limit_for_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest page limit per volume that keeps at most half of its pages."""
    profiles = current_profiles(read_history(spark, data_dir), "volume", "total_pages")
    return page_limits.find_limit_for_budget(profiles)


def downstream_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a manifest of the copies that are current, intact and match their source file."""
    copies = FileStore.copies(spark, data_dir).files()
    manifest = handoff.build_manifest(read_history(spark, data_dir), copies)
    return write_version(manifest, f"{output_folder(spark, output_dir)}/manifest")


def downstream_page_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each volume's readable copies into batches of at most 500 pages."""
    return handoff.pack_batches(profile(FileStore.copies(spark, data_dir).files()))


def sampled_page_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the total page count of the source files from a 10% sample of the PDFs."""
    return sampling.estimate_pages(FileStore.sources(spark, data_dir).files())


def train_page_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the history and predict page counts for the source PDFs without opening them."""
    history = read_history(spark, data_dir)
    model = PageModel.fit(
        deduplicate_attempts(history, "size_bytes", "volume", "total_pages")
    )
    pdfs = read_table(spark, data_dir, "source_files").filter(is_pdf("path"))
    predictions = model.predict(pdfs.withColumn("size_bytes", col("length")))
    return predictions.select("path", "length", "predicted_pages")


def backtest_failure_risk(
    spark: SparkSession, data_dir: str, *, split_at: datetime = BACKTEST_START
) -> DataFrame:
    """Backtest the risk model: train on attempts before `split_at` and score the rest."""
    labeled_df = (
        read_history(spark, data_dir)
        .filter(col("size_bytes").isNotNull())
        .withColumn("unreadable", col("total_pages").isNull())
    )
    attempts = deduplicate_attempts(
        labeled_df, "size_bytes", "volume", "path", "unreadable"
    )
    is_train = col("appended_at") < lit(split_at)
    scored_df = RiskModel.fit(attempts.filter(is_train)).predict(
        attempts.filter(~is_train)
    )
    return scored_df.select("id", "job_id", "appended_at", "unreadable", "risk")
