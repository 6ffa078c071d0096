"""Predict a file's page count and its risk of being unreadable from listing metadata alone.

Each model is a small lookup table aggregated from the history. Training takes a single pass at
any scale, and the counts and medians are deterministic regardless of partitioning.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expm1,
    floor,
    greatest,
    grouping_id,
    lit,
    log,
    log1p,
    log2,
    percentile,
    regexp_extract,
    shiftright,
    xxhash64,
)

from foliocut.functions.outcomes import total
from foliocut.functions.paths import base_name
from foliocut.operators.groups import broadcast_if_small
from foliocut.session import materialize

# Ordered coarse to fine. Predictions use the median of the finest segment with enough examples.
_SEGMENT_COLUMNS = ("size_range", "size_band", "volume")
_MIN_EXAMPLES = {1: 1, 2: 3, 3: 15}
# Pseudo-count for smoothing each feature value's failure rate toward the overall rate.
_PRIOR_FILES = 20


@dataclass(frozen=True)
class PageModel:
    """Median page counts by size and volume.

    Medians are robust to outliers, such as scanned documents with a gigabyte per page.
    """

    medians: DataFrame

    @classmethod
    def fit(cls, profiles: DataFrame) -> "PageModel":
        """Fit the model on rows with `size_bytes`, `volume` and `total_pages`."""
        valid_df = profiles.filter((col("size_bytes") >= 0) & (col("total_pages") >= 0))
        counts = (
            _with_size_buckets(valid_df)
            .groupBy(*_SEGMENT_COLUMNS, "total_pages")
            .count()
        )
        medians = counts.rollup(*_SEGMENT_COLUMNS).agg(
            (len(_SEGMENT_COLUMNS) - bit_count(grouping_id())).alias("level"),
            F.sum("count").alias("examples"),
            expm1(percentile(log1p("total_pages"), 0.5, col("count"))).alias("pages"),
        )
        return cls(materialize(medians))

    def predict(self, files: DataFrame) -> DataFrame:
        """Add `predicted_pages` to rows with `size_bytes` and `volume`; 1 if the model is empty."""
        medians = broadcast_if_small(self.medians)
        df = _with_size_buckets(files)
        overall = self.medians.filter(col("level") == 0).first()
        prediction = lit(overall.pages if overall else 1.0)
        for level in range(1, len(_SEGMENT_COLUMNS) + 1):
            join_keys = [*_SEGMENT_COLUMNS[:level]]
            median_col = f"median_{level}"
            is_eligible = (col("level") == level) & (
                col("examples") >= _MIN_EXAMPLES[level]
            )
            segments = medians.filter(is_eligible).select(
                *join_keys, col("pages").alias(median_col)
            )
            df = df.join(segments, join_keys, "left")
            prediction = coalesce(median_col, prediction)
        return df.select(*files.columns, prediction.alias("predicted_pages"))


@dataclass(frozen=True)
class RiskModel:
    """Naive Bayes classifier over a file's size bucket, volume and the first word of its name."""

    prior_log_odds: float
    evidence: DataFrame

    @classmethod
    def fit(cls, attempts: DataFrame) -> "RiskModel":
        """Fit the model on rows with `size_bytes`, `volume`, `path` and the label `unreadable`."""
        features = _hashed_features()
        counts = materialize(
            attempts.select(
                "unreadable", *(value.alias(name) for name, value in features.items())
            )
            .unpivot("unreadable", [*features], "trait", "value")
            .groupBy("trait", "value")
            .agg(count("*").alias("files"), count_if("unreadable").alias("bad"))
        )
        first_feature_counts = counts.filter(col("trait") == next(iter(features)))
        file_count, failure_count = first_feature_counts.agg(
            total("files"), total("bad")
        ).first()
        prior = (failure_count + 1) / (file_count + 2)
        prior_log_odds = math.log(prior / (1 - prior))
        smoothed_rate = (col("bad") + _PRIOR_FILES * prior) / (
            col("files") + _PRIOR_FILES
        )
        weight = log(smoothed_rate / (1 - smoothed_rate)) - prior_log_odds
        return cls(
            prior_log_odds, counts.select("trait", "value", weight.alias("weight"))
        )

    def predict(self, files: DataFrame) -> DataFrame:
        """Add `risk`, the probability of being unreadable. Unseen feature values have no weight."""
        evidence = broadcast_if_small(self.evidence)
        df = files.withColumns(_hashed_features())
        log_odds = lit(self.prior_log_odds)
        for name in _hashed_features():
            weights = evidence.filter(col("trait") == name).select(
                col("value").alias(name), col("weight").alias(f"{name}_weight")
            )
            df = df.join(weights, name, "left")
            log_odds += coalesce(f"{name}_weight", lit(0.0))
        return df.select(*files.columns, (1 / (1 + exp(-log_odds))).alias("risk"))


def _size_bucket(buckets_per_doubling: float) -> Column:
    return floor(log2(greatest("size_bytes", lit(0)) + 1.0) * buckets_per_doubling)


def _with_size_buckets(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"size_range": _size_bucket(0.5), "size_band": _size_bucket(4)}
    )


def _hashed_features() -> dict[str, Column]:
    """Return feature columns hashed to 15 bits, which bounds model size at any cardinality."""
    first_word = regexp_extract(base_name("path"), r"\p{L}+", 0)
    features = {
        "size_trait": _size_bucket(2),
        "volume_trait": col("volume"),
        "name_trait": first_word,
    }
    return {name: shiftright(xxhash64(value), 49) for name, value in features.items()}
