"""Mix sources to target weights by Poisson resampling of their documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from foliocut.llm.columns import (
    bind_once,
    null_to_empty,
    restore_columns,
    row_key,
    stash_columns,
)
from foliocut.llm.tasks import get_shuffle_partitions
from foliocut.operators.groups import broadcast_if_small
from foliocut.session import materialize

# Beyond this many standard deviations from the mean, probabilities are negligible in a double.
_POISSON_STDDEVS = 9
# Copy indices are generated in blocks, so that a large count never creates one huge array.
_COPY_BLOCK_SIZE = 4096


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Return fixed target weights by source. They need not sum to 1; unlisted sources get 0."""
    if any(not 0 <= weight < float("inf") for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def temperature_weights(temperature: float = 2.0) -> Column:
    """Return temperature-scaled weights: proportional to source size at 1, uniform at infinity."""
    if not temperature > 0:
        raise ValueError("the temperature must be above 0")
    return F.pow("size", 1 / temperature)


def compute_sampling_rates(
    docs: DataFrame, weight: Column, epochs: float = 1.0
) -> DataFrame:
    """Return one row per `source` with its `documents`, `size`, `target_share` and sampling `rate`.

    `size` is in characters, plus one end-of-document marker per document. `weight` is an
    expression over the first three columns. The rates yield a mix `epochs` times the input size.
    """
    if not epochs >= 0:
        raise ValueError("epochs must not be negative")
    size = F.sum(length(null_to_empty("text")) + 1)
    source_sizes = docs.groupBy("source").agg(
        F.count("*").alias("documents"), size.alias("size")
    )
    sources = materialize(source_sizes.withColumn("weight", weight))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / total_weight if total_weight else lit(0.0)
    rate = share * (epochs * (total_size or 0)) / col("size")
    return sources.withColumns({"target_share": share, "rate": rate}).drop("weight")


def mix_sources(
    docs: DataFrame,
    weight: Column,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = False,
) -> DataFrame:
    """Resample documents so that each source has its target share, and randomize their order.

    A document's copy count is the Poisson(source rate) quantile at a hash of `seed`, its id and
    its text. Shares therefore hold in expectation, about e^-rate of each source is dropped, and
    the result is deterministic across partitionings and task retries. Each copy then gets a random
    key, by which the result is sorted within and across partitions in a single shuffle.

    Returns the columns of `docs`. `annotate` adds `target_share`, `rate`, `copy` (zero-based) and
    `shuffle_key`, replacing any existing columns with those names.

    Null sources are treated as one source. Duplicate rows get the same count, and their copies
    tie in the sort order. If all weights are zero, the result is empty.
    """
    rates = compute_sampling_rates(docs, weight, epochs).filter("rate > 0")
    rates = broadcast_if_small(
        rates.select(col("source").alias("of"), "target_share", "rate")
    )
    stashed = stash_columns(
        docs, source=col("source"), draw=xxhash64(lit(seed), row_key())
    )
    with_counts = stashed.join(rates, col("source").eqNullSafe(col("of"))).withColumn(
        "count", poisson_quantile(col("rate"), _hash_to_uniform(col("draw")))
    )
    last_copy = col("count") - 1
    block_starts = when(
        last_copy >= 0, sequence(lit(0), last_copy, lit(_COPY_BLOCK_SIZE))
    )
    copy_indices = sequence(
        "block", least(col("block") + _COPY_BLOCK_SIZE - 1, last_copy)
    )
    num_partitions = get_shuffle_partitions(docs)
    mixed = (
        with_counts.withColumn("block", explode(block_starts))
        .withColumn("copy", explode(copy_indices))
        .withColumn("shuffle_key", _hash_to_uniform(xxhash64("draw", "copy")))
        .repartitionById(
            num_partitions, (col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )
    annotation_cols = (
        ("target_share", "rate", "copy", "shuffle_key") if annotate else ()
    )
    return mixed.select(
        restore_columns(docs, **{name: col(name) for name in annotation_cols})
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds `probability`, for `mean` > 0.

    Terms are computed relative to the lowest non-negligible count and normalised by their sum.
    Unlike starting from e^-mean, this does not underflow for large means.
    """
    half_width = _POISSON_STDDEVS * (sqrt(mean) + 1)
    min_count = greatest(floor(mean - half_width), lit(0))
    counts = sequence(min_count, ceil(mean + half_width))

    def accumulate_mass(threshold: Column) -> Column:
        """Return the total `mass` and `passed`, the number of partial sums <= `threshold`."""

        def make_state(term: Column, mass: Column, passed: Column) -> Column:
            return struct(
                term.alias("term"), mass.alias("mass"), passed.alias("passed")
            )

        def add_term(acc: Column, count: Column) -> Column:
            mass = acc.mass + acc.term
            passed = acc.passed + (mass <= threshold).cast("int")
            return make_state(acc.term * mean / (count + 1), mass, passed)

        return aggregate(counts, make_state(lit(1.0), lit(0.0), lit(0)), add_term)

    return (
        min_count
        + bind_once(
            accumulate_mass(lit(0.0)).mass * probability, accumulate_mass
        ).passed
    )


def _hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform double in [0, 1)."""
    return shiftrightunsigned(hash_col, 11) / float(2**53)
