"""Estimate a corpus's total page count from a sample, without the cost of a full run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from foliocut.functions.outcomes import pages_kept, total
from foliocut.functions.paths import is_pdf
from foliocut.operators.process import profile
from foliocut.records import DEFAULT_MAX_PAGES
from foliocut.session import materialize
from foliocut.sources.tasks import coalesce_results


def estimate_pages(
    files: DataFrame,
    one_in: int = 10,
    max_pages: int = DEFAULT_MAX_PAGES,
    seed: int = 0,
) -> DataFrame:
    """Profile a 1/`one_in` sample of the PDFs and return each with the extrapolated totals.

    Files are sampled by a hash of the path and `seed`, so the sample is deterministic regardless
    of row order, partitioning and task retries.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, not {one_in!r}")
    path_hash = shiftrightunsigned(xxhash64(lit(seed), "path"), 2)
    sampled_files = files.filter(is_pdf("path") & (path_hash < 2**62 // one_in))
    sample_df = materialize(
        coalesce_results(profile(sampled_files).select("path", "total_pages"))
    )
    pages, kept_pages = sample_df.agg(
        total("total_pages"), total(pages_kept(max_pages))
    ).first()
    return sample_df.withColumns(
        {
            "estimated_pages": lit(one_in * pages).cast("bigint"),
            "estimated_pages_kept": lit(one_in * kept_pages).cast("bigint"),
        }
    )
