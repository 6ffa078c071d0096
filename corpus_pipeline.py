"""Pipeline from raw documents to packed training sequences, built on `foliocut.llm` operators.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns, whatever their names. Null texts are treated as empty, null
sources form a single source, null ids are passed through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from foliocut.llm.exact_dedup import drop_exact_duplicates
from foliocut.llm.mixing import mix_sources, temperature_weights
from foliocut.llm.quality import filter_quality_documents
from foliocut.llm.queries import pack_documents, read_repartitioned_documents
from foliocut.llm.simhash import drop_near_duplicates
from foliocut.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and low-content documents, and strip boilerplate lines from the rest.

    `n_chars` is recomputed from the cleaned text. Duplicate rows are kept or dropped together.
    """
    filtered_df = filter_quality_documents(docs)
    if "n_chars" not in docs.columns:
        return filtered_df
    return filtered_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping one row with the smallest id from each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a shuffled epoch that upweights small sources. Documents may be omitted or repeated."""
    return mix_sources(docs, temperature_weights())


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token `ids` and sequence position.

    `foliocut.llm.packing.assemble_sequences` converts the result to one padded row per sequence.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the dataset's documents, materializing each stage's output as Parquet."""
    docs = read_repartitioned_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
