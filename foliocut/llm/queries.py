"""Jobs that run the text operators on a dataset with production settings.

A dataset is a directory containing `documents` (doc_id, text, lang, source), `pages` (page_id,
url, html) and `conversations` (conv_id, turn, role, text), each stored as `NAME.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from foliocut.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    extract_masked_texts,
)
from foliocut.llm.columns import split_words
from foliocut.llm.exact_dedup import find_exact_duplicates
from foliocut.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_dictionaries,
)
from foliocut.llm.mixing import mix_sources, temperature_weights
from foliocut.llm.packing import pack_with_splitting
from foliocut.llm.quality import evaluate_quality
from foliocut.llm.simhash import find_near_duplicates
from foliocut.llm.substring_dedup import remove_repeated_passages
from foliocut.llm.tokens import tokenize_into_pieces
from foliocut.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from foliocut.session import materialize
from foliocut.sources.dataset import table_location
from foliocut.sources.hadoop import HadoopPath

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_LENGTH = 4096

# Default Parquet row group size. A row group is the smallest unit of a file that a task can read.
_ROW_GROUP_BYTES = 2**27


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read one of the dataset's text tables with all of its columns."""
    return spark.read.parquet(
        HadoopPath(spark, table_location(data_dir, table)).pattern
    )


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's documents for CPU-bound jobs.

    A single file no larger than one row group would use only one core, so it is repartitioned to
    one partition per core and materialized. Any other table is read as is. The rows are unchanged.
    """
    docs = read_corpus(spark, data_dir)
    location = HadoopPath(spark, table_location(data_dir, "documents"))
    if location.is_folder() or location.size() > _ROW_GROUP_BYTES:
        return docs
    return materialize(docs.repartition(spark.sparkContext.defaultParallelism))


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns and loss-mask text parsed back from the output."""
    parsed = format_conversations(turns, template).withColumns(
        {
            "turns": template.parse(col("text")),
            "loss": array_join(
                extract_masked_texts(template, col("text"), col("loss_mask")), ""
            ),
        }
    )
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "n_escaped_turns",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of all of them.

    `lang_pred` is the closest language even if the margin (`score`) is too low; `rejected` flags
    those rows. Documents with a null id are not held out.
    """
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_repartitioned_documents(spark, data_dir)
    return identify_languages(docs, train_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("closest").alias("lang_pred"),
        col("margin").alias("score"),
        (col("language") == UNDETERMINED).alias("rejected"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash over four-word shingles differs in at most four bits."""
    return find_near_duplicates(read_repartitioned_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by applying `URL_RULES` to its URL, falling back to its aliases."""
    return filter_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35 words or more, and hash each document's remaining words."""
    return remove_repeated_passages(
        read_repartitioned_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(array_join(split_words(col("text")), " "), 256).alias("kept_sha256"),
        size("removed").cast("long").alias("n_passages"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that are short, repetitive or mostly boilerplate."""
    return evaluate_quality(read_repartitioned_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and keep the last of each group."""
    return find_exact_duplicates(read_corpus(spark, data_dir))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(
        read_corpus(spark, data_dir), temperature_weights(), annotate=True
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, along with its checksum."""
    return pack_documents(
        read_repartitioned_documents(spark, data_dir), tokenizer_dir, with_ids=False
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Tokenize and pack with production settings. `ids_crc32` is a checksum of a piece's token ids.

    `tokenizer_dir` must contain `TOKENIZER_FILE`. It defaults to the TOKENIZER_DIR environment
    variable.
    """

    def add_checksum(pieces: DataFrame) -> DataFrame:
        checksum = crc32("ids").alias("ids_crc32")
        with_checksum = pieces.select(
            "doc_id", "start", "length", checksum, "doc_tokens", "ids"
        )
        return with_checksum if with_ids else with_checksum.drop("ids")

    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_LENGTH, by_word=True
    )
    return pack_with_splitting(pieces, SEQUENCE_LENGTH, finish=add_checksum)
