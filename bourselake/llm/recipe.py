"""Production settings for the corpus jobs and the pipeline stages that apply them.

Each stage takes a Spark session, documents and the corpus table directory, and returns the documents for the next
stage. All columns pass through unchanged, except that sharding adds or replaces `slot` and `shard`.
Documents are kept or dropped whole, and empty input produces empty output.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake.llm.corpus import read_corpus_table
from bourselake.llm.decontamination import drop_contaminated
from bourselake.llm.line_quality import QualityModel, train_quality_model
from bourselake.llm.mixing import MAX_PATTERNS, MixResult, mix_sources
from bourselake.llm.sharding import write_shards
from bourselake.llm.simhash import drop_near_duplicates
from bourselake.llm.text import word_count
from bourselake.llm.url_filter import Rule
from bourselake.scratch import resolve_output_folder
from bourselake.sources.tables import spread

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
MIN_QUALITY = 0.7
MIN_COSINE = 0.98
MIN_REPEATED_LINES = 1
REPEATED_PASSAGE_WORDS = 35
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
# Weights are assigned round-robin to sources sorted by name, nulls last.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0
NUM_SHARDS = 40


def is_held_out() -> Column:
    """Return a predicate matching the quarter of document ids whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def build_quality_model(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> QualityModel:
    """Train the line quality model on the labels that are not held out."""
    return train_quality_model(
        docs, read_corpus_table(spark, source_dir, "labels").filter(~is_held_out())
    )


def build_source_mix(docs: DataFrame, size: Column, text_hash: Column) -> MixResult:
    """Build the production source mix from rows with a `doc_id` and a single `source`."""
    sources = (
        docs.select("source")
        .distinct()
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_PATTERNS)
    )
    weights = {
        source: weight for (source,), weight in zip(sources, cycle(SOURCE_WEIGHTS))
    }
    return mix_sources(
        docs,
        F.array("source"),
        size,
        weights,
        MIX_SHARE,
        MAX_REPEATS,
        ["doc_id", text_hash],
    )


def record_size_bytes() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus a header."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 16


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop documents that score below the quality threshold, including all null and blank texts."""
    return spread(docs).filter(
        build_quality_model(spark, docs, source_dir).score("text") >= MIN_QUALITY
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each group of exact or near duplicates."""
    return drop_near_duplicates(spread(docs), SHINGLE_WORDS, MAX_BIT_DISTANCE)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different parameters. Null texts are kept."""
    return drop_contaminated(
        spread(docs), read_corpus_table(spark, source_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sample each row zero, one or two times to match the source weights. Null counts as a source."""
    return build_source_mix(
        docs, word_count("text"), F.xxhash64("text")
    ).repeated_rows()


def shuffle_into_shards(
    spark: SparkSession, docs: DataFrame, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to `<output_dir>/shards` and return them with `slot` and `shard`."""
    return write_shards(
        docs,
        f"{resolve_output_folder(spark, output_dir)}/shards",
        NUM_SHARDS,
        record_size_bytes(),
    )
