"""Reports that run each corpus operator on a full table with the production settings, one row per input row."""

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake.llm import recipe
from bourselake.llm.corpus import read_corpus_table
from bourselake.llm.decontamination import flag_contaminated
from bourselake.llm.line_runs import remove_repeated_lines
from bourselake.llm.simhash import find_near_duplicate_groups
from bourselake.llm.substrings import remove_repeated_passages
from bourselake.llm.text import word_count
from bourselake.llm.token_files import read_token_files, write_token_files
from bourselake.llm.url_filter import classify_urls
from bourselake.llm.vector_join import find_near_duplicate_vectors
from bourselake.scratch import materialize, resolve_output_folder
from bourselake.sources.tables import spread


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to templates learnt from the URLs that match a rule."""
    pages = read_corpus_table(spark, source_dir, "pages").select("page_id", "url")
    return classify_urls(pages, recipe.URL_RULES).drop("url")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document with the line quality model and flag whether its label was held out from training."""
    docs = read_corpus_table(spark, source_dir, "documents")
    score = recipe.build_quality_model(spark, docs, source_dir).score("text")
    scored_df = spread(docs).select(
        "doc_id", recipe.is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= recipe.MIN_QUALITY).cast("int")
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group embeddings by cosine similarity within each label, and flag the lowest id in each group as kept."""
    vectors = read_corpus_table(spark, source_dir, "embeddings")
    groups = find_near_duplicate_vectors(vectors, recipe.MIN_COSINE, within=["label"])
    return groups.withColumn("kept", F.equal_null("vec_id", "component_id"))


def line_deduplicated_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all documents with repeated runs of lines removed, keeping the first occurrence."""
    return remove_repeated_lines(
        _read_texts(spark, source_dir), recipe.MIN_REPEATED_LINES
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different parameters."""
    return flag_contaminated(
        _read_texts(spark, source_dir),
        read_corpus_table(spark, source_dir, "benchmark"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report word counts for each document: its size, its source's size and target, and the amount sampled."""
    docs = read_corpus_table(spark, source_dir, "documents")
    doc_sizes = docs.select(
        "doc_id",
        "source",
        F.xxhash64("text").alias("text_hash"),
        word_count("text").alias("size"),
    )
    mix = recipe.build_source_mix(
        materialize(doc_sizes), F.col("size"), F.col("text_hash")
    )
    plan = {
        "planned": pa.array(mix.targets, pa.string()),
        "source_size": pa.array(
            [mix.source_sizes[source] for source in mix.targets], pa.int64()
        ),
        "target": pa.array(mix.targets.values(), pa.float64()),
    }
    joined_df = mix.rows.join(
        F.broadcast(spark.createDataFrame(pa.table(plan))),
        F.equal_null("source", "planned"),
    )
    return joined_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(drawn_for) AS taken",
        "source",
    )


def simhash_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, source_dir), recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_file_index(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token ids, read them back, and return each document's offset, length and checksum.

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/token_ids"
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE
    )
    write_token_files(
        read_corpus_table(spark, source_dir, "documents"),
        path,
        tokenizer_path,
        recipe.EOS_TOKEN_ID,
    )
    checksum = F.arrow_udf(_compute_token_checksums, "bigint")("token_ids")
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def shard_index(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shuffle all documents into shards balanced by row count, and list the record written to each slot."""
    docs = read_corpus_table(spark, source_dir, "documents")
    return recipe.shuffle_into_shards(spark, docs, source_dir, output_dir).select(
        "doc_id",
        recipe.record_size_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def passage_deduplicated_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all documents with every occurrence of a repeated passage removed."""
    return remove_repeated_passages(
        _read_texts(spark, source_dir), recipe.REPEATED_PASSAGE_WORDS
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many words passage deduplication removes from each document, and a digest of the remaining text."""
    deduplicated_df = passage_deduplicated_texts(spark, source_dir)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def _read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    )


def _compute_token_checksums(token_ids: pa.Array) -> pa.Array:
    ids = token_ids.values.to_numpy().astype("<u4")
    return pa.array(
        [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(token_ids.offsets.to_pylist())
        ],
        pa.int64(),
    )


# Brute-force DuckDB reference implementations of two reports, used by the tests to verify the results.
EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
), reachable AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reachable.vec_id, links.other FROM reachable JOIN links ON links.vec_id = reachable.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reachable GROUP BY vec_id
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
