"""Token ids stored as ORC, for training jobs to read in parallel or by document.

`<path>/tokens` holds ORC files sorted by `doc_id`, both within and across files. ORC stores the ids with
integer run-length encoding in independently readable stripes. Row indexes and a Bloom filter on `doc_id` let
readers skip files, stripes and row groups that do not contain a document. `<path>/parts` records each file's
start offset in the global token stream; it is written last.
"""

import json
import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bourselake.llm.prefix_sums import with_prefix_sum
from bourselake.llm.text import build_byte_mask, chunk_slices, expand_words, utf8_bytes

_TOKENS_SCHEMA = (
    "doc_id bigint, part int, offset bigint, n_tokens bigint, token_ids array<int>"
)
_PARTITIONS_SCHEMA = "part int, part_start bigint"
_CHUNK_BYTES = 2 << 20
_PRETOKENS_PER_CALL = 512
# Newline and ASCII punctuation, excluding the apostrophe and characters used in special tokens.
_SPLIT_CHARS = '\n!"#$%&()*+,-.:;=?@\\^`{}~'


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    stripe_bytes: int = 32 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each text with a `tokenizers` JSON file, append `end_id`, and write the ids under a new `path`.

    No special tokens are added, but any that appear literally in a text are handled by the tokenizer as usual.
    A null or empty text yields only the end id. Null ids sort first, rows with the same id are ordered by text
    hash, and duplicate rows are preserved. The tokenizer file is only needed on the driver.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pretokenize = _supports_pretokenization(json.loads(tokenizer.to_str()))
    tokenizer_and_cache = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_partition(
            batches, *tokenizer_and_cache.value, pretokenize, end_id
        )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    sorted_texts = texts.orderBy("doc_id", F.xxhash64("text")).withColumn(
        "part", F.spark_partition_id()
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    sorted_texts.mapInArrow(encode, _TOKENS_SCHEMA).write.options(**orc_options).orc(
        f"{path}/tokens"
    )

    partition_sizes = (
        _read_tokens(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    partition_offsets = with_prefix_sum(
        partition_sizes, "size", "part", F.shiftright("part", 10)
    )
    partition_offsets.selectExpr("part", "before AS part_start").write.orc(
        f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `doc_id`, `start` (the document's global token offset), `n_tokens` and `token_ids`.

    Filters on `doc_id` are pushed down to the ORC reader.
    """
    partition_offsets = spark.read.schema(_PARTITIONS_SCHEMA).orc(f"{path}/parts")
    # Small enough to broadcast: one row per task that wrote a file.
    joined = _read_tokens(spark, path).join(F.broadcast(partition_offsets), "part")
    return joined.selectExpr(
        "doc_id", "part_start + offset AS start", "n_tokens", "token_ids"
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")


def _encode_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    cache: dict,
    pretokenize: bool,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    def encode_pretokens(pretokens: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(pretokens), _PRETOKENS_PER_CALL):
            encodings = tokenizer.encode_batch_fast(
                pretokens[start : start + _PRETOKENS_PER_CALL], add_special_tokens=False
            )
            yield from (encoding.ids for encoding in encodings)

    # Disable tokenizer parallelism by default, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokens_written = 0
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["text"], _CHUNK_BYTES)
    ):
        pretokens, offsets = (
            _pretokenize(chunk["text"])
            if pretokenize
            else (chunk["text"], np.arange(len(chunk) + 1))
        )
        encoded = expand_words(pretokens, encode_pretokens, np.int32, cache)
        offsets = encoded.offsets.to_numpy()[offsets]
        flat_ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id)
        offsets += np.arange(len(offsets))
        columns = {
            "doc_id": chunk["doc_id"],
            "part": chunk["part"],
            "offset": tokens_written + offsets[:-1],
        }
        token_ids = pa.ListArray.from_arrays(offsets.astype(np.int32), flat_ids)
        yield pa.record_batch(
            {**columns, "n_tokens": np.diff(offsets), "token_ids": token_ids}
        )
        tokens_written += len(flat_ids)


def _supports_pretokenization(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, which never merges across `_pretokenize` boundaries."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space", True)
            or config.get("normalizer")
            or model.get("dropout")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            set(token["content"]) & {" ", *_SPLIT_CHARS} for token in added_tokens
        )
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and punctuation, returning the pre-tokens and the offsets that delimit each text.

    The byte-level pre-tokenizer always splits before a space that follows non-whitespace, and before
    punctuation or a newline that follows a letter.
    """
    data, text_offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    delimiters = np.flatnonzero(build_byte_mask(_SPLIT_CHARS.encode()).take(data))
    is_boundary[
        delimiters[build_byte_mask(string.ascii_letters.encode())[data[delimiters - 1]]]
    ] = True
    spaces = np.flatnonzero(data == ord(" "))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, whitespace is one byte up to 0x20, two bytes starting with 0xC2, or three starting with 0xE1-0xE3.
    is_boundary[
        spaces[(prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))]
    ] = True
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    pretokens = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return pretokens, np.searchsorted(offsets, text_offsets)
