"""Arrow and NumPy helpers for Python UDFs that process whole texts on executors."""

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Word cache limits: maximum number of entries and maximum word length in bytes.
_MEMO_WORDS, _MEMO_WORD_BYTES = 690_000, 40


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = 2 << 20
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls `func` on chunks of a text column and any additional columns.

    Null texts are passed as empty strings. Texts are never split: each call receives about `chunk_bytes` plus
    at most one more text, which bounds memory use regardless of Spark's batch size.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        texts = columns[0].fill_null("")
        results = [
            func(texts[chunk], *(col[chunk] for col in columns[1:]))
            for chunk in chunk_slices(texts, chunk_bytes)
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_chunks, return_type)


def chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    """Return consecutive slices of `texts` of about `chunk_bytes` each."""
    byte_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy() + 16)[:-1]
    split_points = np.flatnonzero(np.diff(byte_offsets // chunk_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry lookup table that is true for the bytes in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def coverage_mask(
    size: int, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return a mask of length `size` that is true where the covering spans have a positive total weight."""
    deltas = np.bincount(starts, weights, size + 1) - np.bincount(
        ends, weights, size + 1
    )
    return np.cumsum(deltas)[:size] > 0


def to_list_array(
    parent_indices: np.ndarray, num_lists: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Group `values` into `num_lists` lists. The values must be sorted by `parent_indices`."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Compute a well-mixed 64-bit hash of each sliding window of `width` codes."""
    codes, num_windows = codes.astype(np.uint64, copy=False), max(
        len(codes) - width + 1, 0
    )
    hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        hashes += codes[offset : offset + num_windows]
        hashes *= _ODD_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    hashes *= _ODD_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(29))


def expand_words(
    words: pa.Array,
    encode: Callable[[list[str]], Iterable[Iterable[int]]],
    dtype: type,
    cache: dict,
) -> pa.LargeListArray:
    """Map each word to a list of integers, calling `encode` once with all distinct uncached words.

    `cache` stores results for later calls. If it comes from a broadcast, it lives as long as the Python worker.
    """
    dict_array = words.cast(pa.large_binary()).dictionary_encode()
    np_dtype = np.dtype(dtype)
    unique_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
    encoded = list(map(cache.get, unique_words))
    miss_indices = [i for i, entry in enumerate(encoded) if entry is None]
    misses = unique_words[miss_indices]
    for i, word, codes in zip(
        miss_indices, misses, encode([word.decode(errors="replace") for word in misses])
    ):
        encoded[i] = array(np_dtype.char, codes).tobytes()
        if len(cache) < _MEMO_WORDS and len(word) <= _MEMO_WORD_BYTES:
            cache[word] = encoded[i]
    offsets = (
        counts_to_offsets(np.fromiter(map(len, encoded), np.int64)) // np_dtype.itemsize
    )
    return pa.LargeListArray.from_arrays(
        offsets, np.frombuffer(b"".join(encoded), dtype)
    ).take(dict_array.indices)


class WordBatch:
    """The words of a batch of texts, flattened and indexed consecutively across texts."""

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.values: pa.Array = word_lists.flatten()
        self.counts: np.ndarray = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self.bounds: np.ndarray = counts_to_offsets(self.counts)

    @cached_property
    def _spaced(self) -> tuple[bytes, np.ndarray]:
        all_words = pa.ListArray.from_arrays(
            [0, len(self.values)], self.values.cast(pa.binary())
        )
        return pc.binary_join(all_words, b" ")[0].as_py(), counts_to_offsets(
            pc.binary_length(self.values).to_numpy() + 1
        )

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> Iterator[bytes]:
        """Yield a space-joined UTF-8 phrase for each pair of start word index and length in words."""
        joined, offsets = self._spaced
        return (
            joined[start:end]
            for start, end in zip(
                offsets[starts].data, (offsets[starts + lengths] - 1).data
            )
        )


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text as a bigint."""
    return make_text_udf(lambda texts: pa.array(WordBatch(texts).counts), "bigint")(
        text
    )
