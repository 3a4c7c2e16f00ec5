"""Score document quality with a conditional random field (CRF) that labels every line good or bad.

Each line is represented by its own surface features and those of the previous and next lines. A document's score
is the length-weighted mean of its lines' marginal probabilities of being good.

Labels are only available per document. In training, each line inherits its document's label, and segments from
different documents are concatenated so that the CRF also learns transitions between good and bad text.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourselake.llm.crf import LinearChainCRF, fit_crf
from bourselake.llm.text import (
    WordBatch,
    to_list_array,
    counts_to_offsets,
    build_byte_mask,
    expand_group_indices,
    run_start_mask,
    make_text_udf,
    utf8_bytes,
)

# Byte classes whose per-line ratios are used as features. Lower-case letters fall in the implicit remaining class.
_BYTE_CLASSES = [
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
]
_NUM_LINE_FEATURES = 2 * len(_BYTE_CLASSES) + 8
_LINES_PER_SEGMENT = 32
_SEGMENTS_PER_SEQUENCE = 3
# Prior log-odds that a line is good.
_PRIOR_LOG_ODDS = 2.0


@dataclass(frozen=True)
class QualityModel:
    """A trained CRF quality model. Scores depend only on the text."""

    chain: LinearChainCRF

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 to 1. A null, empty or blank text scores 0."""
        return make_text_udf(self._scores, "double")(text)

    def line_scores(self, text: Column | str) -> Column:
        """Return the probability that each non-blank line is good."""
        return make_text_udf(self._line_scores, "array<double>")(text)

    def _labelled_lines(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        text_idx, lines = _extract_lines(texts)
        line_counts = np.bincount(text_idx, minlength=len(texts))
        return (
            text_idx,
            lines,
            self.chain.marginals(
                _add_context_features(_extract_features(text_idx, lines), line_counts),
                line_counts,
            ),
        )

    def _line_scores(self, texts: pa.Array) -> pa.Array:
        text_idx, _, good_probs = self._labelled_lines(texts)
        return to_list_array(text_idx, len(texts), good_probs)

    def _scores(self, texts: pa.Array) -> pa.Array:
        text_idx, lines, good_probs = self._labelled_lines(texts)
        lengths = pc.utf8_length(lines).to_numpy()
        weighted_sum, total_length = (
            np.bincount(text_idx, weights, len(texts))
            for weights in (good_probs * lengths, lengths)
        )
        return pa.array(weighted_sum / np.maximum(total_length, 1))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5_000,
    penalty: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Fit the CRF to document `labels` (doc_id, quality), where 1 is good and 0 is bad.

    A seeded sample of at most `max_examples` labelled ids is split into segments of up to 32 lines, and at most
    `max_examples` segments are used for training. Labels that are null, neither 0 nor 1, conflicting or without a
    matching document are ignored. With no training data, the model scores every non-blank text as good.
    """
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    valid_labels = mean_labels.filter("label IN (0, 1)").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(
        max_examples
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    segments_udf = make_text_udf(_split_into_segments, "array<array<float>>")
    segments = examples.select(
        "doc_id", "label", F.posexplode(segments_udf("text")).alias("piece", "features")
    )
    sample = (
        segments.orderBy(F.xxhash64(F.lit(seed), "doc_id", "piece"), "features")
        .limit(max_examples)
        .toArrow()
    )

    features = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, _NUM_LINE_FEATURES)
    )
    segment_lengths = (
        pc.list_value_length(sample["features"]).to_numpy() // _NUM_LINE_FEATURES
    )
    line_labels = np.repeat(sample["label"].to_numpy().astype(int), segment_lengths)
    sequence_lengths = np.bincount(
        np.arange(len(sample)) // _SEGMENTS_PER_SEQUENCE, segment_lengths
    ).astype(int)
    inputs = _add_context_features(features, sequence_lengths)
    prior = LinearChainCRF(
        np.append(_PRIOR_LOG_ODDS, np.zeros(inputs.shape[1] - 1)), np.zeros((2, 2))
    )
    return QualityModel(fit_crf(inputs, sequence_lengths, line_labels, prior, penalty))


def _extract_lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return (parent text indices, trimmed lines) for all non-blank lines."""
    split_texts = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(split_texts.flatten())
    is_non_blank = pc.not_equal(lines, "")
    return pc.list_parent_indices(split_texts).filter(
        is_non_blank
    ).to_numpy(), lines.filter(is_non_blank)


def _split_into_segments(texts: pa.Array) -> pa.Array:
    text_idx, lines = _extract_lines(texts)
    _, positions = expand_group_indices(np.bincount(text_idx))
    starts = np.flatnonzero(positions % _LINES_PER_SEGMENT == 0)
    offsets = (np.append(starts, len(lines)) * _NUM_LINE_FEATURES).astype(np.int32)
    segments = pa.ListArray.from_arrays(
        offsets, _extract_features(text_idx, lines).ravel()
    )
    return to_list_array(text_idx[starts], len(texts), segments)


def _extract_features(text_idx: np.ndarray, lines: pa.Array) -> np.ndarray:
    """Return one feature vector per line, scaled to roughly unit variance."""
    data, offsets = utf8_bytes(lines)
    byte_lengths = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    class_by_byte = sum(
        class_id * build_byte_mask(members)
        for class_id, members in enumerate(_BYTE_CLASSES, 1)
    )
    bins = np.repeat(
        np.arange(len(lines)) * n_classes, byte_lengths
    ) + class_by_byte.take(data)
    class_ratios = (
        np.bincount(bins, minlength=len(lines) * n_classes).reshape(-1, n_classes)[
            :, 1:
        ]
        / byte_lengths[:, None]
    )

    words = WordBatch(lines)
    line_idx, _ = expand_group_indices(words.counts)
    word_keys = line_idx << 32 | words.values.dictionary_encode().indices.to_numpy()

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(mask)[words.bounds]) / words.counts

    line_keys = text_idx << 32 | lines.dictionary_encode().indices.to_numpy()
    _, inverse, occurrences = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    columns = [
        4 * class_ratios,
        4 * np.sqrt(class_ratios),
        np.log(byte_lengths / 100),
        2 * np.log(byte_lengths / words.counts / 6),
        4 * word_ratio(pc.binary_length(words.values).to_numpy() <= 3),
        4 * word_ratio(~run_start_mask(word_keys)),
        4 * word_ratio(~run_start_mask(np.sort(word_keys))),
        build_byte_mask(b".!?\"')")[data[offsets[1:] - 1]],
        build_byte_mask(string.ascii_lowercase.encode())[data[offsets[:-1]]],
        occurrences[inverse] > 1,
    ]
    return np.column_stack(columns).astype(np.float32)


def _add_context_features(
    features: np.ndarray, sequence_lengths: np.ndarray
) -> np.ndarray:
    """Stack a bias term, the current, previous and next lines' features, and sequence start and end flags."""
    sequence_idx, positions = expand_group_indices(sequence_lengths)
    is_first = positions == 0
    is_last = positions == sequence_lengths[sequence_idx] - 1
    prev_features = np.roll(features, 1, axis=0) * ~is_first[:, None]
    next_features = np.roll(features, -1, axis=0) * ~is_last[:, None]
    return np.column_stack(
        [
            np.ones(len(features)),
            features,
            prev_features,
            next_features,
            is_first,
            is_last,
        ]
    )
