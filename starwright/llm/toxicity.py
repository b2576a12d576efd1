"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. A document is split
into windows, each window is compressed with both, and its gain is the number of bytes saved by the
toxic dictionary. A document's evidence score is based on the maximum subarray sum of the window
gains minus a threshold, so a toxic passage is not diluted by a long surrounding text.

Two measures reduce noise from spurious matches. Words and their stems are encoded as fixed-width
hash codes before compression, so only whole tokens match. Each dictionary also contains only the
codes that are discriminative for its class, not those common to both classes.

The dictionaries are trained on a bounded sample. The window threshold and the logistic mapping from
evidence to probability are calibrated on all labelled documents, using out-of-fold gains.
"""

import zlib
from collections.abc import Callable
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple, Self

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    struct,
    xxhash64,
)

from starwright.llm.hash_filter import HashFilter
from starwright.llm.labels import collect_labelled_sample, sigmoid, clean_labels
from starwright.llm.tasks import map_texts
from starwright.llm.text import encode_characters, spelling
from starwright.operators.lookups import Lookup
from starwright.storage.scratch import scratch_scope, materialize_to_parquet

WINDOW_CODES = 16
STEM_LETTERS = 5
FOLDS = 5

# Minimum ratio of toxic to non-toxic relative document frequency for a code to indicate toxicity.
_MIN_CONTRAST = 20
# Each text votes only for its most discriminative codes, so duplicates cannot add all of its codes.
_CODES_PER_TEXT = 3

# Zero padding before each window. It always compresses, so no window is stored uncompressed.
_LEAD_CODES = 4
_ZSTD_SETTINGS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 6,
    "window_log": 20,
    "hash_log": 16,
    "chain_log": 16,
    "search_log": 3,
}


class Dictionaries(NamedTuple):
    """Raw content of the non-toxic and toxic compression dictionaries."""

    ordinary: bytes
    toxic: bytes

    @classmethod
    def train(
        cls, ordinary: list[np.ndarray], toxic: list[np.ndarray], max_bytes: int
    ) -> Self:
        """Train one dictionary of up to `max_bytes` per class from each text's distinct codes.

        The non-toxic dictionary is capped at the size of the toxic one to avoid a size bias.
        """
        toxic_content = _build_dictionary_content(
            toxic, ordinary, max_bytes, _MIN_CONTRAST
        )
        return cls(
            _build_dictionary_content(
                ordinary, toxic, len(toxic_content), min_contrast=1
            ),
            toxic_content,
        )

    def gains(self, encoded_texts: list[np.ndarray]) -> list[np.ndarray]:
        """Return the bytes saved by the toxic dictionary per window of each text, floored at 0."""
        compress_ordinary, compress_toxic = map(_make_compressor, self)
        return [
            np.array(
                [
                    max(len(compress_ordinary(window)) - len(compress_toxic(window)), 0)
                    for window in _split_into_windows(codes)
                ],
                int,
            )
            for codes in encoded_texts
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted dictionaries, window gain threshold and logistic calibration coefficients."""

    dictionaries: Dictionaries
    threshold: float
    slope: float
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score lowest."""

        def compute_gains(texts: list[str]) -> list[np.ndarray]:
            return self.dictionaries.gains(_encode_texts(texts))

        evidence = _evidence_score(
            map_texts(text, compute_gains, "array<short>"), self.threshold
        )
        return 1 / (1 + exp(-(self.slope * evidence + self.intercept)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample_rows: int = 8000,
    sample_chars: int = 24_000_000,
    dictionary_bytes: int = 65_536,
) -> ToxicityModel:
    """Fit a model that predicts `label_col` (0 or 1) of `labels` from texts joined on `doc_id`.

    The dictionaries are trained on at most `sample_rows` texts and `sample_chars` characters in
    total. Null labels and ids are ignored, and conflicting labels for an id resolve to 1. If a
    class is missing, all texts get the same score, which is 0.5 if no text is labelled.
    """
    with scratch_scope(docs.sparkSession):
        labels = materialize_to_parquet(clean_labels(labels, label_col))
        texts, classes = collect_labelled_sample(
            docs, labels, sample_rows, sample_chars
        )
        code_sets = [np.unique(_encode_texts([text])[0]) for text in texts]
        folds = _assign_folds(texts)

        def train(mask: np.ndarray) -> Dictionaries:
            ordinary, toxic = (
                list(compress(code_sets, mask & (classes == label))) for label in (0, 1)
            )
            return Dictionaries.train(ordinary, toxic, dictionary_bytes)

        oof_gains = _compute_out_of_fold_gains(
            docs, labels, [train(folds != fold) for fold in range(FOLDS)]
        )
        threshold = _fit_window_threshold(oof_gains)
        return ToxicityModel(
            train(folds >= 0), threshold, *_fit_platt_scaling(oof_gains, threshold)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` for each row's text, replacing any existing column of that name."""
    return docs.withColumn("score", model.score("text"))


def _encode_texts(texts: list[str]) -> list[np.ndarray]:
    """Encode each text as one 8-byte hash per word, with a stem hash after each long word."""
    chars = encode_characters(texts, spelling("alphanumerics"))
    words = chars.words()
    long_word_idx = np.flatnonzero(words.ends - words.starts > STEM_LETTERS)
    stem_hashes = chars.span_hashes(
        words.starts[long_word_idx], words.starts[long_word_idx] + STEM_LETTERS
    )
    bounds = words.bounds + np.searchsorted(long_word_idx, words.bounds)
    return np.split(
        np.insert(words.hashes, long_word_idx + 1, stem_hashes), bounds[1:-1]
    )


def _split_into_windows(codes: np.ndarray) -> list[bytes]:
    num_windows = -(-len(codes) // WINDOW_CODES)
    windows = np.zeros((num_windows, _LEAD_CODES + WINDOW_CODES), "<u8")
    windows[:, _LEAD_CODES:].flat[: len(codes)] = codes
    return windows.view(f"V{8 * windows.shape[1]}").ravel().tolist()


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    settings = zstandard.ZstdCompressionParameters(**_ZSTD_SETTINGS)
    # Zstandard does not index the two ends of a dictionary, so both are padded.
    padded = b"\xff" * 8 + content + b"\xff" * 8
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=settings
    ).compress


def _build_dictionary_content(
    target_docs: list[np.ndarray],
    other_docs: list[np.ndarray],
    max_bytes: int,
    min_contrast: int,
) -> bytes:
    """Select up to `max_bytes` of codes that distinguish `target_docs`, highest contrast last."""
    if not target_docs or not other_docs:
        return b""
    codes, target_counts = np.unique(np.concatenate(target_docs), return_counts=True)
    other_codes = np.sort(np.concatenate(other_docs))
    other_counts = np.searchsorted(other_codes, codes, "right") - np.searchsorted(
        other_codes, codes
    )
    contrast = (target_counts / len(target_docs)) / (
        (other_counts + 0.5) / len(other_docs)
    )
    votes = np.zeros(len(codes), int)
    for doc_codes in target_docs:
        indices = np.searchsorted(codes, doc_codes)
        indices = indices[contrast[indices] >= min_contrast]
        votes[
            indices[np.argsort(contrast[indices], kind="stable")[-_CODES_PER_TEXT:]]
        ] += 1
    candidates = np.flatnonzero(votes > 1)
    top_indices = candidates[
        np.argsort(-contrast[candidates], kind="stable")[: max_bytes // 8]
    ]
    return codes[top_indices[::-1]].astype("<u8").tobytes()


def _assign_folds(texts: list[str]) -> np.ndarray:
    return np.array([zlib.crc32(text.encode()) % FOLDS for text in texts], int)


def _compute_out_of_fold_gains(
    docs: DataFrame, labels: DataFrame, fold_dictionaries: list[Dictionaries]
) -> DataFrame:
    """Return the `label` and out-of-fold window `gains` of every labelled text."""

    def compute_gains(texts: list[str]) -> list[np.ndarray]:
        encoded_texts = _encode_texts(texts)
        folds = _assign_folds(texts)
        gains = {}
        for fold, dictionaries in enumerate(fold_dictionaries):
            indices = np.flatnonzero(folds == fold)
            gains.update(
                zip(
                    indices,
                    dictionaries.gains([encoded_texts[i] for i in indices]),
                    strict=True,
                )
            )
        return [gains[i] for i in range(len(texts))]

    hashed_id = xxhash64(col("doc_id").cast("long"))
    labelled_id_filter = HashFilter(labels.select(hashed_id.alias("hash")))
    candidates = labelled_id_filter.screen(docs.select("doc_id", "text"), hashed_id)
    gains = candidates.select(
        "doc_id", map_texts("text", compute_gains, "array<short>").alias("gains")
    )
    return materialize_to_parquet(
        Lookup(labels, "doc_id", live=True).join(materialize_to_parquet(gains))
    )


def _fit_window_threshold(oof_gains: DataFrame) -> float:
    """Return the logarithmic mean of the classes' gains per window, as in a two-rate CUSUM test."""
    windows = oof_gains.select("label", explode("gains").alias("gain"))
    rates = dict(
        windows.groupBy("label").agg((F.sum("gain") + 1) / count("*")).collect()
    )
    ordinary_rate = rates.get(0, 1.0)
    toxic_rate = rates.get(1, 1.0)
    return (
        float((toxic_rate - ordinary_rate) / np.log(toxic_rate / ordinary_rate))
        if toxic_rate > ordinary_rate
        else ordinary_rate
    )


def _evidence_score(gains: Column, threshold: float) -> Column:
    """Return log1p of the maximum subarray sum of `gain - threshold` (Kadane's algorithm)."""

    def accumulate(acc: Column, gain: Column) -> Column:
        running_sum = greatest(acc.run + gain - threshold, lit(0.0))
        return struct(
            running_sum.alias("run"), greatest(acc.best, running_sum).alias("best")
        )

    initial_state = struct(lit(0.0).alias("run"), lit(0.0).alias("best"))
    return aggregate(gains, initial_state, accumulate, lambda acc: log1p(acc.best))


def _fit_platt_scaling(oof_gains: DataFrame, threshold: float) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept on a histogram of the evidence scores."""
    evidence_bin = F.round(_evidence_score(col("gains"), threshold), 2)
    bins = sorted(oof_gains.groupBy("label", evidence_bin).count().collect())
    labels, evidence, counts = np.array(bins, float).reshape(-1, 3).T
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    features = np.column_stack([evidence, np.ones(len(bins))])
    # Use a fixed upper bound on the Hessian so that updates never overshoot, unlike Newton steps.
    inv_hessian_bound = np.linalg.pinv(features.T @ (features * counts[:, None]) / 4)
    coefs, delta = np.zeros(2), np.ones(2)
    while np.abs(delta).max() > 1e-6:
        delta = (
            inv_hessian_bound
            @ features.T
            @ (counts * (targets - sigmoid(features @ coefs)))
        )
        coefs += delta
    return max(float(coefs[0]), 0.0), float(coefs[1])
