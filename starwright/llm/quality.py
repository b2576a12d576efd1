"""A quality classifier based on supervised subword embeddings.

The method follows Joulin et al., "Bag of tricks for efficient text classification" (2017). Words,
word bigrams and character n-grams are hashed to rows of an embedding table. A document's embeddings
are averaged and passed to a softmax layer to get class probabilities. Both are trained jointly by
stochastic gradient descent on a bounded sample. Scoring takes one pass, with no shuffle.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from starwright.llm.labels import collect_labelled_sample, sigmoid, clean_labels
from starwright.llm.tasks import map_texts
from starwright.llm.text import Characters, encode_characters, spelling

NGRAM_LENGTHS = (2, 3, 4)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket, and the softmax layer's weights and bias per class."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null is scored as empty text."""
        # The mean is linear, so tasks need only each embedding's contribution to the log odds.
        bucket_logits = self.embeddings @ (self.weights[1] - self.weights[0])
        prior = float(self.bias[1] - self.bias[0])

        def score_batch(texts: list[str]) -> np.ndarray:
            return sigmoid(
                _extract_features(texts, len(bucket_logits)).means(bucket_logits)
                + prior
            )

        return map_texts(text, score_batch, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_rows: int = 4000,
    sample_chars: int = 16_000_000,
    bucket_bits: int = 18,
    dimensions: int = 8,
    steps: int = 12_000,
    learning_rate: float = 2.0,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier on the `label` column (0 or 1) of `labels`, joined to `docs` on `doc_id`.

    The training sample is capped at `sample_rows` texts and `sample_chars` total characters. SGD
    runs for `steps` single-example updates while the learning rate decays linearly to zero. Null
    labels and ids are ignored, and conflicting labels for an id resolve to 1. If there is no
    labelled text, every score is 0.5.
    """
    texts, targets = collect_labelled_sample(
        docs, clean_labels(labels, label), sample_rows, sample_chars
    )
    bags = [_extract_features([text], 1 << bucket_bits).bag() for text in texts]
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << bucket_bits, dimensions), np.float32)
    weights = rng.normal(size=(2, dimensions)).astype(np.float32)
    bias = np.log(np.bincount(targets, minlength=2) + 1, dtype=np.float32)

    epochs = [rng.permutation(len(bags)) for _ in range(0, steps, len(bags) or steps)]
    for step, example_idx in enumerate(np.concatenate(epochs)[:steps]):
        buckets, frequencies = bags[example_idx]
        bucket_embeddings = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ bucket_embeddings
        logits = weights @ doc_embedding + bias
        gradient = np.exp(logits - np.logaddexp(*logits))
        gradient[targets[example_idx]] -= 1
        gradient *= learning_rate * (1 - step / steps)
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies, gradient @ weights
        )
        weights -= np.outer(gradient, doc_embedding)
    return QualityModel(embeddings, weights, bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` column, replacing any existing column of that name."""
    return docs.withColumn("score", model.score("text"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.3
) -> DataFrame:
    """Keep rows whose text scores at least `min_score`, leaving their columns unchanged."""
    return docs.filter(model.score("text") >= min_score)


class _Features(NamedTuple):
    """Hash buckets of the n-grams ending at each character and each word in a batch of texts."""

    letters: Characters
    character_grams: list[np.ndarray]
    word_grams: list[np.ndarray]
    word_counts: np.ndarray

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket `values` over each text's n-grams."""
        char_totals = sum(values.take(buckets) for buckets in self.character_grams)
        word_totals = sum(values.take(buckets) for buckets in self.word_grams)
        sums = self.letters.sums(char_totals)
        sums += np.bincount(
            np.repeat(np.arange(len(sums)), self.word_counts), word_totals, len(sums)
        )
        char_ngram_counts = len(self.character_grams) * (
            self.letters.ends - self.letters.starts + 1
        )
        return sums / (char_ngram_counts + len(self.word_grams) * self.word_counts)

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets of a single text and their relative frequencies."""
        span = slice(self.letters.starts[0], self.letters.ends[0] + 1)
        features = np.concatenate(
            [*self.word_grams, *(ngrams[span] for ngrams in self.character_grams)]
        )
        buckets, counts = np.unique(features, return_counts=True)
        return buckets, (counts / len(features)).astype(np.float32)


def _extract_features(texts: list[str], num_buckets: int) -> _Features:
    chars = encode_characters(texts, spelling("visible", lower=False))
    shift = np.uint32(33 - num_buckets.bit_length())
    hashes = np.ones(len(chars.codes), np.uint32)
    char_ngrams = []
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes[1:] = (hashes[:-1] + chars.codes[1:]) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            char_ngrams.append(hashes >> shift)

    # A bigram's hash is the difference of its word hashes. All doubled words then share one
    # embedding, so repetition is detected even for words that were never repeated in training.
    words = chars.words()
    previous_hashes = np.insert(words.hashes, 0, 0)
    previous_hashes[words.bounds] = 0
    bigrams = words.hashes - previous_hashes[:-1]
    word_ngrams = [
        ngrams.astype(np.uint32) >> shift for ngrams in (words.hashes, bigrams)
    ]
    return _Features(chars, char_ngrams, word_ngrams, np.diff(words.bounds))
