"""Language identification with interpolated Kneser-Ney character models.

Spark counts the character 4-grams of all training texts and derives the continuation counts of the
lower orders. Each language's model is a pair of sorted hash arrays. A text is assigned the language
with the lowest cross-entropy per character, and is rejected if that exceeds a threshold calibrated
on held-out texts. Inference takes a single pass with no shuffle.

Texts are lowercased, and all non-letter characters are treated as spaces.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from math import inf
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    expr,
    lit,
    map_from_arrays,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from starwright.llm.tasks import (
    map_batches,
    map_texts,
    slice_by_bytes,
    to_python_strings,
)
from starwright.llm.text import (
    SPACE,
    Characters,
    encode_characters,
    mix64,
    spelling,
    count_values,
)
from starwright.operators.lookups import Lookup
from starwright.storage.scratch import scratch_scope, materialize_to_parquet

UNDETERMINED = "und"

# An n-gram is packed into 64 bits, 16 per character, with its last character in the lowest bits.
NGRAM_ORDER = 4
_ALPHABET_SIZE = 1 << 16

# One in this many texts is held out to calibrate the rejection threshold.
_CALIBRATION_SHARE = 10
# Above roughly this many characters, variance comes more from topic than from sampling noise.
_VARIANCE_PLATEAU_LENGTH = 1000

_PREDICTION_SCHEMA = (
    "lang string, score double, cross_entropy double, length long, rejected boolean"
)


class SortedHashes(NamedTuple):
    """A lookup table from packed n-grams to values, sorted by n-gram hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, values: pd.Series) -> "SortedHashes":
        """Build a lookup table from a series indexed by packed n-gram."""
        hashes = mix64(values.index.to_numpy(np.int64).view(np.uint64))
        sort_order = np.argsort(hashes)
        return cls(hashes[sort_order], values.to_numpy(np.float64)[sort_order])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up n-gram hashes by binary search, returning `default` for missing ones."""
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class CharacterModel(NamedTuple):
    """Discounted n-gram probabilities and per-context backoff weights for one language."""

    grams: SortedHashes
    contexts: SortedHashes

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each packed n-gram's last character given its context."""
        probs = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for order in range(1, NGRAM_ORDER + 1):
            suffixes = ngrams & np.uint64(_ALPHABET_SIZE**order - 1)
            backoff_weights = self.contexts.get(mix64(suffixes >> np.uint64(16)), 1.0)
            probs = self.grams.get(mix64(suffixes), 0.0) + backoff_weights * probs
        return probs


@dataclass(frozen=True)
class LanguageModel:
    """Per-language models, their mean cross-entropies (`usual`) and the rejection tolerance."""

    models: Mapping[str, CharacterModel]
    usual: Mapping[str, float]
    tolerance: float = inf

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of the best `lang`, `score`, `cross_entropy`, `length` and `rejected`."""
        return map_texts(text, self._verdicts, _PREDICTION_SCHEMA)

    def _verdicts(self, texts: list[str]) -> list[tuple]:
        undetermined = (UNDETERMINED, 0.0, None, 0, True)
        if not self.models:
            return [undetermined] * len(texts)
        chars, ngrams = _extract_ngrams(texts)
        indices, unique_ngrams = pd.factorize(ngrams)
        is_scored = _is_scored(unique_ngrams)
        lengths = chars.sums(is_scored.take(indices))
        losses = (
            -np.log2(model.probabilities(unique_ngrams))
            for model in self.models.values()
        )
        entropies = np.array(
            [chars.sums((loss * is_scored).take(indices)) for loss in losses]
        )
        entropies /= np.maximum(lengths, 1)

        min_entropy = entropies.min(axis=0)
        langs = np.array(list(self.models))[entropies.argmin(axis=0)]
        spread = _cross_entropy_spread(np.maximum(lengths, 1))
        scores = 1 / np.exp2((min_entropy - entropies) / spread).sum(axis=0)
        rejected = (
            min_entropy
            > [self.usual.get(lang, inf) for lang in langs] + self.tolerance * spread
        )
        columns = langs, scores, min_entropy, lengths.astype(int), rejected
        predictions = zip(*(column.tolist() for column in columns), strict=True)
        return [
            prediction if prediction[3] else undetermined for prediction in predictions
        ]


def fit_language_model(
    docs: DataFrame, max_grams: int = 2_000_000, rejection_rate: float = 0.005
) -> LanguageModel:
    """Train one model per `lang` on the rows with a non-null `lang` and `text`.

    All texts are counted, including duplicates. If the models would exceed `max_grams` entries, the
    rarest n-grams are pruned and their probability mass goes to the lower orders, which bounds the
    data sent to tasks. About `rejection_rate` of the texts in a known language will be rejected. A
    language with too few texts for a held-out set is never rejected.
    """
    held_out = pmod(xxhash64("text"), lit(_CALIBRATION_SHARE)) == 0
    docs = docs.select("lang", "text", held_out.alias("held_out")).dropna()
    with scratch_scope(docs.sparkSession):
        counts = map_batches(
            docs, _count_ngrams, "lang string, held_out boolean, gram long, count long"
        )
        counts = counts.groupBy("lang", "held_out", "gram").agg(
            F.sum("count").alias("count")
        )
        counts = materialize_to_parquet(counts)
        calibration_model = LanguageModel(
            _fit_kneser_ney_models(counts.where("NOT held_out"), max_grams), {}
        )
        calibration_model = _calibrate_model(
            calibration_model, docs.where("held_out"), rejection_rate
        )
        return replace(
            calibration_model, models=_fit_kneser_ney_models(counts, max_grams)
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add language predictions for each row's full text, overwriting columns of the same names.

    `nearest_lang` has the lowest `cross_entropy` in bits per character, with ties broken by name.
    `score`, from 0 to 1, is its confidence normalized over the known languages. `lang_pred` is the
    same language, or `und` if the text is `rejected`. A text that is null or has no letters gets
    `und` in both columns and a score of 0, as does every text if the model is empty.
    """
    predictions = docs.select(
        struct("*").alias("row"), model.verdict("text").alias("verdict")
    )
    prediction, row = col("verdict"), col("row")
    row = row.withField(
        "lang_pred", when(prediction.rejected, UNDETERMINED).otherwise(prediction.lang)
    )
    row = row.withField("nearest_lang", prediction.lang)
    for name in ("score", "cross_entropy", "rejected"):
        row = row.withField(name, prediction[name])
    return predictions.select(row.alias("row")).select("row.*")


def _extract_ngrams(texts: list[str]) -> tuple[Characters, np.ndarray]:
    """Return the encoded texts and the packed n-gram ending at each character."""
    chars = encode_characters(texts, spelling("letters"))
    symbols = chars.codes.astype(np.uint64)
    # Map code points wider than 16 bits onto the 2048 that Unicode reserves for surrogates.
    non_bmp_indices = np.flatnonzero(chars.codes >= _ALPHABET_SIZE)
    symbols[non_bmp_indices] = 0xD800 + symbols[non_bmp_indices] % 2048
    ngrams = symbols.copy()
    for lag in range(1, NGRAM_ORDER):
        ngrams |= np.roll(symbols, lag) << np.uint64(16 * lag)
    return chars, ngrams


def _is_scored(ngrams: np.ndarray) -> np.ndarray:
    """Return a mask excluding n-grams that end in two spaces, so consecutive spaces count once."""
    return ngrams.astype(np.uint32) != SPACE * _ALPHABET_SIZE + SPACE


def _cross_entropy_spread(length: np.ndarray | Column) -> np.ndarray | Column:
    """Estimate the cross-entropy's standard deviation at a text length, up to a constant factor."""
    return (1 / length + 1 / _VARIANCE_PLATEAU_LENGTH) ** 0.5


def _count_ngrams(batch: pa.RecordBatch) -> Iterator[tuple]:
    group_keys = zip(
        batch["lang"].to_pylist(), batch["held_out"].to_pylist(), strict=True
    )
    for lang, held_out in set(group_keys):
        in_group = pc.and_(
            pc.equal(batch["lang"], lang), pc.equal(batch["held_out"], held_out)
        )
        texts = batch["text"].filter(in_group)
        chunks = (
            _extract_ngrams(to_python_strings(texts[rows]))[1]
            for rows in slice_by_bytes(texts)
        )
        ngrams, counts = count_values(chunk[_is_scored(chunk)] for chunk in chunks)
        yield pa.repeat(lang, len(ngrams)), pa.repeat(
            held_out, len(ngrams)
        ), ngrams, counts


def _fit_kneser_ney_models(
    counts: DataFrame, max_grams: int
) -> dict[str, CharacterModel]:
    """Fit one Kneser-Ney model per language from the highest-order n-gram counts."""
    highest_order = counts.groupBy("lang", lit(NGRAM_ORDER).alias("order"), "gram")
    highest_order = highest_order.agg(F.sum("count").alias("count"))
    # Lower orders use continuation counts: the number of distinct characters preceding an n-gram.
    continuations = counts.selectExpr(
        "lang", "gram", f"explode(sequence(1, {NGRAM_ORDER - 1})) AS order"
    )
    continuations = continuations.selectExpr(
        "lang",
        "order",
        "gram & (shiftleft(1L, 16 * order) - 1) AS gram",
        f"shiftright(gram, 16 * order) & {_ALPHABET_SIZE - 1} AS preceding",
    )
    ngrams = highest_order.union(
        continuations.distinct().groupBy("lang", "order", "gram").count()
    )
    ngrams = materialize_to_parquet(
        ngrams.withColumn("context", shiftrightunsigned("gram", 16))
    )

    # Round counts above 2 down to the nearest 2^k + 1 to keep the histogram small.
    count_bucket = expr(
        "if(count < 3, count, shiftleft(1L, length(bin(count - 1)) - 1) + 1)"
    )
    histogram = (
        ngrams.groupBy("lang", "order", count_bucket.alias("level"))
        .count()
        .toArrow()
        .to_pandas()
    )
    size_by_cutoff = (
        histogram.groupby("level")["count"].sum().sort_index(ascending=False).cumsum()
    )
    valid_cutoffs = size_by_cutoff.index[size_by_cutoff <= max_grams]
    if valid_cutoffs.empty:
        return {}
    totals = ngrams.groupBy("lang", "context").agg(F.sum("count").alias("total"))
    frequent_ngrams = Lookup(totals, "lang", "context").join(
        ngrams.where(col("count") >= int(valid_cutoffs.min()))
    )
    return {
        lang: _build_interpolated_model(
            rows.set_index("gram").sort_index(), histogram[histogram.lang == lang]
        )
        for lang, rows in frequent_ngrams.toArrow().to_pandas().groupby("lang")
    }


def _build_interpolated_model(
    ngrams: pd.DataFrame, histogram: pd.DataFrame
) -> CharacterModel:
    """Build one language's model.

    Each order's discount is n1 / (n1 + 2 n2), with add-one smoothing to keep it away from 0 and 1.
    """
    count_of_counts = histogram.set_index(["order", "level"])["count"].to_dict()
    discounts = {}
    for order in range(1, NGRAM_ORDER + 1):
        n1 = count_of_counts.get((order, 1), 0) + 1
        n2 = count_of_counts.get((order, 2), 0) + 1
        discounts[order] = n1 / (n1 + 2 * n2)
    discounted_probs = (ngrams["count"] - ngrams["order"].map(discounts)) / ngrams[
        "total"
    ]
    backoff_weights = (1 - discounted_probs.groupby(ngrams["context"]).sum()).clip(
        lower=np.finfo(float).eps
    )
    return CharacterModel(
        SortedHashes.of(discounted_probs), SortedHashes.of(backoff_weights)
    )


def _calibrate_model(
    model: LanguageModel, held_out: DataFrame, rejection_rate: float
) -> LanguageModel:
    """Calibrate the mean cross-entropies and tolerance on correctly classified held-out texts."""
    predictions = held_out.select(
        col("lang").alias("truth"), model.verdict("text").alias("verdict")
    )
    correct = materialize_to_parquet(predictions.select("truth", "verdict.*")).where(
        "truth = lang AND length > 0"
    )
    mean_entropies = correct.groupBy("lang").agg(
        F.round(avg("cross_entropy"), 6).alias("usual")
    )
    mean_entropies = dict(mean_entropies.collect())
    if not mean_entropies:
        return model
    expected = map_from_arrays(
        lit(list(mean_entropies)), lit(list(mean_entropies.values()))
    )[col("lang")]
    deviation = (col("cross_entropy") - expected) / _cross_entropy_spread(col("length"))
    buckets, counts = np.array(
        sorted(correct.groupBy(ceil(deviation * 10)).count().collect())
    ).T
    cutoff_bucket = buckets[
        np.searchsorted(np.cumsum(counts), (1 - rejection_rate) * counts.sum())
    ]
    return replace(model, usual=mean_entropies, tolerance=float(cutoff_bucket) / 10)
