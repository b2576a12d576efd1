"""Tests for language identification: Kneser-Ney smoothing, rejection and held-out accuracy."""

from collections import Counter
from math import log2

import numpy as np
import pytest

from starwright.llm.language import fit_language_model, identify_language
from starwright.llm.queries import document_languages
from tests.llm.support import (
    SYLLABLES,
    column_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import rows, table

LANGUAGES = {"aa": SYLLABLES, "bb": "schü ber ung ach ein tz ör".split()}
TRAINING_ROWS = [
    (lang, prose(n, 40, syllables))
    for lang, syllables in LANGUAGES.items()
    for n in range(150)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, "ignored"), ("aa", None), ("aa", ""), ("mute", "123")]
    docs_df = table(spark, "lang string, text string", TRAINING_ROWS + edge_case_rows)
    return fit_language_model(with_conflicting_columns(docs_df, "held_out"))


def four_grams(text: str) -> list[str]:
    return [f"   {text} "[i : i + 4] for i in range(len(text) + 1)]


def reference_cross_entropy(training_texts: list[str], text: str) -> float:
    counts_by_order = [
        Counter(gram for doc in training_texts for gram in four_grams(doc))
    ]
    for _ in range(3):
        counts_by_order.insert(0, Counter(gram[1:] for gram in counts_by_order[0]))
    bits = 0
    for gram in four_grams(text):
        prob = 2**-16
        for order, counts in enumerate(counts_by_order, start=1):
            count_of_counts = Counter(counts.values())
            discount = (count_of_counts[1] + 1) / (
                count_of_counts[1] + 1 + 2 * (count_of_counts[2] + 1)
            )
            successor_counts = [
                count
                for other, count in counts.items()
                if other[:-1] == gram[-order:-1]
            ]
            if successor_counts:
                discounted_count = max(counts[gram[-order:]] - discount, 0)
                prob = (
                    discounted_count + discount * len(successor_counts) * prob
                ) / sum(successor_counts)
        bits -= log2(prob)
    return bits / (len(text) + 1)


def test_cross_entropy_matches_interpolated_kneser_ney(spark, model):
    text = prose("unseen", 8) + " qz"
    prediction = identify_language(documents(spark, [(1, text.upper())]), model).first()
    expected = reference_cross_entropy(
        [doc for lang, doc in TRAINING_ROWS if lang == "aa"], text
    )
    assert (prediction.nearest_lang, prediction.cross_entropy) == (
        "aa",
        pytest.approx(expected),
    )


def test_classifies_full_text_and_rejects_unknown_languages(spark, model):
    long_bb_text = prose("long", 60_000, LANGUAGES["bb"])
    texts = [
        None,
        "",
        "12 !? 😀",
        prose("new"),
        f"{prose(1, 200)} {long_bb_text}",
        "чужой язык " * 20,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "score", "verdict"
    )
    predictions = rows(
        identify_language(docs_df, model).select(
            "doc_id", "lang_pred", "score", "verdict"
        )
    )
    assert [row[1] for row in predictions] == ["und", "und", "und", "aa", "bb", "und"]
    assert [round(row[2], 2) for row in predictions[:5]] == [0, 0, 0, 1, 1]
    assert {row[3] for row in predictions} == {"verdict"}


def test_pruned_models_respect_size_limit_sum_to_one_and_break_ties_by_name(spark):
    records = [(lang, prose(n)) for lang in ("second", "first") for n in range(20)]
    model = fit_language_model(
        table(spark, "lang string, text string", records), max_grams=500
    )
    assert (
        0
        < sum(len(lang_model.grams.hashes) for lang_model in model.models.values())
        <= 500
    )
    context = int.from_bytes(" ba".encode("utf-16-be")) << 16
    grams = np.arange(context, context + 2**16, dtype=np.uint64)
    assert model.models["first"].probabilities(grams).sum() == pytest.approx(1)
    prediction = identify_language(documents(spark, [(None, "bado")]), model).first()
    assert (prediction.nearest_lang, prediction.score) == ("first", 0.5)


def test_identifies_language_of_held_out_documents(spark, data_dir):
    true_langs = column_by_id(data_dir / "sf0.01", "documents", "lang")
    predictions = rows(document_languages(spark, str(data_dir / "sf0.01")))
    held_out = [row for row in predictions if row[1]]
    assert len(predictions) == len(true_langs)
    assert np.mean([row[2] == true_langs[row[0]] for row in held_out]) > 0.98
    assert np.mean([row[5] for row in held_out]) < 0.05
