"""Tests for the quality and toxicity classifiers, using synthetic junk text and insults."""

from zlib import crc32

import numpy as np
import pytest

from starwright.llm.labels import collect_labelled_sample, clean_labels
from starwright.llm.quality import drop_low_quality, fit_quality_model, score_quality
from starwright.llm.queries import quality_scores, toxicity_scores
from starwright.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_id,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import rows, table

LABELS_SCHEMA = "doc_id long, mark int"
EDGE_CASE_LABELS = [(None, 1), (0, None), (9999, 1)]
INSULTS = ["grumpus", "snorfwit", "plonkhead"]


def make_toxic_text(seed: int) -> str:
    return " ".join(f"{prose((seed, insult), 15)} {insult}" for insult in INSULTS)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [*((n, prose(n, 10)) for n in range(200)), (3, "again"), (None, "x")]
    )
    label_rows = [*((n, n % 2) for n in range(200)), *EDGE_CASE_LABELS]
    labels_df = clean_labels(table(spark, LABELS_SCHEMA, label_rows), "mark")
    texts, classes = collect_labelled_sample(
        docs_df, labels_df, max_rows=50, max_chars=10**6
    )
    assert len(texts) == len(classes) == 50
    capped_texts, _ = collect_labelled_sample(
        docs_df.repartition(3), labels_df, max_rows=50, max_chars=1000
    )
    assert (
        capped_texts == texts[: len(capped_texts)]
        and 900 < sum(map(len, capped_texts)) <= 1000
    )


def test_sample_pairs_texts_with_labels_and_skips_oversized_texts(spark):
    texts = {n: prose(n, 5) for n in range(12)} | {12: prose(12, 5000), 13: None}
    labels_df = clean_labels(
        table(spark, LABELS_SCHEMA, [(n, n % 2) for n in texts]), "mark"
    )
    sample = collect_labelled_sample(
        documents(spark, texts.items()), labels_df, max_rows=50, max_chars=10**4
    )
    expected = [(text or "", n % 2) for n, text in texts.items() if n != 12]
    assert sorted(zip(*sample, strict=True)) == sorted(expected)


def test_conflicting_labels_resolve_to_positive(spark):
    labels_df = table(
        spark, LABELS_SCHEMA, [(1, 0), (1, 1), (2, 0), (2, None), (3, 7), (None, 1)]
    )
    assert rows(clean_labels(labels_df, "mark")) == [(1, 1), (2, 0)]


def test_drops_low_quality_documents_based_on_full_text(spark):
    def make_text(seed: int) -> str:
        add_noise = "{}$$$".format
        repeat_word = "{0} {0} {0}".format
        return " ".join(
            map([add_noise, repeat_word, str, str][seed % 4], words(seed, 40))
        )

    docs_df = with_conflicting_columns(
        documents(spark, ((n, make_text(n)) for n in range(120))), "label"
    )
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [*((n, n % 4 // 2) for n in range(120)), *EDGE_CASE_LABELS],
    )
    model = fit_quality_model(docs_df, labels_df, "mark", steps=3000)
    junk_with_clean_prefix = f"{prose(1, 2000)} {make_text(0) * 1000}"
    unseen = [
        *((n, make_text(n)) for n in range(200, 208)),
        (300, junk_with_clean_prefix),
    ]
    filtered_df = drop_low_quality(
        with_conflicting_columns(documents(spark, unseen), "score"), model
    )
    assert rows(filtered_df.select("doc_id", "score")) == [
        (n, "score") for n in (202, 203, 206, 207)
    ]

    duplicated_df = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), *reversed(list(enumerate(EDGE_CASE_TEXTS)))],
    )
    scores = rows(score_quality(duplicated_df, model).select("doc_id", "score"))
    assert scores[::2] == scores[1::2] and all(0 <= score <= 1 for _, score in scores)


def test_detects_toxic_passage_in_long_text(spark):
    records = [(n, prose(n) if n % 4 else make_toxic_text(n)) for n in range(200)]
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [*((n, int(n % 4 == 0)) for n in range(201)), *EDGE_CASE_LABELS],
    )
    docs_df = with_conflicting_columns(
        documents(spark, [*records, records[0], (200, None)]), "label", "gains"
    )
    model = fit_toxicity_model(docs_df, labels_df, "mark")
    assert all(model.dictionaries)
    long_text = prose("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        make_toxic_text(-1).upper(),
        f"{long_text} {make_toxic_text(-2)}",
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, enumerate(texts)), "score"), model
    )
    scores = [score for _, score in rows(scored_df.select("doc_id", "score"))]
    assert 0 <= min(scores) and max(scores[:-2]) < 0.1 and min(scores[-2:]) > 0.7


@pytest.mark.parametrize(
    "job, label, folds, fold, least_recall",
    [(quality_scores, "quality", 5, 0, 0.95), (toxicity_scores, "toxic", 3, 1, 0.8)],
)
def test_held_out_accuracy_and_recall(
    spark, data_dir, job, label, folds, fold, least_recall
):
    true_labels = column_by_id(data_dir / "sf0.1", "labels", label)
    predictions = rows(job(spark, str(data_dir / "sf0.1")))
    assert all(
        row[1] == (crc32(str(row[0]).encode()) % folds == fold) for row in predictions
    )
    outcomes = np.array(
        [
            (true_labels[row[0]], row[3])
            for row in predictions
            if row[1] and row[0] in true_labels
        ]
    )
    is_correct = outcomes[:, 0] == outcomes[:, 1]
    assert is_correct.mean() > 0.97
    assert all(
        is_correct[outcomes[:, 0] == class_label].mean() > least_recall
        for class_label in (0, 1)
    )
