"""Tests for benchmark contamination detection, using synthetic items and edits."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from starwright.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    align,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import rows, table

BENCHMARK_ITEM = words("item", 40)


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item, start=1):
        for j, b in enumerate(passage, start=1):
            diagonal = scores[i - 1, j - 1] + (MATCH if a == b else MISMATCH)
            scores[i, j] = max(
                0, diagonal, scores[i - 1, j] + GAP, scores[i, j - 1] + GAP
            )
    return scores.max()


@given(
    st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 4), max_size=25)
)
def test_alignment_matches_smith_waterman_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_detects_only_verbatim_and_edited_copies(spark):
    verbatim = " ".join(BENCHMARK_ITEM)
    long_item = words("long item", 200)
    injected = {
        100: verbatim,
        101: ",\n".join(BENCHMARK_ITEM).upper(),
        102: " ".join(
            "changed" if i % 5 == 4 else word for i, word in enumerate(BENCHMARK_ITEM)
        ),
        103: " ".join(word for i, word in enumerate(BENCHMARK_ITEM) if i % 7),
        104: " ".join(
            word if i % 4 else f"{word} indeed" for i, word in enumerate(BENCHMARK_ITEM)
        ),
        105: " ".join(BENCHMARK_ITEM[24:] + BENCHMARK_ITEM[:24]),
        106: " ".join(long_item[90:120]),
        200: " ".join(BENCHMARK_ITEM[:7]),
        201: " ".join(sorted(BENCHMARK_ITEM)),
    }
    texts = {
        doc_id: f"é {prose(doc_id)}. {passage}. {prose(-doc_id)}"
        for doc_id, passage in injected.items()
    }
    texts[107] = f"{prose('long', 60_000)} {verbatim} {prose('gap', 2000)} {verbatim}"
    records = [
        *texts.items(),
        *enumerate(EDGE_CASE_TEXTS),
        (100, texts[100]),
        (None, verbatim),
    ]
    items = [
        (1, verbatim),
        (1, verbatim),
        (None, " ".join(long_item)),
        (3, None),
        (4, "one"),
    ]
    matches = find_contamination(
        with_conflicting_columns(documents(spark, records), "item_id", "score"),
        with_conflicting_columns(
            table(spark, "item_id long, text string", items), "doc_id"
        ),
    )
    matches = rows(matches)
    assert [row[:2] for row in matches] == [
        *((doc_id, None if doc_id == 106 else 1) for doc_id in range(100, 108)),
        (None, 1),
    ]
    matches_by_id = {row[0]: row[2:] for row in matches}
    for doc_id in (100, 107):
        start = texts[doc_id].index(verbatim)
        assert matches_by_id[doc_id] == (1.0, start, start + len(verbatim))
    assert matches_by_id[101][0] == 1.0 and 0.5 < matches_by_id[102][0] < 0.8


def test_drops_contaminated_documents_when_most_contain_the_item(spark):
    edited = " ".join(
        "changed" if i % 5 == 4 else word for i, word in enumerate(BENCHMARK_ITEM)
    )
    clean_records = [
        (0, "clean, with a dirty row's id"),
        (1, None),
        (None, prose(1)),
        (None, prose(1)),
    ]
    records = [
        *((doc_id, f"{edited} {doc_id}") for doc_id in range(300)),
        *clean_records,
    ]
    items_df = table(
        spark, "item_id long, text string", [(1, " ".join(BENCHMARK_ITEM))]
    )
    filtered_df = drop_contaminated(
        with_conflicting_columns(documents(spark, records)), items_df
    )
    assert rows(filtered_df) == [(*row, "key", "row", "node") for row in clean_records]
