"""Tests for the end-to-end pipeline and for every corpus query on empty or all-null tables."""

from collections import Counter
from functools import partial

import corpus_pipeline
from starwright.jobs import find_jobs
from starwright.llm import queries
from starwright.session import run_concurrently
from starwright.storage.scratch import materialize_to_parquet
from tests.llm.support import prose, with_conflicting_columns, write_corpus
from tests.support import rows

QUERIES = list(find_jobs("llm").values())


def run_jobs(spark, corpus_dir: str, jobs: list) -> list[list[tuple]]:
    def run_job(job) -> list[tuple]:
        return rows(job(spark, corpus_dir))

    return run_concurrently(spark, *(partial(run_job, job) for job in jobs))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_text = prose("item", 30)
    texts = {n: prose(n, 200) for n in range(60)}
    texts |= {n: prose(n).replace(" ", "### ") for n in range(100, 130)}
    texts |= {
        200: texts[1],
        201: texts[2].replace(" ", "\n"),
        300: f"{prose(300)} {benchmark_text}",
    }
    records = [
        (n, text, "xx", [None, "a", "b"][n % 3], len(text)) for n, text in texts.items()
    ]
    labels = [(n, int(n < 100)) for n in texts if n < 200]
    tables = {
        "documents": [*records, records[0]],
        "labels": labels,
        "benchmark": [(1, benchmark_text)],
    }
    corpus_dir = write_corpus(tmp_path, tables)

    docs, ids_by_stage = queries.read_table(spark, corpus_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.COLUMNS
        docs = materialize_to_parquet(
            stage(spark, with_conflicting_columns(docs, "score"), corpus_dir)
        )
        ids_by_stage[name] = Counter(row[0] for row in rows(docs))
    assert ids_by_stage["quality"] == Counter([0, *range(60), 200, 201, 300])
    assert ids_by_stage["near_duplicates"] == Counter([*range(60), 300])
    assert ids_by_stage["decontamination"] == Counter(range(60))
    assert {ids_by_stage["mixing"][n] for n in range(1, 60, 3)} == {2}
    assert sum(n not in ids_by_stage["mixing"] for n in range(0, 60, 3)) >= 2
    assert ids_by_stage["tokens"] == ids_by_stage["mixing"]


def test_empty_tables_return_empty_results(spark, tmp_path):
    jobs = [*QUERIES, corpus_pipeline.run]
    assert run_jobs(spark, write_corpus(tmp_path, {}), jobs) == [[]] * len(jobs)


def test_queries_handle_all_null_rows(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, dict.fromkeys(queries.SCHEMAS, [()]))
    results = dict(zip(QUERIES, run_jobs(spark, corpus_dir, QUERIES), strict=True))
    assert results.pop(queries.benchmark_leaks) == []
    assert all(len(result) == 1 and result[0][0] is None for result in results.values())
    assert results[queries.document_languages] == [
        (None, False, "und", 0.0, None, True)
    ]
    assert results[queries.quality_scores] == [(None, False, 0.5, 1)]
    assert results[queries.toxicity_scores] == [(None, False, 0.5, 0)]
    assert results[queries.source_mix] == [(None, 0, 0, 0.0, 0, None)]
