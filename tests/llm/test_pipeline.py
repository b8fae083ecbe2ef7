"""Tests for the end-to-end pipeline and for every job on empty and edge-case tables. The toxic word is synthetic."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import corpus_pipeline
from revspine.llm import jobs
from revspine.llm.corpus import SCHEMAS, read_table
from revspine.workspace import materialize
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_words
from tests.support import collect_sorted_rows

JOBS = [*jobs.JOBS, corpus_pipeline.run]


def write_corpus(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        make_documents(spark, tables.get(name, []), schema).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {
        n: " ".join(random_words(n, 80, 300) + ["grumbler"] * (n % 5 == 0))
        for n in range(200)
    }
    texts |= {200: texts[1].upper(), 201: texts[2] + " and more", 202: texts[5]} | dict(
        enumerate(EDGE_CASE_TEXTS, start=300)
    )
    rows = [
        (n, text, None, ["common", "common", "rare", None][n % 4], None)
        for n, text in texts.items()
    ]
    labels = [(n, None if n == 7 else 1, int(n % 5 == 0)) for n in range(150)]
    source_dir = write_corpus(
        spark, tmp_path, documents=[*rows, rows[3], (None, "no id")], labels=labels
    )

    docs, dropped_ids = read_table(spark, source_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, source_dir), "test")
        assert result.dtypes == docs.dtypes and set(collect_sorted_rows(result)) <= set(
            collect_sorted_rows(docs)
        )
        dropped_ids[name] = {
            n
            for (n,) in Counter(collect_sorted_rows(docs, "doc_id"))
            - Counter(collect_sorted_rows(result, "doc_id"))
        }
        docs = result
    assert dropped_ids["toxicity"] == {*range(0, 200, 5), 202}
    assert dropped_ids["exact_dedup"] == {1, 3, 300, 303, None}
    assert dropped_ids["near_dedup"] == {201, 305}
    assert dropped_ids["mixing"] > {301, 302} and max(
        Counter(collect_sorted_rows(docs, "doc_id")).values()
    ) in (2, 3)

    tokenized_df = corpus_pipeline.run(spark, source_dir)
    assert collect_sorted_rows(tokenized_df, "doc_id", "source") == collect_sorted_rows(
        docs, "doc_id", "source"
    )
    assert all(
        len(row.token_ids) == row.n_tokens == len(row.decoded.split(" "))
        for row in tokenized_df.collect()
    )
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("revspine/*-steps-*")
    )


def test_toxicity_stage_classifies_unlabelled_documents(spark, tmp_path):
    rows = [
        (n, " ".join(random_words(n, 80, 300) + ["grumbler"] * (n % 5 == 0)))
        for n in range(160)
    ]
    labels = [(n, 1, int(n % 5 == 0)) for n in range(150)]
    source_dir = write_corpus(spark, tmp_path, documents=rows[:150], labels=labels)
    non_toxic_df = corpus_pipeline.drop_toxic_documents(
        spark, make_documents(spark, rows[150:]), source_dir
    )
    assert collect_sorted_rows(non_toxic_df, "doc_id") == [
        (n,) for n in range(150, 160) if n % 5
    ]


@pytest.fixture(
    scope="module",
    params=[[], [(0,), (0,), (100,), (None,)]],
    ids=["empty", "only ids"],
)
def bare_results(request, spark, tmp_path_factory):
    """Yield each job's result future and the input rows. Query planning dominates, so jobs run concurrently."""
    source_dir = write_corpus(
        spark, tmp_path_factory.mktemp("bare"), **dict.fromkeys(SCHEMAS, request.param)
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            job: pool.submit(lambda job_fn: job_fn(spark, source_dir).collect(), job)
            for job in JOBS
        }, request.param


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_handle_empty_and_id_only_tables(bare_results, job):
    futures, rows = bare_results
    needs_values = job in (jobs.search_embeddings, corpus_pipeline.run)
    assert {row[0] for row in futures[job].result()} - {None} == (
        set() if needs_values or not rows else {0, 100}
    )
