"""Test the named queries against reference SQL, including under repeated shuffle output loss."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from airtide.llm import queries, queries_sql
from tests.compare import assert_same_rows, run_sql

REFERENCE_SQL = {
    queries.embedding_duplicates: queries_sql.VECTOR_GROUPS_SQL,
    queries.near_duplicate_documents: queries_sql.DOCUMENT_GROUPS_SQL,
    queries.repeated_passages: queries_sql.SUBSTRING_DEDUP_SQL,
    queries.url_verdicts: queries_sql.URL_VERDICTS_SQL,
    queries.archived_pages: queries_sql.ARCHIVED_PAYLOADS_SQL,
}


@contextmanager
def losing_shuffle_outputs(spark):
    """Simulate executor loss by dropping all shuffle outputs during every other job."""
    tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    affected_jobs = set()

    def inject_faults():
        while not stop_event.wait(0.001):
            if (
                jobs := {job for job in tracker.getActiveJobsIds() if job % 2}
                - affected_jobs
            ):
                affected_jobs.update(jobs)
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    stages = [
        tracker.getStageInfo(s)
        for job in affected_jobs
        for s in tracker.getJobInfo(job).stageIds
    ]
    assert any(
        stage and stage.currentAttemptId for stage in stages
    ), "no stage had to be repeated"


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, medium_tables, query):
    assert_same_rows(
        query(spark, medium_tables), run_sql(medium_tables, REFERENCE_SQL[query])
    )


def test_shuffle_output_loss_does_not_change_results(spark, small_tables):
    expected = {
        query: run_sql(small_tables, sql) for query, sql in REFERENCE_SQL.items()
    }
    expected[queries.packed_tokens] = queries.packed_tokens(
        spark, small_tables
    ).toArrow()
    with losing_shuffle_outputs(spark):
        for query, rows in expected.items():
            assert_same_rows(query(spark, small_tables), rows)
