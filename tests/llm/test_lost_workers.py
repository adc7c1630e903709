"""Test that jobs whose tasks write files return the same rows after worker crashes and retries."""

import os
from concurrent.futures import ProcessPoolExecutor
from contextlib import contextmanager
from multiprocessing import get_context

import pytest
from pyspark import TaskContext

from linernotes.llm import queries
from linernotes.session import build_session
from linernotes.sources import task_files
from tests.compare import assert_rows_equal

QUERIES = [queries.archived_pages, queries.stored_tokens, queries.deduplicated_lines]


def run_with_dying_workers(data_dir, folder):
    """Run the queries with injected worker crashes.

    Each writing task crashes mid-file on its first attempt, crashes after completing a file on
    its second, and succeeds on its third.
    """
    original_created = task_files.created

    def crash_on_attempt(attempt_number):
        if TaskContext.get().attemptNumber() == attempt_number:
            os._exit(1)

    @contextmanager
    def create_file_with_crashes(location):
        with original_created(location) as file:
            yield file
            crash_on_attempt(0)
        crash_on_attempt(1)

    task_files.created = create_file_with_crashes
    spark_conf = {
        "spark.master": "local[4, 4]",
        "spark.checkpoint.dir": str(folder),
        "spark.sql.shuffle.partitions": "3",
    }
    with build_session(spark_conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        return {query: query(spark, data_dir).toArrow() for query in QUERIES}


@pytest.fixture(scope="module")
def results(sample_dir, tmp_path_factory):
    """Return query results from a subprocess with task retries enabled.

    A process can have only one Spark session, and the shared test session does not retry tasks.
    """
    checkpoint_dir = tmp_path_factory.mktemp("retried")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        results_by_query = pool.submit(
            run_with_dying_workers, sample_dir, checkpoint_dir
        ).result()
    for temp_file_glob in (".*.warc.gz.*", ".*.bin.*", ".*.npz.*"):
        assert any(checkpoint_dir.rglob(temp_file_glob))
    return results_by_query


@pytest.mark.parametrize("query", QUERIES)
def test_task_retries_do_not_drop_or_duplicate_rows(spark, sample_dir, results, query):
    assert_rows_equal(results[query], query(spark, sample_dir))
