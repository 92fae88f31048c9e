"""Every job with a reference SQL statement must return exactly the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gridledger.jobs import batch_jobs
from gridledger.operators.skew import TASK_ROWS_SETTING
from gridledger.statements import load_statement, statement_files
from gridledger.streaming.runner import session_settings
from tests.support import assert_tables_equal, run_sql, sample_folder

JOBS_WITH_SQL = [name for name in batch_jobs() if name in statement_files()]
END_TO_END_JOBS = [
    name for name in JOBS_WITH_SQL if ".steps." not in batch_jobs()[name].__module__
]
CASES = [(name, "awkward") for name in JOBS_WITH_SQL] + [
    (name, "sample") for name in END_TO_END_JOBS
]


def check(spark, folder, name):
    assert_tables_equal(
        batch_jobs()[name](spark, folder), run_sql(folder, load_statement(name))
    )


@pytest.fixture(scope="module")
def checks(request, spark, awkward):
    """Yield futures for the selected cases, run concurrently because one case leaves most cores idle."""
    input_dirs = {"awkward": awkward, "sample": sample_folder("sf0.001")}
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(check, spark, input_dirs[dataset], name)
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


def test_outliers_match_sql_with_many_small_partitions(spark, awkward):
    with session_settings(
        spark, {TASK_ROWS_SETTING: 20, "spark.sql.shuffle.partitions": 1}
    ):
        outliers_df = batch_jobs()["reading_outliers"](spark, awkward)
        assert outliers_df.rdd.getNumPartitions() > 1
        assert_tables_equal(
            outliers_df, run_sql(awkward, load_statement("reading_outliers"))
        )
