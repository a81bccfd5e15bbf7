"""Check that every job expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from signalyard import jobs
from signalyard.crosscheck import load_crosscheck_sql
from tests.mangling import DataFuzzer
from tests.support import assert_same_rows, run_sql

STATEMENTS = load_crosscheck_sql()


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_data, for_each_job):
    return for_each_job(
        request,
        lambda name: jobs.JOBS[name](spark, str(sample_data / "sf0.01")).toArrow(),
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(sample_results, sample_data, name):
    expected = run_sql(STATEMENTS[name], sample_data / "sf0.01")
    assert expected.num_rows > 0
    assert_same_rows(sample_results[name].result(), expected)


@pytest.fixture(scope="module")
def mangled_dir(sample_data, tmp_path_factory):
    fuzzed_dir = tmp_path_factory.mktemp("mangled")
    DataFuzzer(seed=1).copy_tables(sample_data / "sf0.01", fuzzed_dir)
    return fuzzed_dir


@pytest.fixture(scope="module")
def mangled_results(request, spark, mangled_dir, for_each_job):
    return for_each_job(
        request, lambda name: jobs.JOBS[name](spark, str(mangled_dir)).toArrow()
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql_on_fuzzed_tables(mangled_results, mangled_dir, name):
    assert_same_rows(
        mangled_results[name].result(), run_sql(STATEMENTS[name], mangled_dir)
    )
