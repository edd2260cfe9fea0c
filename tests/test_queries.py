"""Compare each built-in query with its reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import QUERIES, ORACLE_SQL, assert_same_rows, run_sql_with_schema


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def answers(spark, data_dir, request):
    """Yield (dtypes, rows) futures for the selected queries, run concurrently as small queries mostly wait on Spark."""

    def run_query(name):
        result = QUERIES[name](spark, data_dir)
        return result.dtypes, result.collect()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ORACLE_SQL)
def test_query_matches_reference_sql(answers, data_dir, name):
    dtypes, rows = answers[name].result()
    expected_dtypes, expected_rows = run_sql_with_schema(ORACLE_SQL[name], data_dir)
    assert dtypes == expected_dtypes
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in ORACLE_SQL])
def test_query_without_reference_sql_returns_rows_unless_input_is_empty(
    answers, data_dir, empty_dir, name
):
    _, rows = answers[name].result()
    if name == "churn_model_job":
        assert len(rows) == 2
    else:
        assert bool(rows) == (data_dir != empty_dir)
