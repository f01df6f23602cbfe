"""Run jobs on sample, edge-case and empty tables, comparing with reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import assert_matches_sql
from tieout.jobs.cross_checks import has_cross_check
from tieout.jobs.registry import JOBS

JOBS_WITH_CROSS_CHECK = [name for name in JOBS if has_cross_check(name)]
JOBS_WITHOUT_CROSS_CHECK = [
    name for name in JOBS if not has_cross_check(name) and name != "drill_down"
]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""
    selected_jobs = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_job_agrees_with_its_sql"
    )

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


def assert_documented(name, columns):
    docs_path = Path(__file__).parents[1] / "docs" / "jobs.md"
    expected_row = f"| `{name}` | {JOBS[name].__doc__} | `{', '.join(columns)}` |"
    assert expected_row in docs_path.read_text(encoding="utf-8").splitlines()


@pytest.mark.parametrize("name", JOBS_WITH_CROSS_CHECK)
def test_job_agrees_with_its_sql(results, data_dir, name):
    result = results[name].result()
    assert_matches_sql(result, name, data_dir)
    assert_documented(name, result.column_names)


@pytest.mark.parametrize("name", JOBS_WITHOUT_CROSS_CHECK)
def test_estimates_and_models_return_no_rows_for_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    assert result_df.collect() == []
    assert_documented(name, result_df.columns)
