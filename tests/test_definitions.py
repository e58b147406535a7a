"""Check that every job with an SQL definition returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyshire.definitions import list_definition_names, build_sql_definition
from tallyshire.jobs import JOBS
from tallyshire.plans.panel.assembly import county_year_panel
from tests.support.compare import assert_matches_sql
from tests.support.hostile import generate_edge_case_tables
from tests.support.spark import LARGE_DATA_SETTINGS, settings
from tests.support.tables import write_tables


@pytest.fixture(scope="module", params=["sample", "hostile", "empty"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    """Yield a data directory with the panel materialized, so jobs do not each rebuild it."""
    directory = tmp_path_factory.mktemp(request.param)
    if request.param == "sample":
        for table_path in Path(sample_dir).iterdir():
            (directory / table_path.name).symlink_to(table_path)
    else:
        write_tables(
            directory,
            **(generate_edge_case_tables(seed=0) if request.param == "hostile" else {})
        )
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "hostile" else {}):
        county_year_panel(spark, str(directory), output=str(directory))
        yield str(directory)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Yield a comparison future for each selected job.

    The comparisons run concurrently because a single one leaves most cores idle.
    """

    def compare_with_sql(name):
        assert_matches_sql(
            JOBS[name](spark, data_dir), build_sql_definition(name), data_dir
        )

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    job_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare_with_sql, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name in list_definition_names()]
)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()
