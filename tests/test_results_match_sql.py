"""Test that every job with a reference SQL query matches its result in four input scenarios."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from freightloom.catalog import get_jobs, load_reference_sql
from freightloom.operators import lookup, sliced_window
from tests.builders import write_tables
from tests.comparison import assert_same_table, run_duckdb_query

JOBS = get_jobs()
JOBS_WITH_SQL = [name for name in JOBS if load_reference_sql(name)]


@pytest.fixture(scope="class")
def results(request, spark, data_dir, settings):
    """Yield a future per selected job. Small jobs mostly wait, so several run concurrently."""

    def run_job(name):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return JOBS[name](session, data_dir).toArrow()

    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_job, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


class SqlComparisonBase:
    @pytest.fixture(scope="class")
    @classmethod
    def settings(cls):
        return {}

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_result_matches_reference_sql(self, name, results, data_dir):
        assert_same_table(
            results[name].result(), run_duckdb_query(data_dir, load_reference_sql(name))
        )


class TestGeneratedData(SqlComparisonBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, data_sets):
        return str(data_sets / "sf0.01")


class TestNoData(SqlComparisonBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, tmp_path_factory):
        return write_tables(tmp_path_factory.mktemp("empty"))

    @pytest.mark.parametrize(
        "name", [name for name in JOBS if name not in JOBS_WITH_SQL]
    )
    def test_estimates_and_models_return_no_rows(self, name, results):
        assert results[name].result().num_rows == 0


class TestAwkwardData(SqlComparisonBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, awkward_dir):
        return awkward_dir

    @pytest.fixture(scope="class")
    @classmethod
    def settings(cls):
        """Use a time zone with DST and a half-hour offset, which must not affect results."""
        return {"spark.sql.session.timeZone": "America/St_Johns"}


class TestAwkwardDataAsIfHuge(TestAwkwardData):
    @pytest.fixture(scope="class")
    @classmethod
    def settings(cls):
        """Disable broadcast joins, trigger hot key handling and split windows into many slices."""
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(lookup, "TINY_TABLE_BYTES", -1)
            patch.setattr(lookup, "SAMPLE_ONE_IN", 2)
            patch.setattr(sliced_window, "ROWS_PER_SLICE", 4)
            yield {"spark.sql.autoBroadcastJoinThreshold": "-1"}
