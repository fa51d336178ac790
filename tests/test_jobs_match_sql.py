"""Every job expressible in SQL matches its reference query on sample, edge-case and empty tables."""

import pytest

from tallyflow.plans.catalog import JOBS, REPLAYS
from tallyflow.plans.expected_sql import load_sql
from tests.comparing import (
    JOBS_WITH_SQL,
    assert_matches_sql,
    has_sql,
    collect_rows,
    run_sql,
)

# Streaming jobs are tested on the edge-case tables in test_stream_restarts.py, across many micro-batches.
BATCH_JOBS_WITH_SQL = [name for name in JOBS_WITH_SQL if name not in REPLAYS]


def _assert_job_matches_sql(spark, name, data_dir):
    assert_matches_sql(JOBS[name](spark, data_dir), load_sql(name), data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, sample_dir, ahead, name):
    ahead(lambda name: _assert_job_matches_sql(spark, name, sample_dir("sf0.01")))


@pytest.mark.parametrize("name", BATCH_JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_tables(spark, odd_dir, ahead, name):
    ahead(lambda name: _assert_job_matches_sql(spark, name, odd_dir))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_reference_sql_returns_multiple_rows_on_edge_case_tables(odd_dir, name):
    assert run_sql(load_sql(name), odd_dir).num_rows > 1


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, ahead, name):
    def check_job(name):
        if has_sql(name):
            _assert_job_matches_sql(spark, name, empty_dir)
        else:
            assert len(collect_rows(JOBS[name](spark, empty_dir))) == (
                84 if name == "forecast_category_volume" else 0
            )

    ahead(check_job)
