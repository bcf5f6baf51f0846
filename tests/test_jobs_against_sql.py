"""Check that each job matches its reference SQL query, if it has one, and that all jobs handle empty tables."""

from __future__ import annotations

import sys
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from skerry import Scratch
from skerry.jobs.registry import JOBS
from skerry.sources.tables import SCHEMAS
from tests import datasets
from tests.helpers import row_counts, rows

SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}

EXPECTED_ON_EMPTY_INPUT = {
    "approx_component_count": [(0, 0)],
    "approx_hop_plot": [(hops, 0.0) for hops in range(1, 11)],
}


@pytest.fixture(scope="module")
def folders(data_dir, sample_dirs, tmp_path_factory):
    empty_dir = datasets.write_tables(
        sample_dirs / "sf0.001", tmp_path_factory.mktemp("empty"), {}
    )
    return {"awkward": data_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Yield futures for the selected tests' jobs. They run concurrently because small jobs leave most cores idle."""

    def run_job(name, content):
        with Scratch(spark):
            return JOBS[name](spark, folders[content]).drop("seconds").toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["content"]): pool.submit(run_job, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_JOB)
@pytest.mark.parametrize("content", ["awkward", "empty"])
def test_job_matches_reference_sql(runs, folders, name, content):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{folders[content]}/{table}.parquet").create_view(table)
        expected = conn.sql(SQL_BY_JOB[name]).to_arrow_table()
    result = runs[name, content].result()
    assert result.column_names == expected.column_names
    assert row_counts(result) == row_counts(expected)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in SQL_BY_JOB])
@pytest.mark.parametrize("content", ["empty"])
def test_job_without_reference_sql_handles_empty_tables(runs, name, content):
    assert rows(runs[name, content].result()) == EXPECTED_ON_EMPTY_INPUT.get(name, [])
