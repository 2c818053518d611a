"""Each job with a SQL statement of its result returns exactly those rows."""

import pytest

from compare import diff, duckdb_rows
from spark_support import data_dir
from pricelake import jobs
from pricelake.sql import expected_result_sql

QUERIES = expected_result_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    cols, expected = duckdb_rows(folder, QUERIES[name])
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == cols
    problem = diff(df.collect(), expected)
    assert problem is None, problem
