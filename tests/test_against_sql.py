"""Each job against its independent DuckDB statement, on generated and odd tables."""

import pytest

from menuscope.operators import duckdb_sql
from menuscope.plans import jobs

from .compare import assert_same_rows, duckdb_rows
from .conftest import data_dir

TABLES = ["staging_restaurants", "staging_menu", "listing_pages", "menu_pages"]
# Statements whose batch job has the same name; the others check streamed results.
QUERIES = sorted(n[:-4].lower() for n in dir(duckdb_sql)
                 if n.endswith("_SQL") and hasattr(jobs, n[:-4].lower()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_sql(spark, name, folder):
    path = data_dir(folder)
    job = getattr(jobs, name)
    sql = getattr(duckdb_sql, name.upper() + "_SQL")
    assert_same_rows(job(spark, path), duckdb_rows(sql, path, TABLES), f"{name}@{folder}")
