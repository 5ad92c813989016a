"""Job queries agree with DuckDB statements of what they store or return."""

import pytest

from tests.oracle import assert_same_rows, duck
from tillroll.plans import jobs, jobs_sql

CASES = [
    ("conform_transactions", jobs.conform_transactions),
    ("csv_round_trip", jobs.csv_round_trip),
    ("warehouse_refresh", jobs.warehouse_refresh),
    ("table_stats", jobs.table_stats_after_refresh),
    ("star_schema_refresh", jobs.star_schema_refresh),
    ("partitioned_fact_load", jobs.partitioned_fact_load),
    ("incremental_file_load", jobs.incremental_file_load),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_oracle(spark, sf_small, name, query):
    sql = getattr(jobs_sql, name.upper() + "_SQL")
    assert_same_rows(query(spark, sf_small), duck(sf_small), sql)
