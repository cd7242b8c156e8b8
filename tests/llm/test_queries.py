"""Tests that CLI jobs match their reference SQL on sample data and that queries handle empty tables."""

import duckdb
import pyarrow.parquet as pq
import pytest

from claimlake.llm.__main__ import JOBS, main
from claimlake.plans.directory import get_reference_sql
from tests.support import assert_same_rows

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")


@pytest.mark.parametrize(
    "job", [name for name, query in JOBS.items() if get_reference_sql(query)]
)
def test_job_output_matches_reference_sql(spark, sample_dir, tmp_path, job):
    main([job, sample_dir, str(tmp_path / "result")], spark)
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.register(
                table_name, pq.read_table(f"{sample_dir}/{table_name}.parquet")
            )
        expected = connection.sql(get_reference_sql(JOBS[job])).to_arrow_table()
    actual = pq.read_table(tmp_path / "result")
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_empty_result(spark, sample_dir, tmp_path, job):
    for table_name in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table_name}.parquet").empty_table(),
            tmp_path / f"{table_name}.parquet",
        )
    assert JOBS[job](spark, str(tmp_path)).isEmpty()
