"""Test that corpus jobs with a reference SQL query return the same rows as that query."""

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, run_sql, sample_dir
from wardlake.llm import jobs, jobs_sql


@pytest.mark.parametrize(
    "job", [jobs.minhash_near_dedup, jobs.embedding_near_dedup, jobs.line_dedup]
)
def test_job_matches_reference_sql(spark, job):
    folder = sample_dir("sf0.01")
    tables = {
        name: pq.read_table(f"{folder}/{name}.parquet")
        for name in ("documents", "embeddings")
    }
    assert_same_rows(
        job(spark, folder),
        run_sql(getattr(jobs_sql, job.__name__.upper()), folder, **tables),
    )
