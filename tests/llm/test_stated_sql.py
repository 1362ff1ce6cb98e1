"""Corpus jobs compared with the SQL that states what they return."""

import duckdb
import pytest

from barlake.llm import queries, stated_sql
from frames import diff


@pytest.mark.parametrize("job, sql", [(queries.audit_sources, stated_sql.SOURCE_DIVERGENCE),
                                      (queries.judge_urls, stated_sql.URL_VERDICTS)])
def test_job_matches_stated_sql(spark, small_dir, job, sql):
    tables = duckdb.connect()
    for name in ("documents", "pages"):
        tables.sql(f"CREATE VIEW {name} AS SELECT * FROM '{small_dir}/{name}.parquet'")
    got, want = job(spark, small_dir).toPandas(), tables.sql(sql).df()
    assert len(want) and list(got.columns) == list(want.columns)
    only_spark, only_sql = diff(got, want, list(want.columns), 17)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
