"""Check that the corpus jobs match their reference SQL on the sample tables."""

import duckdb
import pytest

from clickgrove.llm import jobs, jobs_sql
from clickgrove.llm.tables import SCHEMAS
from tests.support import assert_same_rows, collect_tuples


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(jobs.license_scan, jobs_sql.PLAIN_LICENSE_NAMES, id="licenses"),
        pytest.param(jobs.url_verdicts, jobs_sql.MATCHING_URL_RULES, id="urls"),
        pytest.param(
            jobs.line_dedup, jobs_sql.TEXTS_WITHOUT_REPEATED_LINES, id="lines"
        ),
        pytest.param(
            jobs.ngram_jaccard_join,
            jobs_sql.NEAR_DUPLICATE_COMPONENTS,
            id="near_duplicates",
        ),
        pytest.param(
            jobs.exact_top_k_search, jobs_sql.HIGHEST_INNER_PRODUCTS, id="vectors"
        ),
    ],
)
def test_job_matches_sql_on_sample_tables(spark, medium_dir, job, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{medium_dir}/{name}.parquet')"
            )
        sql_result = connection.sql(sql)
        columns = sql_result.columns
        expected = sql_result.fetchall()
    assert expected
    assert_same_rows(collect_tuples(job(spark, medium_dir).select(*columns)), expected)
