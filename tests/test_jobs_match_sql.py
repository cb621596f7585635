"""Tests that every job expressible in SQL matches its reference query."""

import importlib
import importlib.util

import pytest

from clickgrove.cli import jobs
from tests.support import assert_matches_sql


def get_job_sql_pairs():
    """Yield each job with its reference query, looked up by uppercased job name in the sibling ``_sql`` module."""
    for name, job in jobs().items():
        module_name = f"{job.__module__}_sql"
        if importlib.util.find_spec(module_name) and (
            sql := getattr(importlib.import_module(module_name), name.upper(), None)
        ):
            yield pytest.param(job, sql, id=name)


parametrize_job_sql_pairs = pytest.mark.parametrize(
    ("job", "sql"), list(get_job_sql_pairs())
)


@parametrize_job_sql_pairs
def test_job_matches_sql_on_sample_tables(spark, medium_dir, job, sql):
    assert_matches_sql(job(spark, medium_dir), medium_dir, sql)


@parametrize_job_sql_pairs
def test_job_matches_sql_on_edge_case_rows_in_many_partitions(
    spark, awkward_dir, as_if_large, job, sql
):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, sql)
