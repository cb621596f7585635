"""Check that results are recoverable after executor loss, even when earlier steps have released their shuffle files."""

import pytest

from clickgrove.llm import jobs
from tests.support import assert_same_rows, collect_tuples
from tests.test_executor_loss import simulate_executor_loss


@pytest.mark.parametrize(
    "job", [jobs.line_dedup, jobs.language_model_scores, jobs.exact_top_k_search]
)
def test_results_are_unchanged_after_executor_loss(spark, small_dir, as_if_large, job):
    result_df = job(spark, small_dir)
    expected = collect_tuples(result_df)
    assert simulate_executor_loss(spark) > 0
    assert_same_rows(collect_tuples(result_df), expected)
