"""Jobs that analyze the results of past hyperparameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickgrove.operators import searches
from clickgrove.sources.tables import FOREST_PARAMETERS, read_table


def best_run_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best run and its hyperparameters for each search."""
    return searches.best_runs(
        read_table(spark, data_dir, "tuning_runs"), FOREST_PARAMETERS
    )


def top_trials_per_search(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` trials by ROC AUC for each search."""
    top_trials = searches.top_trials(read_table(spark, data_dir, "tuning_runs"), k)
    return top_trials.select(
        "search_id", "rank_no", "run_id", "trial_no", "accuracy", "f1_score", "roc_auc"
    )


def search_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's objective value and the running best within its search."""
    return searches.build_search_history(read_table(spark, data_dir, "tuning_runs"))


def parameter_value_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the objective by search, hyperparameter and value."""
    return searches.parameter_value_stats(
        read_table(spark, data_dir, "tuning_runs"), FOREST_PARAMETERS
    ).drop("variance")


def parameter_combination_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the objective by search and pair of hyperparameter values to show interaction effects."""
    return searches.parameter_pair_stats(
        read_table(spark, data_dir, "tuning_runs"), FOREST_PARAMETERS
    )


def parameter_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of objective variance explained by each hyperparameter, per search."""
    return searches.parameter_importances(
        read_table(spark, data_dir, "tuning_runs"), FOREST_PARAMETERS
    )
