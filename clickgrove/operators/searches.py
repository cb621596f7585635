"""Analysis of hyperparameter search trials exported from an experiment tracker."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from clickgrove.functions.numbers import is_finite, zero_below
from clickgrove.operators.ordering import accumulate
from clickgrove.operators.relational import top_per_key

# Order runs by trial number, and retries of a trial by start time. Also breaks ties in favour of the earlier run.
RUN_ORDER = ("trial_no", "started_at", "run_id")


def is_scored() -> Column:
    """Return whether a run finished with a finite objective value."""
    return (col("status") == "FINISHED") & is_finite("roc_auc")


def top_trials(runs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` scored runs per search, numbered by ``rank_no``."""
    return top_per_key(
        runs.filter(is_scored()), ["search_id"], [desc("roc_auc"), *RUN_ORDER], k
    )


def best_runs(runs: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Return the run counts and best run per search. The best run's columns are null if no run was scored."""
    candidate = struct(
        (-col("roc_auc")).alias("loss"), *RUN_ORDER, *parameters, "roc_auc"
    )
    searches = runs.groupBy("search_id").agg(
        count("*").alias("n_runs"),
        count_if(is_scored()).alias("n_scored"),
        F.min(when(is_scored(), candidate)).alias("winner"),
    )
    best_run_fields = ("run_id", "trial_no", *parameters, "roc_auc")
    return searches.select(
        "search_id",
        "n_runs",
        "n_scored",
        *(f"winner.{name}" for name in best_run_fields),
    )


def build_search_history(runs: DataFrame) -> DataFrame:
    """Return each run's step number, its objective, the search's running best and whether the run improved it."""
    objective = col("objective")
    steps = runs.select(
        "search_id",
        *RUN_ORDER,
        when(is_scored(), col("roc_auc")).alias("objective"),
        lit(1).alias("steps"),
    )
    return accumulate(
        steps, ["search_id"], RUN_ORDER, sums=["steps"], maxima=["objective"]
    ).select(
        "run_id",
        "search_id",
        "trial_no",
        (col("steps_before") + 1).cast("int").alias("step_no"),
        objective,
        greatest(objective, "objective_before").alias("best_so_far"),
        coalesce(objective > col("objective_before"), objective.isNotNull()).alias(
            "improved"
        ),
    )


def parameter_value_stats(runs: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Compute the objective's count, mean, min, max and variance over scored runs per search, parameter and value."""
    parameter_values = runs.filter(is_scored()).unpivot(
        ["search_id", "roc_auc"], list(parameters), "parameter_name", "parameter_value"
    )
    return (
        parameter_values.filter(isnotnull("parameter_value"))
        .groupBy("search_id", "parameter_name", "parameter_value")
        .agg(
            count("*").alias("n_trials"),
            avg("roc_auc").alias("mean_auc"),
            F.min("roc_auc").alias("min_auc"),
            F.max("roc_auc").alias("max_auc"),
            var_pop("roc_auc").alias("variance"),
        )
    )


def parameter_pair_stats(runs: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Compute the objective's count, mean and max per search and pair of parameter values tried together."""
    pair_structs = [
        struct(
            lit(first).alias("first_parameter"),
            col(first).alias("first_value"),
            lit(second).alias("second_parameter"),
            col(second).alias("second_value"),
        )
        for first, second in combinations(parameters, 2)
    ]
    pairs = runs.filter(is_scored()).select(
        "search_id", inline(array(*pair_structs)), "roc_auc"
    )
    return (
        pairs.dropna(subset=["first_value", "second_value"])
        .groupBy(
            "search_id",
            "first_parameter",
            "first_value",
            "second_parameter",
            "second_value",
        )
        .agg(
            count("*").alias("n_trials"),
            avg("roc_auc").alias("mean_auc"),
            F.max("roc_auc").alias("max_auc"),
        )
    )


def parameter_importances(runs: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Compute the fraction of the objective's variance explained by each parameter (eta squared), per search."""
    window = Window.partitionBy("search_id", "parameter_name")
    overall_mean = F.sum(expr("n_trials * mean_auc")).over(window) / F.sum(
        "n_trials"
    ).over(window)
    ss_between = expr("sum(n_trials * pow(mean_auc - overall_mean, 2))")
    ss_within = expr("sum(n_trials * variance)")
    eta_sq = when(
        F.min("min_auc") < F.max("max_auc"),
        zero_below(try_divide(ss_between, ss_between + ss_within)),
    )
    return (
        parameter_value_stats(runs, parameters)
        .withColumn("overall_mean", overall_mean)
        .groupBy("search_id", "parameter_name")
        .agg(
            F.sum("n_trials").alias("n_trials"),
            count("*").alias("n_values"),
            eta_sq.alias("importance"),
        )
    )
