"""DuckDB reference queries for the hyperparameter search analysis jobs."""

from itertools import combinations

from clickgrove.sources.tables import FOREST_PARAMETERS

_SCORED_RUNS = (
    "(SELECT * FROM tuning_runs WHERE status = 'FINISHED' AND isfinite(roc_auc))"
)

_RANKED_RUNS = f"""(
    SELECT *, (row_number() OVER (
        PARTITION BY search_id ORDER BY roc_auc DESC, trial_no, started_at, run_id))::INT AS rank_no
    FROM {_SCORED_RUNS}
)"""

_UNPIVOTED_PARAMETERS = f"""(
    UNPIVOT {_SCORED_RUNS} ON n_estimators, max_depth, min_samples_split, min_samples_leaf
    INTO NAME parameter_name VALUE parameter_value
)"""

BEST_RUN_PER_SEARCH = f"""
    SELECT search_id, n_runs, n_scored, run_id, trial_no, n_estimators, max_depth, min_samples_split,
           min_samples_leaf, roc_auc
    FROM (
        SELECT search_id, count(*) AS n_runs, count(*) FILTER (status = 'FINISHED' AND isfinite(roc_auc)) AS n_scored
        FROM tuning_runs GROUP BY search_id
    )
    LEFT JOIN (SELECT * FROM {_RANKED_RUNS} WHERE rank_no = 1) USING (search_id)
"""

TOP_TRIALS_PER_SEARCH = f"""
    SELECT search_id, rank_no, run_id, trial_no, accuracy, f1_score, roc_auc FROM {_RANKED_RUNS} WHERE rank_no <= 3
"""

SEARCH_HISTORY = """
    SELECT run_id, search_id, trial_no, (row_number() OVER steps)::INT AS step_no, objective,
           max(objective) OVER steps AS best_so_far,
           coalesce(objective > max(objective) OVER (steps ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                    objective IS NOT NULL) AS improved
    FROM (SELECT *, if(status = 'FINISHED' AND isfinite(roc_auc), roc_auc, NULL) AS objective FROM tuning_runs)
    WINDOW steps AS (PARTITION BY search_id ORDER BY trial_no, started_at, run_id)
"""

PARAMETER_VALUE_EFFECTS = f"""
    SELECT search_id, parameter_name, parameter_value, count(*) AS n_trials, avg(roc_auc) AS mean_auc,
           min(roc_auc) AS min_auc, max(roc_auc) AS max_auc
    FROM {_UNPIVOTED_PARAMETERS}
    GROUP BY ALL
"""

PARAMETER_COMBINATION_EFFECTS = " UNION ALL ".join(f"""
    SELECT search_id, '{first_param}' AS first_parameter, {first_param} AS first_value, '{second_param}' AS second_parameter,
           {second_param} AS second_value, count(*) AS n_trials, avg(roc_auc) AS mean_auc, max(roc_auc) AS max_auc
    FROM {_SCORED_RUNS}
    WHERE {first_param} IS NOT NULL AND {second_param} IS NOT NULL
    GROUP BY ALL
    """ for first_param, second_param in combinations(FOREST_PARAMETERS, 2))

PARAMETER_IMPORTANCE = f"""
    WITH shares AS (
        SELECT search_id, parameter_name, count(*) AS n_trials, count(DISTINCT parameter_value) AS n_values,
               if(min(roc_auc) < max(roc_auc), var_pop(value_mean) / var_pop(roc_auc), NULL) AS importance
        FROM (
            SELECT *, avg(roc_auc) OVER (PARTITION BY search_id, parameter_name, parameter_value) AS value_mean
            FROM {_UNPIVOTED_PARAMETERS}
        )
        GROUP BY ALL
    )
    SELECT * REPLACE (if(importance < 1e-9, 0, importance) AS importance) FROM shares
"""
