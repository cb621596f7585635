"""DuckDB SQL equivalents of the monitoring jobs."""

from clickgrove.sources.tables import SESSION_FEATURES

CONFUSION_COUNTS = """
    count(*) FILTER (target = 1 AND prediction = 1) AS tp, count(*) FILTER (target = 0 AND prediction = 1) AS fp,
    count(*) FILTER (target = 1 AND prediction = 0) AS fn, count(*) FILTER (target = 0 AND prediction = 0) AS tn
"""

RATES = """
    coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""

_WEEK = "date_trunc('week', session_start AT TIME ZONE 'UTC')::DATE"


def binary_metrics_sql(scored_table: str, group_by: str) -> str:
    """Build a query for confusion counts, rates and ROC AUC per group, using Mann-Whitney mid-ranks for the AUC."""
    return f"""
        SELECT {group_by}, count(*) AS n_rows, {CONFUSION_COUNTS}, {RATES},
               count(*) FILTER (is_ranked AND target = 1) AS n_positive,
               count(*) FILTER (is_ranked AND target = 0) AS n_negative,
               (sum(mid_rank) FILTER (is_ranked AND target = 1) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * n_negative, 0) AS roc_auc
        FROM (
            SELECT *, target IN (0, 1) AND isfinite(proba) AS is_ranked,
                   rank() OVER (PARTITION BY {group_by}, is_ranked ORDER BY proba)
                       + (count(*) OVER (PARTITION BY {group_by}, is_ranked, proba) - 1) / 2 AS mid_rank
            FROM {scored_table}
        )
        GROUP BY {group_by}
    """


BINARY_METRICS_BY_SOURCE = f"""
    SELECT run_name, source, {CONFUSION_COUNTS}, {RATES}
    FROM scored_sessions
    WHERE target IN (0, 1) AND prediction IN (0, 1)
    GROUP BY run_name, source
"""

CONFUSION_MATRIX = """
    WITH used AS (SELECT * FROM scored_sessions WHERE target IS NOT NULL AND prediction IS NOT NULL),
         classes AS (SELECT target AS class FROM used UNION SELECT prediction FROM used)
    SELECT snapshot_name, run_name, a.class AS actual, p.class AS predicted,
           count(*) FILTER (target = a.class AND prediction = p.class) AS n_rows
    FROM used, classes a, classes p
    GROUP BY ALL
"""

SNAPSHOT_CLASS_REPORT = """
    WITH memberships AS (
        SELECT snapshot_name, target, prediction, unnest(list_distinct([target, prediction])) AS class
        FROM scored_sessions WHERE target IS NOT NULL AND prediction IS NOT NULL
    ), per_class AS (
        SELECT snapshot_name, class::VARCHAR AS label,
               coalesce(avg((target = class)::INT) FILTER (prediction = class), 0) AS "precision",
               coalesce(avg((prediction = class)::INT) FILTER (target = class), 0) AS recall,
               coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
               count(*) FILTER (target = class) AS support
        FROM memberships GROUP BY snapshot_name, class
    ), lines AS (
        SELECT * FROM per_class
        UNION ALL
        SELECT snapshot_name, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
        FROM per_class GROUP BY snapshot_name
        UNION ALL
        SELECT snapshot_name, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
               weighted_avg(f1, support), sum(support)::BIGINT
        FROM per_class GROUP BY snapshot_name
    )
    SELECT * FROM lines
    JOIN (SELECT snapshot_name, avg((target = prediction)::INT) AS accuracy FROM scored_sessions GROUP BY ALL)
    USING (snapshot_name)
"""

SCORE_CALIBRATION = """
    SELECT snapshot_name, least(floor(proba * 10), 9)::INT AS bin_no, count(*) AS n_rows, avg(proba) AS mean_proba,
           avg(target) AS positive_share, avg(-ln(greatest(if(target = 1, proba, 1 - proba), 1e-15))) AS log_loss
    FROM scored_sessions
    WHERE target IN (0, 1) AND proba BETWEEN 0 AND 1 AND isfinite(proba)
    GROUP BY snapshot_name, bin_no
"""

PRECISION_RECALL_CURVE = """
    SELECT DISTINCT snapshot_name, proba AS threshold,
           count(*) FILTER (target = 1) OVER at_or_above AS tp, count(*) FILTER (target = 0) OVER at_or_above AS fp,
           tp / (tp + fp) AS "precision",
           coalesce(tp / nullif(sum(target) OVER (PARTITION BY snapshot_name), 0), 0) AS recall
    FROM scored_sessions
    WHERE target IN (0, 1) AND isfinite(proba)
    WINDOW at_or_above AS (PARTITION BY snapshot_name ORDER BY proba DESC)
"""

ROC_CURVE = f"""
    SELECT snapshot_name, threshold, tp, fp, recall AS true_positive_rate,
           coalesce(fp / nullif(max(fp) OVER (PARTITION BY snapshot_name), 0), 0) AS false_positive_rate
    FROM ({PRECISION_RECALL_CURVE})
"""

WEEKLY_AUC_ALERTS = f"""
    WITH dated AS (SELECT *, {_WEEK} AS week_start FROM scored_sessions)
    SELECT run_name, week_start, n_positive, n_negative, n_rows - n_positive - n_negative AS n_skipped, roc_auc,
           coalesce(roc_auc < 0.8, false) AS alert
    FROM ({binary_metrics_sql("dated", "run_name, week_start")})
"""

PERFORMANCE_SHIFT = f"""
    WITH measured AS (
        UNPIVOT ({binary_metrics_sql("scored_sessions", "snapshot_name")})
        ON accuracy, "precision", recall, f1, roc_auc INTO NAME metric VALUE measure
    )
    SELECT metric,
           coalesce(max(measure) FILTER (snapshot_name = 'reference'), if(metric = 'roc_auc', NULL, 0))
               AS reference_value,
           coalesce(max(measure) FILTER (snapshot_name = 'current'), if(metric = 'roc_auc', NULL, 0))
               AS current_value,
           current_value - reference_value AS difference
    FROM (SELECT unnest(['accuracy', 'precision', 'recall', 'f1', 'roc_auc']) AS metric)
    LEFT JOIN measured USING (metric)
    GROUP BY metric
"""

_UNPIVOTED_VALUES = " UNION ALL ".join(
    [
        *(
            f"""SELECT snapshot_name, span, '{name}' AS column_name,
                       if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS x, x::VARCHAR AS level FROM sides"""
            for name in (*SESSION_FEATURES, "target", "prediction", "proba")
        ),
        "SELECT snapshot_name, span, 'source', NULL, source FROM sides",
    ]
)

DRIFT_HISTOGRAMS = f"""
    WITH sides AS (SELECT *, 0 AS span FROM scored_sessions WHERE snapshot_name IN ('reference', 'current')),
    binned AS (
        SELECT *, min(x) OVER in_column AS low, (max(x) OVER in_column - low) / 10 AS width,
               if(width = 0, 0, least(floor((x - low) / width), 9))::INT AS bin_no
        FROM ({_UNPIVOTED_VALUES}) WHERE x IS NOT NULL
        WINDOW in_column AS (PARTITION BY column_name)
    )
    SELECT column_name, bin_no, low + bin_no * width AS bin_start, low + (bin_no + 1) * width AS bin_end,
           count(*) FILTER (snapshot_name = 'reference') AS n_reference,
           count(*) FILTER (snapshot_name = 'current') AS n_current,
           coalesce(n_reference / nullif(sum(n_reference) OVER (PARTITION BY column_name), 0), 0) AS reference_share,
           coalesce(n_current / nullif(sum(n_current) OVER (PARTITION BY column_name), 0), 0) AS current_share
    FROM binned
    GROUP BY column_name, bin_no, low, width
"""

# Integrate the chi-square tail with Simpson's rule over the square root of the statistic, where the density is smooth.
_CHI_SQUARE_TAIL = """
    list_sum([
        if(i IN (0, 8000), 1, 2 + 2 * (i % 2)) * 0.005 / 3
            * pow(sqrt(chi_square) + i * 0.005, n_levels - 2) * exp(-pow(sqrt(chi_square) + i * 0.005, 2) / 2)
        FOR i IN range(8001)
    ]) / pow(2, (n_levels - 3) / 2) / gamma((n_levels - 1) / 2)
"""


def _column_drift_sql(period_expr: str) -> str:
    """Build a query for all drift statistics per column, with the current snapshot grouped by ``period_expr``."""
    return f"""
        WITH observed AS (SELECT *, {period_expr} AS span FROM scored_sessions WHERE snapshot_name = 'current'),
        sides AS (
            SELECT * FROM observed
            UNION ALL
            SELECT * FROM scored_sessions, (SELECT DISTINCT span FROM observed) WHERE snapshot_name = 'reference'
        ), cells AS ({_UNPIVOTED_VALUES}),
        spreads AS (
            SELECT span, column_name, stddev_pop(x) FILTER (snapshot_name = 'reference') AS spread
            FROM cells GROUP BY ALL
        ), counts AS (
            SELECT span, column_name, x, level, count(*) FILTER (snapshot_name = 'reference') AS r,
                   count(*) FILTER (snapshot_name = 'current') AS c
            FROM cells WHERE level IS NOT NULL GROUP BY ALL
        ), steps AS (
            SELECT *, nullif(sum(r) OVER whole, 0) AS n, nullif(sum(c) OVER whole, 0) AS m,
                   abs(sum(r) OVER upto / n - sum(c) OVER upto / m) AS gap, lead(x) OVER upto - x AS width,
                   (r + c) * n / (n + m) AS expected_r, (r + c) * m / (n + m) AS expected_c,
                   (r / n + c / m) / 2 AS mixture
            FROM counts
            WINDOW whole AS (PARTITION BY span, column_name), upto AS (PARTITION BY span, column_name ORDER BY x)
        ), statistics AS (
            SELECT span, column_name, coalesce(sum(r), 0)::BIGINT AS n_reference,
                   coalesce(sum(c), 0)::BIGINT AS n_current, count(level) AS n_levels, max(gap) AS ks_statistic,
                   sum(gap * width) / greatest(any_value(spread), 0.001) AS wasserstein,
                   sum(pow(r - expected_r, 2) / expected_r + pow(c - expected_c, 2) / expected_c) AS chi_square,
                   sqrt(abs(sum(r / n * ln(greatest(r, 1) / n / mixture) + c / m * ln(greatest(c, 1) / m / mixture)))
                        / 2) AS js_distance
            FROM spreads LEFT JOIN steps USING (span, column_name)
            GROUP BY span, column_name
        ), tested AS (
            SELECT *, column_name <> 'source' AND n_levels > 5 AS is_many_valued, n_reference <= 1000 AS is_small,
                   ks_statistic * sqrt(n_reference * n_current / (n_reference + n_current)) AS z,
                   CASE WHEN chi_square IS NULL THEN NULL
                        WHEN is_many_valued AND z < 0.05 OR n_levels = 1 THEN 1
                        WHEN is_many_valued
                            THEN list_sum([2 * pow(-1, k - 1) * exp(-2 * pow(k * z, 2)) FOR k IN range(1, 200)])
                        ELSE {_CHI_SQUARE_TAIL} END AS p_value
            FROM statistics
        )
        SELECT *,
               if(is_many_valued, if(is_small, 'ks', 'wasserstein'), if(is_small, 'chi_square', 'jensen_shannon'))
                   AS method,
               if(is_small, if(p_value < 1e-6, 0, p_value), if(is_many_valued, wasserstein, js_distance)) AS score,
               coalesce(if(is_small, score < 0.05, score >= 0.1), false) AS drifted
        FROM tested
    """


NUMERIC_DRIFT = f"""
    SELECT column_name, n_reference, n_current, ks_statistic, wasserstein, method, score, drifted
    FROM ({_column_drift_sql("0")}) WHERE is_many_valued
"""

CATEGORICAL_DRIFT = f"""
    SELECT column_name, n_reference, n_current, n_levels, chi_square, js_distance, method, score, drifted
    FROM ({_column_drift_sql("0")}) WHERE NOT is_many_valued
"""

WEEKLY_DATASET_DRIFT = f"""
    SELECT span AS week_start,
           (SELECT count(*) FROM scored_sessions WHERE snapshot_name = 'current' AND {_WEEK} = span) AS n_rows,
           (count(*) FILTER (drifted))::INT AS n_drifted,
           coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (drifted), '') AS drifted_columns,
           n_drifted / 16 AS drift_share, n_drifted >= 8 AS dataset_drift
    FROM ({_column_drift_sql(_WEEK)})
    GROUP BY span
"""

MONITORING_REPORT = f"""
    WITH per_column AS ({_column_drift_sql("0")})
    SELECT 'column' AS section, column_name AS item, method, score, drifted,
           NULL::DOUBLE AS reference_value, NULL::DOUBLE AS current_value
    FROM per_column
    UNION ALL
    SELECT 'dataset', 'drift_share', NULL, count(*) FILTER (drifted) / 16, count(*) FILTER (drifted) >= 8, NULL, NULL
    FROM per_column
    UNION ALL
    SELECT 'performance', metric, NULL, difference, NULL, reference_value, current_value FROM ({PERFORMANCE_SHIFT})
"""
