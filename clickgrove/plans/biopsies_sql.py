"""DuckDB reference queries for the biopsy jobs that do not train a model."""

from clickgrove.plans.serving_sql import class_shares, forest
from clickgrove.sources.tables import BIOPSY_FEATURES

BIOPSY_REGISTERED_SCORES = f"""
    SELECT sample_id, target, (p1 > 0.5)::INT AS prediction, p1 AS proba
    FROM biopsy_samples
    LEFT JOIN ({class_shares("biopsy_samples", "sample_id", BIOPSY_FEATURES, forest("biopsy"))}) USING (sample_id)
"""

BIOPSY_ENDPOINT_CHECK = f"""
    SELECT sample_id, prediction AS served_prediction, proba AS served_proba, target AS actual,
           prediction = target AS is_correct
    FROM ({BIOPSY_REGISTERED_SCORES})
"""

BIOPSY_FEATURE_VECTORS = f"""
    SELECT sample_id, [{", ".join(BIOPSY_FEATURES)}] AS features, target
    FROM biopsy_samples
    WHERE list_count(features) = len(features) AND NOT list_contains(features, 'nan'::DOUBLE)
"""

BIOPSY_DATA_QUALITY = f"""
    WITH cells AS (
        SELECT *, if(isfinite(cell), cell, NULL) AS x
        FROM biopsy_samples UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(BIOPSY_FEATURES)}))
    ), quartiles AS (
        SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM cells GROUP BY ALL
    )
    SELECT column_name, count(*) - count(cell) AS n_null, count(cell) - count(x) AS n_not_finite,
           count(x) AS n_values, q1, q3,
           count(*) FILTER (x < q1 - 1.5 * (q3 - q1) - 1e-9) AS n_low,
           count(*) FILTER (x > q3 + 1.5 * (q3 - q1) + 1e-9) AS n_high
    FROM cells JOIN quartiles USING (column_name)
    GROUP BY column_name, q1, q3
"""
