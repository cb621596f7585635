"""DuckDB SQL equivalents of the serving jobs. Decision trees are traversed with a recursive CTE."""

from collections.abc import Sequence

from clickgrove.plans.clickstream_sql import (
    CLICKSTREAM_SESSION_FEATURES,
    RUNNING_SESSION_FEATURES,
)
from clickgrove.plans.monitoring_sql import binary_metrics_sql
from clickgrove.sources.tables import SESSION_FEATURES

_CLASS_PROBABILITIES = ", ".join(
    f"avg(node.class_counts[{i + 1}] / list_sum(node.class_counts)) AS p{i}"
    for i in range(3)
)
_NUMBER_TOKENS = " ".join(
    f"WHEN '{name}' THEN coalesce({name}::VARCHAR, 'NaN')" for name in SESSION_FEATURES
)


def forest(model_name: str, version: int | None = None) -> str:
    """Build a subquery for the trees of a registered model version, defaulting to the latest."""
    version_expr = (
        version
        or f"(SELECT max(model_version) FROM forest_trees WHERE model_name = '{model_name}')"
    )
    return f"(SELECT * FROM forest_trees WHERE model_name = '{model_name}' AND model_version = {version_expr})"


def class_shares(
    relation: str,
    key: str,
    features: Sequence[str],
    trees_sql: str,
    source_expr: str = "NULL",
) -> str:
    """Build a query that scores the rows whose features are all finite.

    The query returns ``key``, ``model_version`` and the class probabilities ``p0`` to ``p2``.
    """
    return f"""
        WITH RECURSIVE inputs AS (
            SELECT DISTINCT {key}, [{", ".join(features)}]::DOUBLE[] AS numbers, {source_expr}::VARCHAR AS source
            FROM {relation} WHERE {" AND ".join(f"isfinite({name}::DOUBLE)" for name in features)}
        ), tree_nodes AS (
            SELECT model_version, tree_id, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes) AS node,
                   feature_names
            FROM {trees_sql}
        ), splits AS (
            SELECT tree_id, node_no, node.threshold, node.left_child, node.right_child,
                   feature_names[node.feature_no + 1] AS feature, list_position({list(features)}, feature) AS slot
            FROM tree_nodes WHERE node.feature_no >= 0
        ), walk AS (
            SELECT {key}, tree_id, 0 AS node_no FROM inputs, {trees_sql}
            UNION ALL
            SELECT {key}, tree_id,
                   if(coalesce(numbers[slot], (feature = 'source_' || replace(source, ' ', '_'))::INT, 0)
                      <= threshold, left_child, right_child)
            FROM walk JOIN splits USING (tree_id, node_no) JOIN inputs USING ({key})
        )
        SELECT {key}, model_version, {_CLASS_PROBABILITIES}
        FROM walk JOIN tree_nodes USING (tree_id, node_no)
        WHERE node.feature_no < 0
        GROUP BY ALL
    """


_CURRENT_SNAPSHOT = "(SELECT * FROM scored_sessions WHERE snapshot_name = 'current')"
_PLAYBACK_MODEL_VERSIONS = "(SELECT * FROM forest_trees WHERE model_name = 'playback')"

CLICKSTREAM_BATCH_SCORING = f"""
    WITH features AS ({CLICKSTREAM_SESSION_FEATURES})
    SELECT session_id, had_playback, model_version, (p1 > 0.5)::INT AS prediction, p1 AS proba
    FROM features
    JOIN ({class_shares("features", "session_id", SESSION_FEATURES, forest("playback", 2), "source")})
    USING (session_id)
"""

IN_SESSION_PLAYBACK_SCORES = f"""
    WITH features AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ({RUNNING_SESSION_FEATURES}))
    SELECT session_id, click_ts, n_clicks, n_distinct_actions, n_distinct_urls, session_duration_sec,
           p1 AS proba, (p1 > 0.5)::INT AS prediction, had_playback
    FROM features
    JOIN ({class_shares("features", "row_no", SESSION_FEATURES, forest("playback"), "source")}) USING (row_no)
"""

NEWCOMER_PERFORMANCE = f"""
    WITH features AS ({CLICKSTREAM_SESSION_FEATURES}), scored AS (
        SELECT date_trunc('month', session_start AT TIME ZONE 'UTC')::DATE AS month_start,
               floor(epoch(session_start)) - min(floor(epoch(session_start))) OVER (PARTITION BY profile_name)
                   < 30 * 86400 AS is_newcomer,
               had_playback AS target, (p1 > 0.5)::INT AS prediction, round(p1, 12) AS proba
        FROM features
        JOIN ({class_shares("features", "session_id", SESSION_FEATURES, forest("playback"), "source")})
        USING (session_id)
    )
    SELECT month_start, is_newcomer, n_rows AS n_sessions, n_positive / n_rows AS playback_share, accuracy, roc_auc
    FROM ({binary_metrics_sql("scored", "month_start, is_newcomer")})
"""

PLAYBACK_ENDPOINT_CHECK = f"""
    SELECT score_id, (p1 > 0.5)::INT AS served_prediction, p1 AS served_proba, target AS actual,
           served_prediction = actual AS is_correct
    FROM {_CURRENT_SNAPSHOT}
    LEFT JOIN ({class_shares(_CURRENT_SNAPSHOT, "score_id", SESSION_FEATURES, forest("playback"), "source")}) USING (score_id)
"""

REGISTERED_VERSION_COMPARISON = f"""
    WITH rescored AS (
        SELECT model_version, target, round(p1, 9) AS proba, (round(p1, 9) > 0.5)::INT AS prediction
        FROM ({class_shares(_CURRENT_SNAPSHOT, "score_id", SESSION_FEATURES, _PLAYBACK_MODEL_VERSIONS, "source")})
        JOIN scored_sessions USING (score_id)
        WHERE target IN (0, 1)
    )
    SELECT model_version, n_rows, accuracy, "precision", recall, f1, roc_auc,
           row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_version) = 1 AS is_best
    FROM ({binary_metrics_sql("rescored", "model_version")})
"""

SESSION_SPLIT_PAYLOADS = f"""
    WITH numbered AS (
        SELECT score_id, feature_names, (row_number() OVER (ORDER BY score_id) - 1) // 200 AS request_no,
               [CASE name {_NUMBER_TOKENS} ELSE if(name = 'source_' || replace(source, ' ', '_'), '1', '0') END
                FOR name IN feature_names] AS tokens
        FROM {_CURRENT_SNAPSHOT}, (SELECT DISTINCT feature_names FROM {forest("playback")})
    )
    SELECT request_no, count(*)::INT AS n_rows,
           '{{"dataframe_split":{{"index":[' || string_agg(score_id::VARCHAR, ',' ORDER BY score_id)
               || '],"columns":["' || array_to_string(feature_names, '","') || '"],"data":['
               || string_agg('[' || array_to_string(tokens, ',') || ']', ',' ORDER BY score_id) || ']}}}}' AS payload
    FROM numbered
    GROUP BY request_no, feature_names
"""

SOURCE_INDICATOR_VOCABULARY = r"""
    SELECT source, (row_number() OVER (ORDER BY source) - 1)::INT AS level_no,
           'source_' || regexp_replace(replace(source, ' ', '_'), '[,;{}()=\n\t]', '', 'g') AS column_name,
           count(*) AS n_rows, count(*) OVER (PARTITION BY lower(column_name)) > 1 AS name_clash
    FROM scored_sessions
    WHERE source IS NOT NULL
    GROUP BY source
"""

SESSION_FEATURE_MATRIX = f"""
    SELECT score_id, {", ".join(SESSION_FEATURES)},
           [(level IS NOT DISTINCT FROM source)::INT FOR level IN levels] AS source_indicators, target
    FROM scored_sessions, (SELECT list_sort(list_distinct(list(source))) AS levels FROM scored_sessions)
"""
