"""DuckDB reference query for the impurity-based feature importances of registered forests."""

FOREST_FEATURE_IMPORTANCE = """
    WITH weighted AS (
        SELECT *, [list_sum(node.class_counts) - list_sum([n * n FOR n IN node.class_counts])
                       / list_sum(node.class_counts) FOR node IN nodes] AS impurity
        FROM forest_trees
    ), gains AS (
        SELECT model_name, model_version, tree_id, feature_names[node.feature_no + 1] AS feature,
               own - impurity[node.left_child + 1] - impurity[node.right_child + 1] AS gain,
               sum(gain) OVER (PARTITION BY tree_id) AS tree_gain
        FROM (SELECT *, unnest(nodes) AS node, unnest(impurity) AS own FROM weighted)
        WHERE node.feature_no >= 0
    ), useful_trees AS (
        SELECT model_name, model_version, count(DISTINCT tree_id) AS n_trees
        FROM gains WHERE tree_gain > 1e-9 GROUP BY ALL
    )
    SELECT model_name, model_version, feature,
           coalesce(sum(gain / tree_gain / n_trees) FILTER (tree_gain > 1e-9), 0) AS importance,
           count(gain) AS n_splits,
           (row_number() OVER (
               PARTITION BY model_name, model_version ORDER BY round(importance, 9) DESC, feature))::INT AS rank_no
    FROM (SELECT DISTINCT model_name, model_version, unnest(feature_names) AS feature FROM forest_trees)
    LEFT JOIN gains USING (model_name, model_version, feature)
    LEFT JOIN useful_trees USING (model_name, model_version)
    GROUP BY model_name, model_version, feature
"""
