-- uses: gold_feature_tables, gold_indicators
SELECT
    incident_id,
    split,
    len(indicators)::INT AS num_features,
    one_hot AS feature_names,
    [list_position(indicators, name) - 1 FOR name IN one_hot] AS feature_indexes
FROM (SELECT *, (SELECT indicators FROM gold_indicators) AS indicators FROM gold_feature_tables)
