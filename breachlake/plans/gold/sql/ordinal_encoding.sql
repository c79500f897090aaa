-- uses: gold_feature_tables
SELECT
    incident_id,
    attack_vector_primary AS vector_code,
    attribution_confidence AS confidence_code,
    porte_empresa AS size_code
FROM gold_feature_tables
