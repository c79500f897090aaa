-- uses: silver_incidents
SELECT
    column_name,
    category,
    count(*) AS num_rows,
    count(*) / (SELECT count(*) FROM silver_incidents) AS share,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category NULLS LAST))::INT AS place
FROM silver_incidents
UNPIVOT INCLUDE NULLS (category FOR column_name IN (
    attack_vector_primary, attack_vector_secondary, attribution_confidence, data_type, data_source_type, quality_grade
))
GROUP BY column_name, category
