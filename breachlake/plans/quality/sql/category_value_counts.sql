-- uses: source_cells
SELECT
    column_name,
    text AS category,
    count(*) AS num_rows,
    count(*) / (SELECT count(*) FROM incidents_master) AS share,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text NULLS LAST))::INT AS place
FROM source_cells
WHERE column_name IN ('attack_vector_primary', 'attribution_confidence', 'confidence_tier', 'quality_grade')
GROUP BY column_name, text
