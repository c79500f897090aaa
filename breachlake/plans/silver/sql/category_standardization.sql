-- uses: source_cells
WITH spelled AS (
    SELECT
        dataset,
        column_name,
        text AS raw_value,
        lower(regexp_replace(text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS clean_value,
        count(*) AS num_rows
    FROM source_cells
    WHERE text IS NOT NULL AND column_name IN (
        'attack_vector_primary', 'attack_vector_secondary', 'attribution_confidence', 'data_type', 'data_source_type',
        'quality_grade', 'direct_loss_method', 'total_loss_method'
    )
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY column_name, clean_value) AS spellings
FROM spelled
