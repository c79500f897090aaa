-- Each categorical input's train values, numbered from 0 in code point order.
-- uses: modelling_rows
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS place
FROM (
    SELECT DISTINCT column_name, category
    FROM (
        UNPIVOT modelling_rows
        ON industry_primary, attack_vector_primary, attribution_confidence, data_type, data_source_type, porte_empresa
        INTO NAME column_name VALUE category
    )
    WHERE split = 'train'
)
