-- One row: the names of Gold's indicators, in feature order.
-- uses: train_categories
WITH numbered AS (
    SELECT *, list_position(['industry_primary', 'data_source_type', 'data_type'], column_name) AS column_place
    FROM train_categories
)
SELECT coalesce(list(column_name || '_' || category ORDER BY column_place, place), []) AS indicators
FROM numbered
WHERE column_place IS NOT NULL AND place > 0
