-- In stored Gold, the list one_hot is a 0/1 column per indicator.
-- uses: silver_master, silver_ml_table, gold_feature_tables, gold_indicators
WITH stored (table_name, label, cells, more_columns) AS (
    SELECT 'silver_master', flag_alto_impacto, [*COLUMNS(*)], 0 FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_master)
    UNION ALL
    SELECT 'silver_master_ml', flag_alto_impacto, [*COLUMNS(*)], 0
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_ml_table)
    UNION ALL
    SELECT
        'gold_' || split,
        flag_alto_impacto,
        [*COLUMNS(* EXCLUDE (incident_id, split))],
        (SELECT len(indicators) - 1 FROM gold_indicators)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gold_feature_tables)
    UNION ALL
    -- A row that counts for nothing, so that a test table without rows is still listed.
    SELECT 'gold_test', NULL, NULL, NULL
)
SELECT
    table_name,
    count(cells) AS num_rows,
    (max(max(len(cells) + more_columns)) OVER (PARTITION BY replace(table_name, 'test', 'train')))::INT AS num_columns,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS total_nulls,
    count(cells) - count(DISTINCT cells) AS duplicate_rows,
    count(*) FILTER (label = '0') AS class_0,
    count(*) FILTER (label = '1') AS class_1,
    class_1 / nullif(num_rows, 0) AS class_1_share
FROM stored
GROUP BY table_name
