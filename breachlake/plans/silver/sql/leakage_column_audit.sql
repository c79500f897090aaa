-- uses: silver_master
WITH listed AS (
    SELECT name AS column_name, count(entry_no) AS entries, list_sort(list_distinct(list(risk_type))) AS risk_types
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM silver_master) ON COLUMNS(*))
    LEFT JOIN leakage_catalog ON leakage_catalog.column_name = name AND leak_action IN ('remover', 'remover_do_ml')
    GROUP BY name
)
SELECT
    *,
    CASE
        WHEN column_name = 'flag_alto_impacto' THEN 'label'
        WHEN entries > 0 THEN 'catalog'
        WHEN regexp_matches(column_name, '_(fin|mkt)$') THEN 'suffix'
        ELSE 'safe'
    END AS reason,
    reason IN ('label', 'safe') AS kept
FROM listed
