-- uses: incident_rows, financial_rows, market_rows
WITH sizes (dataset, rows_before, distinct_rows, rows_after) AS (
    SELECT 'incidents_master', count(*), count(DISTINCT row(*COLUMNS(* EXCLUDE row_no))), count(DISTINCT [incident_id])
    FROM incident_rows
    UNION ALL
    SELECT 'financial_impact', count(*), count(DISTINCT row(*COLUMNS(* EXCLUDE row_no))), count(DISTINCT [incident_id])
    FROM financial_rows
    UNION ALL
    SELECT 'market_impact', count(*), count(DISTINCT row(*COLUMNS(* EXCLUDE row_no))), count(DISTINCT [incident_id])
    FROM market_rows
)
SELECT *, rows_before - distinct_rows AS removed_copies, distinct_rows - rows_after AS removed_versions
FROM sizes
