-- Every cell of the three raw tables, as text and with its column's type.
-- uses: incident_rows, financial_rows, market_rows
WITH described AS (
    SELECT 'incidents_master' AS dataset, * FROM (
        UNPIVOT (
            SELECT row_no, [typeof(COLUMNS(* EXCLUDE row_no)), COLUMNS(* EXCLUDE row_no)::VARCHAR] FROM incident_rows
        ) ON COLUMNS(* EXCLUDE row_no)
    )
    UNION ALL
    SELECT 'financial_impact', * FROM (
        UNPIVOT (
            SELECT row_no, [typeof(COLUMNS(* EXCLUDE row_no)), COLUMNS(* EXCLUDE row_no)::VARCHAR] FROM financial_rows
        ) ON COLUMNS(* EXCLUDE row_no)
    )
    UNION ALL
    SELECT 'market_impact', * FROM (
        UNPIVOT (
            SELECT row_no, [typeof(COLUMNS(* EXCLUDE row_no)), COLUMNS(* EXCLUDE row_no)::VARCHAR] FROM market_rows
        ) ON COLUMNS(* EXCLUDE row_no)
    )
)
SELECT
    dataset,
    row_no,
    name AS column_name,
    CASE value[1] WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(value[1]) END AS column_type,
    if(value = ['DOUBLE', '-0.0'], '0.0', value[2]) AS text
FROM described
