-- uses: incident_rows, source_cells
WITH differing AS (
    SELECT incident_id, column_name
    FROM source_cells JOIN incident_rows USING (row_no)
    WHERE dataset = 'incidents_master'
    GROUP BY ALL
    HAVING count(DISTINCT [text]) > 1
),
reports AS (
    SELECT
        incident_id,
        count(*) AS num_rows,
        count(DISTINCT row(*COLUMNS(* EXCLUDE row_no))) AS versions,
        min(row_no) AS kept_row_no
    FROM incident_rows
    GROUP BY incident_id
)
SELECT reports.*, list(column_name ORDER BY column_name) AS differing_columns
FROM reports JOIN differing USING (incident_id)
GROUP BY ALL
