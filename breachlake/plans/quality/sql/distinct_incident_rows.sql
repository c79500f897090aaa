-- uses: incident_rows
SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM incident_rows GROUP BY ALL
