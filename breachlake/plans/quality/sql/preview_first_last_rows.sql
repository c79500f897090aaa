-- uses: incident_rows
SELECT 'head' AS edge, (row_number() OVER (ORDER BY row_no))::INT AS line, *
FROM (SELECT * FROM incident_rows ORDER BY row_no LIMIT 5)
UNION ALL
SELECT 'tail', (row_number() OVER (ORDER BY row_no))::INT, *
FROM (SELECT * FROM incident_rows ORDER BY row_no DESC LIMIT 2)
