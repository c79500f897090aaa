-- uses: incident_reports, valid_dates
WITH candidates AS (
    SELECT *, min(row_no) OVER (PARTITION BY incident_id) AS first_row_no
    FROM incident_reports
    WHERE incident_id IS NOT NULL
    QUALIFY update_id IS NOT NULL OR row_no = first_row_no
)
SELECT
    candidates.* EXCLUDE (row_no, sent_at, first_row_no),
    CASE WHEN first_row_no IS NULL THEN 'inserted' WHEN update_id IS NULL THEN 'unchanged' ELSE 'updated' END AS outcome
FROM candidates LEFT JOIN valid_dates ON text = updated_at
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY instant DESC NULLS LAST, update_id DESC NULLS LAST) = 1
