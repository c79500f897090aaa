-- The Silver incidents, each still with its row_no.
-- uses: clean_reports, incident_rows
WITH kept AS (
    SELECT * EXCLUDE (update_id, sent_at) REPLACE (
        coalesce(downtime_hours, (SELECT median(downtime_hours) FROM incident_rows)) AS downtime_hours,
        coalesce(data_compromised_records, (SELECT median(data_compromised_records) FROM incident_rows))
            AS data_compromised_records
    )
    FROM clean_reports
    QUALIFY row_no = min(row_no) OVER (PARTITION BY incident_id)
)
SELECT
    *,
    if(
        downtime_hours >= (SELECT median(downtime_hours) FROM kept)
        AND data_compromised_records >= (SELECT median(data_compromised_records) FROM kept),
        1,
        0
    ) AS flag_alto_impacto
FROM kept
