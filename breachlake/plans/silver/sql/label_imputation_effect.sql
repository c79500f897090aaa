-- uses: labelled_incidents, incident_rows
SELECT
    incident_rows.downtime_hours IS NULL AS downtime_imputed,
    incident_rows.data_compromised_records IS NULL AS records_imputed,
    count(*) AS incidentes,
    count(*) FILTER (flag_alto_impacto = 1) AS high_impact,
    avg(flag_alto_impacto) AS high_impact_share,
    (SELECT median(downtime_hours) FROM labelled_incidents) AS downtime_threshold,
    (SELECT median(data_compromised_records) FROM labelled_incidents) AS records_threshold
FROM labelled_incidents JOIN incident_rows USING (row_no)
GROUP BY downtime_imputed, records_imputed
