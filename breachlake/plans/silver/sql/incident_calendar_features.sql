-- uses: clean_reports
SELECT
    row_no, incident_id, incident_date, discovery_date, disclosure_date, ano_incidente, mes_incidente,
    trimestre_incidente, dayname(incident_date) AS dia_semana_incidente, dias_ate_descoberta, dias_ate_divulgacao
FROM clean_reports
WHERE row_no IS NOT NULL
