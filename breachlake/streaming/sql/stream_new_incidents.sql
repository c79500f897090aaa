-- uses: clean_reports
SELECT
    incident_id, update_id, company_name, industry_primary, incident_date, ano_incidente, dias_ate_descoberta,
    attack_vector_primary, attribution_confidence, flag_ransomware, flag_atribuicao_conhecida, porte_empresa
FROM clean_reports ANTI JOIN incidents_master USING (incident_id)
WHERE incident_id IS NOT NULL
QUALIFY update_id = min(update_id) OVER (PARTITION BY incident_id)
