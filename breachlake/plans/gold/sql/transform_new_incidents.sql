-- uses: gold_features
SELECT * EXCLUDE (split, flag_alto_impacto)
FROM gold_features ANTI JOIN incidents_master USING (incident_id)
WHERE incident_id IS NOT NULL
QUALIFY update_id = min(update_id) OVER (PARTITION BY incident_id)
