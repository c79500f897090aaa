-- uses: silver_incidents
SELECT incident_id, attack_vector_primary, dias_ate_descoberta, downtime_hours
FROM silver_incidents
WHERE dias_ate_descoberta IS NOT NULL AND downtime_hours IS NOT NULL
