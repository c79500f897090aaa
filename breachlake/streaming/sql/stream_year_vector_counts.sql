-- uses: incident_revision_upsert, valid_dates
SELECT
    year(instant)::INT AS ano_incidente,
    lower(regexp_replace(attack_vector_primary, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS attack_vector_primary,
    count(*) AS incidentes
FROM incident_revision_upsert JOIN valid_dates ON text = incident_date
WHERE attack_vector_primary IS NOT NULL
GROUP BY ALL
