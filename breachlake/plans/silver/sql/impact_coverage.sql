-- uses: silver_incidents
SELECT
    ano_incidente,
    count(*) AS incidentes,
    count(*) FILTER (financial) AS with_financial,
    count(*) FILTER (market) AS with_market,
    count(*) FILTER (financial AND market) AS with_both,
    count(*) FILTER (NOT financial AND NOT market) AS with_neither
FROM (
    SELECT
        ano_incidente,
        EXISTS (FROM financial_impact WHERE incident_id IS NOT DISTINCT FROM incident.incident_id) AS financial,
        EXISTS (FROM market_impact WHERE incident_id IS NOT DISTINCT FROM incident.incident_id) AS market
    FROM silver_incidents AS incident
)
GROUP BY ano_incidente
